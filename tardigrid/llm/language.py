"""Language identification by Bayesian fusion of text, markup and URL evidence.

The posterior of a language is the product of four terms:

- the likelihood of the text under a :class:`~tardigrid.llm.trigram_model.TrigramModel`,
- the likelihood of the language declared in the markup, which is often a template default,
- the likelihood of the URL's country-code top-level domain (TLD), and
- the host prior: the language's share of the host's other texts. This is smoothed hierarchically,
  from host toward domain, from domain toward TLD, and from TLD toward the whole corpus.

The text likelihood dominates for long texts. For very short ones, markup and the host prior do.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.llm.arrays import from_matrix, to_matrix
from tardigrid.llm.corpus import (
    documents,
    drop_documents,
    is_held_out,
    pages,
    text_hash,
    select_texts,
    sanitize_text,
)
from tardigrid.llm.tasks import Columns, derive_columns
from tardigrid.llm.trigram_model import UNDETERMINED, TrigramModel, fit_trigram_model
from tardigrid.operators.lookup import BROADCAST_ROWS, LookupTable
from tardigrid.scratch import materialize

# Country-code TLDs with a single dominant language.
SUFFIXES_BY_LANGUAGE = {
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

MIN_CONFIDENCE = 0.5

_HOST_LEVELS = ("suffix", "domain", "host")
_SUFFIX_PATTERN = r"\.([a-z]+)$"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)[\s>].*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w+;"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*\scontent\s*=\s*["']?([a-z]{2,3})\b""",
)


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for evidence other than the text.

    ``markup`` and ``suffix`` are the probabilities (below 1) that each hint reflects the language
    rather than noise. ``smoothing`` is the parent-level prior's pseudo-count, measured in texts.
    """

    markup: float = 0.85
    suffix: float = 0.6
    smoothing: float = 10.0


DEFAULT_EVIDENCE_WEIGHTS = EvidenceWeights()


def extract_page_evidence(web_pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``text`` (no tags or boilerplate), ``declared`` language and ``host``."""
    html = sanitize_text("html")
    text = F.regexp_replace(
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )
    declared = F.coalesce(
        *(_extract_first_group(html, pattern) for pattern in _LANG_DECLARATION_PATTERNS)
    )
    host = _extract_first_group(F.col("url").cast("string"), _HOST_PATTERN)
    return web_pages.select(
        "page_id", text.alias("text"), declared.alias("declared"), host.alias("host")
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Extract evidence from documents, with a null declared language and ``source`` as the host."""
    null_string = F.lit(None).cast("string")
    host = F.col("source").cast("string")
    return select_texts(
        docs, text_hash(), null_string.alias("declared"), host.alias("host")
    )


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def identify_languages(
    evidence: DataFrame,
    keys: Sequence[str],
    model: TrigramModel,
    weights: EvidenceWeights = DEFAULT_EVIDENCE_WEIGHTS,
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language`` and its posterior as ``confidence``.

    ``evidence`` must have ``text``, ``declared`` and ``host``. Text that is null or has no letters
    is ``und`` with confidence 0; text in an unknown script is also ``und``. Null or unknown
    declarations are ignored. Rows without a host share a prior. Ties go to the first language in
    the model. Keys may be null or duplicated. Empty input gives empty output.
    """
    scored = materialize(_score_row_evidence(evidence, keys, model, weights))
    num_languages = len(model.languages)
    vote_totals = F.array(
        *(F.zeroifnull(F.sum(F.col("votes")[index])) for index in range(num_languages))
    )
    votes_by_host = materialize(
        scored.groupBy(*_HOST_LEVELS).agg(vote_totals.alias("votes"))
    )
    corpus_votes = np.array(votes_by_host.agg(vote_totals).first()[0])

    # Each row holds several values per language, so scale down the broadcast row limit.
    broadcast_rows = BROADCAST_ROWS // num_languages
    hosts = votes_by_host.withColumnRenamed("votes", "host_votes")
    for level in _HOST_LEVELS[:-1]:
        level_totals = votes_by_host.groupBy(level).agg(
            vote_totals.alias(f"{level}_votes")
        )
        hosts = (
            LookupTable(level_totals, [level], broadcast_rows).join(hosts).drop(level)
        )
    enriched = (
        LookupTable(hosts, ["host"], broadcast_rows).join(scored).drop(*_HOST_LEVELS)
    )
    languages = np.array(model.languages)

    def predict_batch(
        log_likelihoods: pa.Array, votes: pa.Array, *level_votes: pa.Array
    ) -> Columns:
        row_votes = to_matrix(votes)
        prior = np.full(num_languages, 1 / num_languages)
        for group_votes in (corpus_votes, *map(to_matrix, level_votes)):
            smoothed_votes = (
                np.maximum(group_votes - row_votes, 0) + weights.smoothing * prior
            )
            prior = smoothed_votes / smoothed_votes.sum(axis=1, keepdims=True)
        posterior = (
            _softmax(to_matrix(log_likelihoods) + np.log(prior))
            * row_votes.any(axis=1)[:, None]
        )
        return {
            "language": languages[posterior.argmax(1)],
            "confidence": posterior.max(1),
        }

    input_cols = ["likelihoods", "votes", *(f"{level}_votes" for level in _HOST_LEVELS)]
    predictions = derive_columns(
        enriched, input_cols, predict_batch, "language string, confidence double"
    )
    return predictions.select("key.*", "language", "confidence")


def _score_row_evidence(
    evidence: DataFrame,
    keys: Sequence[str],
    model: TrigramModel,
    weights: EvidenceWeights,
) -> DataFrame:
    """Compute each row's log ``likelihoods``, text-only ``votes`` and hashed grouping keys."""
    host = F.lower("host")
    suffix = _extract_first_group(host, _SUFFIX_PATTERN)
    pairs = [
        (code, language)
        for language, codes in SUFFIXES_BY_LANGUAGE.items()
        for code in codes.split()
    ]
    language_by_suffix = F.create_map(*(F.lit(part) for pair in pairs for part in pair))
    features = evidence.select(
        F.struct(*keys).alias("key"),
        F.xxhash64(suffix).alias("suffix"),
        F.xxhash64(_extract_first_group(host, _DOMAIN_PATTERN)).alias("domain"),
        F.xxhash64(host).alias("host"),
        sanitize_text().alias("text"),
        F.lower("declared").alias("declared"),
        F.try_element_at(language_by_suffix, suffix).alias("national"),
    )

    def score_hints(hints: pa.Array, reliability: float) -> np.ndarray:
        indices = pc.index_in(hints, pa.array(model.languages)).fill_null(-1).to_numpy()
        is_match = indices[:, None] == np.arange(len(model.languages))
        return np.log(reliability * is_match + (1 - reliability) / len(model.languages))

    def score_batch(
        texts: pa.Array, markup_hints: pa.Array, suffix_hints: pa.Array
    ) -> Columns:
        text_scores = np.array(
            [model.log_likelihoods(text) for text in texts.to_pylist()]
        )
        log_likelihoods = (
            text_scores
            + score_hints(markup_hints, weights.markup)
            + score_hints(suffix_hints, weights.suffix)
        )
        votes = _softmax(text_scores) * text_scores.any(axis=1)[:, None]
        return {
            "likelihoods": from_matrix(log_likelihoods),
            "votes": from_matrix(votes),
        }

    schema = "likelihoods array<double>, votes array<double>"
    return derive_columns(
        features, ["text", "declared", "national"], score_batch, schema
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def is_accepted(
    wanted: Collection[str] | None = None, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Flag rows in a ``wanted`` language (default: any known one) that meet ``min_confidence``."""
    language = F.col("language")
    is_allowed = (
        language != UNDETERMINED if wanted is None else language.isin(list(wanted))
    )
    return is_allowed & (F.col("confidence") >= min_confidence)


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`is_accepted`, unchanged and with duplicates.

    If the model has no known languages, it cannot classify anything, so all rows are kept.
    """
    if model.languages == (UNDETERMINED,):
        return docs
    predictions = identify_languages(
        extract_document_evidence(docs), ["doc_id", "text_hash"], model
    )
    return drop_documents(
        docs, materialize(predictions.filter(~is_accepted(wanted, min_confidence)))
    )


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict the language of every document and page.

    Each row has either a ``doc_id`` or a ``page_id``. Only pages have markup and a URL.
    """
    docs = documents(spark, data_dir)
    model = fit_trigram_model(docs.filter(~is_held_out()))
    evidence = extract_document_evidence(docs).unionByName(
        extract_page_evidence(pages(spark, data_dir)), allowMissingColumns=True
    )
    predictions = identify_languages(evidence, ["doc_id", "page_id"], model)
    is_unseen = is_held_out() | F.col("page_id").isNotNull()
    return predictions.withColumns({"kept": is_accepted(), "held_out": is_unseen})
