"""Test that each kind of evidence affects language identification and that long text dominates."""

import numpy as np
import pytest

from tardigrid.llm import language
from tardigrid.llm.language import (
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from tardigrid.llm.trigram_model import fit_trigram_model
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, generate_text, read_rows

EVIDENCE_SCHEMA = "name string, text string, declared string, host string"

# A word with roughly equal frequency in all the synthetic languages.
NEUTRAL_TEXT = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (0, generate_text(0, 3000, lang) + f" {NEUTRAL_TEXT}" * 50, lang)
        for lang in ("en", "de", "fr")
    ]
    return fit_trigram_model(
        corpus(spark, [*samples, (1, "unlabelled", None), (2, None, "en")])
    )


def get_language_predictions(spark, model, evidence) -> dict[str, tuple[str, float]]:
    predictions_df = identify_languages(
        spark.createDataFrame(evidence, EVIDENCE_SCHEMA), ["name"], model
    )
    return {
        name: (code, confidence)
        for name, code, confidence in collect_sorted_rows(predictions_df)
    }


@pytest.fixture(scope="module")
def judged(spark, model):
    """Predict languages for short texts alongside monolingual sites. All hosts are fictitious."""
    host_languages = {
        "a.one.com": "en",
        "b.one.com": "fr",
        "a.two.com": "de",
        "three.org": "fr",
    }
    host_languages |= {"a.four.co.za": "de", "a.five.co.za": "en"}
    background_rows = [
        ("crowd", generate_text(seed, 30, code), None, host)
        for host, code in host_languages.items()
        for seed in range(40)
    ]
    hosts = (
        "b.one.com",
        "new.two.com",
        "new.org",
        "new.de",
        "new.four.co.za",
        "new.info",
    )
    return get_language_predictions(
        spark,
        model,
        [
            *background_rows,
            *((host, NEUTRAL_TEXT, None, host) for host in hosts),
            ("declared", NEUTRAL_TEXT, "FR", "new.net"),
            ("misdeclared", generate_text(1, 60, "de"), "fr", "three.org"),
            ("unknown script", "Это совсем другой язык", "en", "a.one.com"),
            ("no letters", "12 345 !", "en", "a.one.com"),
            ("null", None, "tlh", None),
        ],
    )


@pytest.mark.parametrize(
    ("name", "code"),
    [
        ("b.one.com", "fr"),
        ("new.two.com", "de"),
        ("new.four.co.za", "de"),
        ("new.org", "fr"),
        ("new.de", "de"),
        ("declared", "fr"),
        ("misdeclared", "de"),
        ("unknown script", "und"),
    ],
)
def test_strongest_evidence_determines_language(judged, name, code):
    assert judged[name][0] == code and judged[name][1] > 0.7


def test_confidence_is_low_without_evidence_and_zero_without_letters(judged):
    assert judged["new.info"][1] < 0.6
    assert judged["no letters"] == judged["null"] == ("und", 0.0)


def test_text_is_excluded_from_its_own_prior(spark, model):
    likelihoods = np.exp(model.log_likelihoods(NEUTRAL_TEXT))
    [(_, confidence)] = get_language_predictions(
        spark, model, [("alone", NEUTRAL_TEXT, None, "a.b.com")]
    ).values()
    assert confidence == pytest.approx(likelihoods.max() / likelihoods.sum())


def test_extracts_visible_text_declared_language_and_host(spark):
    meta_tag = '<meta content="fr" http-equiv=Content-Language>'
    web_pages = [
        (
            1,
            "https://ann@Www.site.test:80/a",
            '<HTML xml:lang="de-AT"><nav>x</nav>Tag&nbsp;<b>so',
        ),
        (2, "no address", f'{meta_tag}<script>"</p>"</script><!-- <p>x -->oui'),
        (3, None, None),
    ]
    evidence_df = extract_page_evidence(
        spark.createDataFrame(web_pages, "page_id int, url string, html string")
    )
    assert [
        (text.split(), *rest) for _, text, *rest in collect_sorted_rows(evidence_df)
    ] == [
        (["Tag", "so"], "de", "Www.site.test"),
        (["oui"], "fr", None),
        ([], None, None),
    ]


def test_filter_preserves_edge_case_rows_in_target_language(spark, model):
    english_rows = [
        row
        for row in make_edge_case_rows()
        if row[0] is None or row[0] in (21, 100, 200)
    ]
    other_rows = [
        (1, None),
        (2, " "),
        (3, "42"),
        (None, generate_text(1, 40, "de")),
        (100, generate_text(2, 40, "fr")),
    ]
    docs = corpus(spark, english_rows + other_rows)
    filtered_df = filter_by_language(docs, model, wanted=["en"])
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), english_rows)


def test_filter_is_noop_for_empty_input_or_empty_model(spark, model):
    assert collect_sorted_rows(filter_by_language(corpus(spark, []), model)) == []
    unlabelled_df = corpus(spark, [(1, "some text"), (2, None)])
    assert (
        filter_by_language(unlabelled_df, fit_trigram_model(unlabelled_df)).count() == 2
    )


def test_job_is_accurate_on_held_out_documents_and_pages(spark, sample_dir):
    predictions = language.languages_job(spark, sample_dir).collect()
    document_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    # The first URL path segment of a sample page is its language. The job never reads URL paths.
    page_labels = {
        i: url.split("/")[3]
        for i, url in read_rows(sample_dir, "pages", "page_id", "url")
    }
    assert len(predictions) == len(document_labels) + len(page_labels)
    for key, labels in (("doc_id", document_labels), ("page_id", page_labels)):
        held_out_rows = [
            row for row in predictions if row.held_out and row[key] is not None
        ]
        assert (
            np.mean(
                [row.kept and row.language == labels[row[key]] for row in held_out_rows]
            )
            > 0.97
        )
