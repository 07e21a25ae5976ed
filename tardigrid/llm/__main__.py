"""CLI for the corpus jobs: ``python -m tardigrid.llm JOB --data IN --output OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tardigrid.llm.bpe import bpe_round_trip_job
from tardigrid.llm.exact_dedup import exact_duplicates_job
from tardigrid.llm.files import list_files
from tardigrid.llm.language import languages_job
from tardigrid.llm.mixing import source_mix_job
from tardigrid.llm.quality import quality_scores_job
from tardigrid.llm.search import similar_documents_job
from tardigrid.llm.secret_scan import secret_spans_job
from tardigrid.llm.simhash import near_duplicates_job
from tardigrid.llm.token_files import token_files_job
from tardigrid.llm.web_archives import convert_archives
from tardigrid.session import build_session
from tardigrid.sinks.tables import write_table


def _convert_crawl(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Convert all ARC files below the data folder to WARC, and list the new files."""
    return convert_archives(list_files(spark, data_dir, "*.{arc,arc.gz}"), output)


JOBS = {
    "convert-crawl": _convert_crawl,
    "languages": languages_job,
    "quality": quality_scores_job,
    "secrets": secret_spans_job,
    "exact-duplicates": exact_duplicates_job,
    "near-duplicates": near_duplicates_job,
    "similar": similar_documents_job,
    "mix": source_mix_job,
    "bpe": bpe_round_trip_job,
    "token-files": token_files_job,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tardigrid.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="holds the input"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="a new result table"
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--files",
                required=True,
                metavar="FOLDER",
                help="for its files, index or ledger",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    spark = build_session(f"tardigrid {arguments.job}")
    job_dirs = (
        [arguments.data, arguments.files] if "files" in arguments else [arguments.data]
    )
    write_table(JOBS[arguments.job](spark, *job_dirs), arguments.output).show(
        truncate=80
    )


if __name__ == "__main__":
    main()
