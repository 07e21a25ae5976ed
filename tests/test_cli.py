"""Test the CLI end to end, from arguments to printed rows."""

import subprocess
import sys
from pathlib import Path

import pytest

from tardigrid import catalog, cli
from tardigrid.cli import main
from tardigrid.sources.feeds import read_recorded_feed
from tests.samples import make_feed_rows, report, write_capture_file, write_tables

LONG_ID = "x" * 200
REPORTS = [
    report("mild", delay=1.0),
    report(LONG_ID, 5, delay=8.0),
    report("punctual", 9),
]


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns the first column of its output."""

    def run_command(*args) -> list[str]:
        main([str(arg) for arg in args])
        lines = capsys.readouterr().out.splitlines()
        return [line.split("|")[1].strip() for line in lines if line.startswith("|")][
            1:
        ]

    return run_command


@pytest.mark.parametrize("command", [["answer", "--input", "nowhere"], ["follow"]])
@pytest.mark.parametrize("mode", [[], ["--mode", "south"]])
def test_missing_or_unknown_mode_fails_before_spark_starts(command, mode):
    result = subprocess.run(
        [sys.executable, "-m", "tardigrid", *command, *mode],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=60,
    )
    assert result.returncode == 2
    assert (
        result.stderr.startswith("usage:")
        and "--mode" in result.stderr.splitlines()[-1]
    )


def test_recorded_feed_works_with_answer_follow_and_ingest_commands(run, tmp_path):
    data_dir = write_tables(tmp_path / "data", feed_lines=make_feed_rows(REPORTS))
    capture_dir = tmp_path / "tape" / "files"
    expected = [LONG_ID, "mild"]
    feed_path = f"{data_dir}/feed_lines.parquet"
    run("record", "--feed-table", feed_path, "--output", capture_dir.parent, "--once")
    assert run("answer", "--mode", "mostdelayed", "--input", capture_dir) == expected
    assert (
        run("follow", "--mode", "mostdelayed", "--captures", capture_dir, "--once")
        == expected
    )
    run("ingest", "--input", capture_dir, "--output", tmp_path / "typed", "--once")
    assert (
        run("answer", "--mode", "mostdelayed", "--table", tmp_path / "typed/reports")
        == expected
    )


def test_socket_recording_resumes_after_reconnect(spark, run, tmp_path, monkeypatch):
    """Simulate two socket connections with file streams."""
    recording_dir, follow_dir, ingest_dir = (
        tmp_path / name for name in ("tape", "boards", "typed")
    )
    for index, (reports, expected_avg) in enumerate(
        [(REPORTS[:2], "4.5"), (REPORTS[2:], "3.0")]
    ):
        data_dir = write_tables(
            tmp_path / f"connection{index}", feed_lines=make_feed_rows(reports)
        )
        lines = read_recorded_feed(spark, data_dir)
        monkeypatch.setattr(cli, "socket_feed", lambda *address, lines=lines: lines)
        run("record", "--host", "feed.invalid", "--output", recording_dir, "--once")
        follow_args = [
            "--captures",
            recording_dir / "files",
            "--output",
            follow_dir,
            "--once",
        ]
        assert run("follow", "--mode", "avgdelay", *follow_args) == [expected_avg]
        run(
            "ingest",
            "--input",
            recording_dir / "files",
            "--output",
            ingest_dir,
            "--once",
        )
        assert run(
            "answer", "--mode", "avgdelay", "--table", ingest_dir / "reports"
        ) == [expected_avg]
    assert spark.read.parquet(str(ingest_dir / "reports")).count() == len(REPORTS)


def test_prints_at_most_1000_rows_but_writes_all(spark, run, tmp_path):
    capture_dir = tmp_path / "files"
    output_dir = tmp_path / "north"
    write_capture_file(
        capture_dir / "a.json",
        [report(at=offset_ms, bearing=0.0) for offset_ms in range(1200)],
    )
    assert (
        len(
            run(
                "answer",
                "--mode",
                "north",
                "--input",
                capture_dir,
                "--output",
                output_dir,
            )
        )
        == 1000
    )
    assert spark.read.parquet(str(output_dir)).count() == 1200


def test_run_command_writes_job_output(run, tmp_path):
    data_dir = write_tables(tmp_path / "data", feed_lines=make_feed_rows(REPORTS))
    printed_ids = run(
        "run", "shred_reports", "--data", data_dir, "--output", tmp_path / "typed"
    )
    assert sorted(printed_ids) == ["0", "1", "2"]
    assert run(
        "answer", "-m", "avgdelay", "--table", tmp_path / "typed/part=reports"
    ) == ["3.0"]


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.jobs())
