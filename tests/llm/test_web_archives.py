"""Test ARC to WARC conversion. All captures, including the corrupt ones, are synthetic."""

import gzip
import io

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tardigrid.llm.__main__ import main
from tardigrid.llm.arc import read_arc
from tardigrid.llm.warc import digest, from_arc, read_warc
from tardigrid.llm.web_archives import convert_archives, read_archives
from tests.comparison import assert_rows_equal, collect_sorted_rows

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(url: str, content: bytes, version: int = 1, year: int = 1996) -> bytes:
    v2_fields = " 200 5d41402a - 207 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.7 {year}1104142103 text/html{v2_fields} {len(content)}\n"
    return header.encode() + content + b"\n"


def make_version_block(version: int) -> bytes:
    return record(
        "filedesc://old.arc", b"%d 0 Nobody\nURL and so on\n" % version, version
    )


def convert_arc_records(*parts: bytes, origin: str = "old.arc") -> list:
    return list(from_arc(read_arc(io.BytesIO(b"".join(parts))), origin))


def make_paths_df(spark, *files):
    rows = [(file and str(file), 1) for file in files]
    return spark.createDataFrame(rows, "path string, position int")


def test_maps_arc_fields_to_warc_headers():
    info, response = convert_arc_records(
        make_version_block(2),
        record("http://a.test/b c", HTTP_RESPONSE_HEADER + b"abc", 2),
    )
    assert info.fields["WARC-Type"] == "warcinfo"
    assert response.fields == {
        "WARC-Type": "response",
        "WARC-Record-ID": response.fields["WARC-Record-ID"],
        "WARC-Date": "1996-11-04T14:21:03Z",
        "Content-Type": "application/http;msgtype=response",
        "WARC-Warcinfo-ID": info.fields["WARC-Record-ID"],
        "WARC-Target-URI": "http://a.test/b%20c",
        "WARC-IP-Address": "192.0.2.7",
        "WARC-Payload-Digest": "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "ARC-Result-Code": "200",
        "ARC-Checksum": "5d41402a",
        "ARC-Offset": "207",
        "ARC-Filename": "old.arc",
    }


def test_record_ids_are_unique_and_deterministic():
    def get_record_ids(origin):
        records = convert_arc_records(
            make_version_block(1),
            *[record("http://a.test/", HTTP_RESPONSE_HEADER)] * 2,
            origin=origin,
        )
        return [rec.fields["WARC-Record-ID"] for rec in records]

    assert get_record_ids("a.arc") == get_record_ids("a.arc")
    assert len({*get_record_ids("a.arc"), *get_record_ids("b.arc")}) == 6


def test_parses_records_using_declared_length_and_latest_version_block():
    header_like_payload = b"\n" + make_version_block(2) + b"WARC/1.1\r\n\r\n\xff\x00"
    records = convert_arc_records(
        make_version_block(1),
        record("ftp://a.test/file", header_like_payload),
        record("dns:a.test", b"a.test. 60 IN A 192.0.2.7"),
        make_version_block(2),
        record("http://a.test/", b"HTTP/0.9 200\n\nold", 2),
        record("http://a.test/", b"", 2),
    )
    expected_types = [
        "warcinfo",
        "resource",
        "response",
        "warcinfo",
        "response",
        "resource",
    ]
    assert [rec.fields["WARC-Type"] for rec in records] == expected_types
    assert [records[index].payload for index in (1, 4, 5)] == [
        header_like_payload,
        b"old",
        b"",
    ]
    round_tripped = read_warc(io.BytesIO(b"".join(rec.to_bytes() for rec in records)))
    assert [rec.block for rec in round_tripped] == [rec.block for rec in records]


def test_preserves_and_flags_unparseable_lines_and_truncated_records():
    capture = record("http://a.test/", HTTP_RESPONSE_HEADER + b"whole")
    _, unparsed, complete, truncated = convert_arc_records(
        make_version_block(1), b"noise\n", capture, capture[:-3]
    )
    assert (unparsed.fields["WARC-Type"], unparsed.block) == ("metadata", b"noise\n")
    assert (complete.payload, "WARC-Truncated" in complete.fields) == (b"whole", False)
    assert (truncated.payload, "WARC-Truncated" in truncated.fields) == (b"who", True)


@pytest.mark.parametrize(
    "start",
    [
        b"<html>\n",
        make_version_block(3),
        record("http://a.test/", HTTP_RESPONSE_HEADER),
    ],
)
def test_rejects_missing_or_unsupported_version_block(start):
    with pytest.raises(ValueError, match="version"):
        convert_arc_records(start)


def test_detects_corrupt_block():
    serialized = convert_arc_records(make_version_block(1))[0].to_bytes()
    with pytest.raises(ValueError, match="damaged"):
        list(read_warc(io.BytesIO(serialized.replace(b"Nobody", b"Nobodx"))))


@pytest.mark.parametrize(("by_date", "original"), [(True, "b"), (False, "a")])
def test_deduplicates_large_payloads_across_files(spark, tmp_path, by_date, original):
    large = b"x" * 1000
    small = b"x" * 999
    huge = bytes(range(256)) * 40_000
    plain_path = tmp_path / "x.arc"
    gzip_path = tmp_path / "in/x.arc.gz"
    empty_path = tmp_path / "empty.arc"
    v1_records = [
        record("a", HTTP_RESPONSE_HEADER + large),
        record("d", HTTP_RESPONSE_HEADER + small),
        record("e", HTTP_RESPONSE_HEADER + small),
    ]
    v2_records = [
        record(url, HTTP_RESPONSE_HEADER + body, 2, 1990)
        for url, body in zip("bcf", (large, large, huge))
    ]
    gzip_path.parent.mkdir()
    gzip_path.write_bytes(
        b"".join(map(gzip.compress, [make_version_block(2), *v2_records]))
    )
    plain_path.write_bytes(b"".join([make_version_block(1), *v1_records]))
    empty_path.touch()

    sources = make_paths_df(spark, plain_path, gzip_path, plain_path, None, empty_path)
    files = convert_archives(
        sources, str(tmp_path / "out"), None if by_date else F.col("url")
    )
    assert files.count() == 2
    records = {
        row.url: row for row in read_archives(files).filter("url IS NOT NULL").collect()
    }
    original_id = records[original].record_id
    expected = {url: ("revisit", original_id, b"") for url in "abc"}
    expected |= {original: ("response", None, large), "f": ("response", None, huge)}
    expected |= {url: ("response", None, small) for url in "de"}
    assert {
        u: (r.record_type, r.refers_to, r.payload) for u, r in records.items()
    } == expected
    assert {records[url].payload_digest for url in "abc"} == {digest(large)}
    assert {row.http_head for row in records.values()} == {
        HTTP_RESPONSE_HEADER.decode()
    }


def test_cli_converts_archives_in_directory(spark, tmp_path):
    crawl_dir, warc_dir, manifest_dir = (
        tmp_path / name for name in ("crawl", "files", "listing")
    )
    crawl_dir.mkdir()
    (crawl_dir / "a.arc.gz").write_bytes(
        gzip.compress(make_version_block(1) + record("a", HTTP_RESPONSE_HEADER))
    )
    (crawl_dir / "notes.txt").write_text("not an archive")
    main(
        [
            "convert-crawl",
            "--data",
            str(crawl_dir),
            "--files",
            str(warc_dir),
            "--output",
            str(manifest_dir),
        ]
    )
    [file] = warc_dir.iterdir()
    assert len(list(read_warc(gzip.open(file)))) == 2
    assert collect_sorted_rows(spark.read.parquet(str(manifest_dir))) == [
        (f"file:{file}",)
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert_rows_equal(
        read_archives(convert_archives(make_paths_df(spark), str(tmp_path))), []
    )


def test_conversion_error_includes_file_name(spark, tmp_path):
    (tmp_path / "notes.arc").write_text("not an archive\n")
    with pytest.raises(PythonException, match="cannot convert .*notes.arc"):
        collect_sorted_rows(
            convert_archives(
                make_paths_df(spark, tmp_path / "notes.arc"), str(tmp_path / "out")
            )
        )
