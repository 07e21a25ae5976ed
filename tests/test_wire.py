"""Tests for parsing raw text lines. All malformed lines here are synthetic."""

import json
import random
from datetime import date, datetime

from tardigrid.plans.quality import audit_payload_fields
from tardigrid.sources.feeds import decode_kafka_records
from tardigrid.sources.wire import (
    parse_feed_reports,
    to_typed_reports,
    parse_lines,
    rejection_reason,
    unwrap_capture_lines,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.samples import make_capture_line, make_feed_line, report


def make_numbered_df(spark, lines, column="value"):
    return spark.createDataFrame(list(enumerate(lines)), f"number int, {column} string")


def read_field(spark, field_name: str, literals) -> dict:
    """Map each JSON literal to its parsed field value, asserting adjacent fields are unaffected."""
    lines = [
        f'{{"attributes":{{"ltype":1,"{field_name}":{literal},"routeid":2}}}}'
        for literal in literals
    ]
    parsed_rows = (
        parse_feed_reports(make_numbered_df(spark, lines)).orderBy("number").collect()
    )
    assert [(row.ltype, row.routeid) for row in parsed_rows] == [(1, 2)] * len(lines)
    return {literal: row[field_name] for literal, row in zip(literals, parsed_rows)}


def test_integer_fields_accept_only_in_range_integer_literals(spark):
    expected = {"5": 5, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "5.0", "5e0", '"5"', '""', "true", "[5]", '{"a":5}']
    )
    assert read_field(spark, "vtype", expected) == expected


def test_double_fields_accept_any_finite_number(spark):
    expected = {"3": 3.0, "-0.5": -0.5, "1e2": 100.0}
    expected |= dict.fromkeys(
        ["1e999", "NaN", '"NaN"', '"Infinity"', '"3"', "null", "[1]"]
    )
    assert read_field(spark, "delay", expected) == expected


def test_string_fields_preserve_scalar_text(spark):
    expected = {
        '" 07"': " 07",
        '""': "",
        '"\\u017d"': "Ž",
        '"[1]"': "[1]",
        '"{}"': "{}",
    }
    expected |= {
        "7": "7",
        "true": "true",
        "null": None,
        "[1]": None,
        "{}": None,
        '{"id":1}': None,
    }
    assert read_field(spark, "id", expected) == expected


def test_timestamps_require_one_to_thirteen_ascii_digits(spark):
    expected = {"1741392000000": 1741392000000, '"0097"': 97, "0": 0}
    expected |= dict.fromkeys(
        ["17413920000000", "-5", "5.0", '"+5"', '" 5"', '"5\\n"', '"٥"']
    )
    assert read_field(spark, "lastupdate", expected) == expected


def test_typed_reports_use_strict_booleans_and_utc_dates(spark):
    lines = [
        make_feed_line(report(at=-1, lf=True, isinactive="false")),
        make_feed_line(report(lf="True", isinactive=" false", lastupdate="soon")),
    ]
    typed_df = to_typed_reports(parse_lines(make_numbered_df(spark, lines)))
    assert collect_sorted_rows(
        typed_df.select("number", "lf", "isinactive", "event_time", "event_date")
    ) == [
        (0, True, False, datetime(2025, 3, 7, 23, 59, 59, 999_000), date(2025, 3, 7)),
        (1, None, None, None, None),
    ]


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_reason(line: str) -> str | None:
    if not line.strip(" \t"):
        return "blank"
    envelope = parse_json_object(line)
    if envelope is None:
        return "bad_envelope"
    if not isinstance(envelope.get("value"), str):
        return "no_value"
    payload = parse_json_object(envelope["value"])
    if payload is None:
        return "bad_payload"
    return None if isinstance(payload.get("attributes"), dict) else "no_attributes"


def damaged(rng: random.Random, text: str) -> str:
    start = rng.randrange(len(text) + 1)
    end = start + rng.choice((0, 0, 1, 1, 5, len(text)))
    return (
        text[:start]
        + rng.choice(["", "", *"{}[]\",:'\\ 0x\t", "null", text])
        + text[end:]
    )


def test_rejection_reasons_match_strict_json_parser(spark):
    rng = random.Random(3)
    valid_json = '{"geometry":{"x":1.5},"attributes":{"id":"7","vtype":"bus","delay":[2],"lat":3}}'
    payloads = [
        "",
        "null",
        "7",
        "[]",
        "{}",
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        f" {valid_json} ",
    ]
    payloads += [
        '{"attributes":{}}',
        '{"attributes":[]}',
        '{"attributes":""}',
        '{"Attributes":{}}',
    ]
    payloads += [
        f'{valid_json},"x":1',
        f'{valid_json}],"x":[1',
        f"{valid_json}}}",
        " { } ",
        valid_json.replace('"', "'"),
    ]
    payloads += [damaged(rng, valid_json) for _ in range(2000)]
    lines = [
        "",
        " \t",
        "null",
        "[]",
        '{"value":7}',
        f'{{"value":{valid_json}}}',
        '{"Value":"{}"}',
    ]
    lines += [
        json.dumps({"other": 1, "value": valid_json}),
        *map(make_capture_line, payloads),
    ]
    lines += [damaged(rng, make_capture_line(valid_json)) for _ in range(2000)]
    parsed_df = parse_lines(
        unwrap_capture_lines(make_numbered_df(spark, lines, "raw_line"))
    )
    results = parsed_df.select("raw_line", "readable", rejection_reason()).collect()
    actual = {line: None if readable else reason for line, readable, reason in results}
    assert actual == {line: expected_reason(line) for line in lines}


def test_audit_reports_raw_json_type_of_each_value(spark):
    literals_by_type = {
        "string": ['"5"', '"null"', '"{}"', '""'],
        "number": ["-0", "1e999", "1e-999", "9" * 60, "0." + "1" * 60],
        "boolean": ["false"],
        "null": ["null"],
        "object": ["{}", '{"id":1}', '{"a":1,"a":2}'],
        "array": ["[]", '[1,"a",{}]', '[{"a":1,"a":2}]'],
    }
    cases = {
        f"{json_type} {literal}": (json_type, literal)
        for json_type, literals in literals_by_type.items()
        for literal in literals
    }
    lines = [
        f'{{"attributes":{{{json.dumps(key)}:{literal}}}}}'
        for key, (_, literal) in cases.items()
    ]
    audit_df = audit_payload_fields(make_numbered_df(spark, lines))
    expected = [(key, json_type, False, 1) for key, (json_type, _) in cases.items()]
    assert_rows_equal(audit_df.filter("not declared"), expected)
    assert_rows_equal(
        audit_df.filter("field = 'id'"), [("id", "missing", True, len(lines))]
    )


def test_kafka_records_are_decoded_to_feed_lines(spark):
    records_df = spark.createDataFrame(
        [("ž".encode(), 1), (None, 2)], "value binary, second int"
    )
    lines_df = decode_kafka_records(
        records_df.selectExpr("value", "timestamp_seconds(second) as timestamp")
    )
    assert collect_sorted_rows(
        lines_df.selectExpr("unix_seconds(received_at)", "value")
    ) == [(1, "ž"), (2, "")]
