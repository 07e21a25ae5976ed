"""Building reports, lines and tables. All of it, the corrupt text too, is made up for the tests."""

import json
import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tardigrid.schema import ATTRIBUTES

MIDNIGHT_MS = 1_741_392_000_000
NAN, INF = float("nan"), float("inf")

_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_GEOMETRY = pa.struct(
    {
        "x": pa.float64(),
        "y": pa.float64(),
        "spatialreference": pa.struct({"wkid": pa.int32()}),
    }
)
SCHEMAS = {
    "reports": pa.schema(
        {"report_id": pa.int64()}
        | {name: _TYPES[dtype] for name, dtype in ATTRIBUTES.items()}
        | {"geometry": _GEOMETRY}
    ),
    "feed_lines": pa.schema(
        {
            "message_id": pa.int64(),
            "received_at": pa.timestamp("us", "UTC"),
            "value": pa.string(),
        }
    ),
    "capture_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "raw_line": pa.string()}
    ),
}


def report(vehicle_id: str | None = "1", at: int = 0, **overrides) -> dict:
    """Return the attributes of a valid, active report timed ``at`` ms after ``MIDNIGHT_MS``."""
    return {
        "id": vehicle_id,
        "vtype": 2,
        "ltype": 2,
        "lat": 38.0,
        "lng": -46.0,
        "bearing": 90.0,
        "lineid": 1,
        "linename": "T1",
        "routeid": 11,
        "course": "00101",
        "lf": "true",
        "delay": 0.0,
        "laststopid": 100,
        "finalstopid": 199,
        "isinactive": "false",
        "lastupdate": str(MIDNIGHT_MS + at),
        "globalid": f"{{{vehicle_id}-{at}}}",
    } | overrides


def make_feed_line(attributes: dict) -> str:
    return json.dumps({"geometry": None, "attributes": attributes}, ensure_ascii=False)


def make_capture_line(value: str) -> str:
    return json.dumps({"value": value}, separators=(",", ":"))


def make_archive_rows(reports: Iterable[dict]) -> list[dict]:
    return [
        {"report_id": report_id, **record} for report_id, record in enumerate(reports)
    ]


def make_feed_rows(reports: Iterable[dict], first_id: int = 0) -> list[dict]:
    """Build feed rows in input order, using the running maximum event time as the arrival time."""
    rows, arrival_ms = [], 0
    for message_id, record in enumerate(reports, first_id):
        arrival_ms = max(arrival_ms, int(record["lastupdate"]))
        rows.append(
            {
                "message_id": message_id,
                "received_at": arrival_ms * 1000,
                "value": make_feed_line(record),
            }
        )
    return rows


def make_capture_rows(reports: Iterable[dict], file_name: str = "a.json") -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "raw_line": make_capture_line(make_feed_line(record)),
        }
        for line_no, record in enumerate(reports, 1)
    ]


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_capture_file(
    path: Path, reports: Iterable[dict], more: Iterable[str] = ()
) -> None:
    lines = [*(make_capture_line(make_feed_line(record)) for record in reports), *more]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def backdate(path: Path, days: int) -> None:
    """Move a file's modification time back by ``days`` to simulate a file from an old backlog."""
    mtime = path.stat().st_mtime - days * 86_400
    os.utime(path, (mtime, mtime))


def delete_last_commit(job_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


# The last two ids sort one way by code point and the other way in UTF-16.
_IDS = (
    None,
    "",
    "1",
    "01",
    " 1",
    "2",
    "3",
    "4",
    "a",
    "A",
    "[1]",
    "Ž",
    "￮",
    "\U0001f68b",
)
_GAPS_MS = (
    1,
    9_999,
    *[10_000] * 9,
    *[60_000] * 6,
    179_999,
    180_000,
    180_000,
    180_001,
    900_000,
)
_LAGS_MS = (*[0, 1, 500] * 5, 30_000, 180_000, 180_001, -180_000, -180_001, 3_600_000)
_COORDINATES = ((38.0, -46.0), (0.0005, -0.0005), (89.9985, 10.0), (-12.0, 179.9995))
_EDGE_CASE_VALUES = {
    "lastupdate": (
        "",
        "soon",
        "0",
        "97",
        "0000000000097",
        "17413920000000",
        "-5",
        " 5",
        "5\n",
    ),
    "isinactive": ("true", "true", "true", "False", " false", "0"),
    "lf": ("false", "True"),
    "delay": (NAN, INF, -INF, 10_000.0),
    "bearing": (NAN, 405.0, -45.0),
    "lat": (NAN, 999.0, 90.0, 0.0),
    "lng": (INF, -180.0, 0.0),
    "vtype": (2, 5),
    "lineid": (-1, 2),
    "laststopid": (-(2**31), 2**31 - 1),
    "finalstopid": (198,),
}
_MALFORMED_VALUES = (
    "",
    "  ",
    "null",
    "[]",
    "ping\r",
    '{"heartbeat":true}',
    '{"attributes":{}}',
    '{"attributes":[]}',
    '{"Attributes":{"id":"1"}}',
    '{"attributes":{"id":7,"vtype":5.0,"delay":"3","isinactive":false,"lastupdate":98,"x":[1]}}',
    '{"attributes":{"id":{"a":1},"vtype":5,"bearing":0,"isinactive":"false","a/b":null,"":1e3}}',
    '{"attributes":{"id":"timeless","vtype":5,"laststopid":3,"isinactive":"false"}}',
    make_feed_line(report("cut", delay=99.0))[:-1],
    make_feed_line(report("glued", delay=99.0)) * 2,
    f"[{make_feed_line(report('listed', delay=99.0))}]",
)
_MALFORMED_LINES = (
    "",
    " \t",
    "\r",
    "{}",
    "7",
    '{"value":null}',
    '{"value":7}',
    '{"value":"{',
    "[{}]",
)
_FILE_NAMES = ("a.json", "A.json", "_b c+%41.json", "x/y=ž.json")


def _generate_dirty_reports(
    rng: random.Random, vehicle_id: str | None, count: int, gap_days: int
) -> list[tuple]:
    """Generate (arrival time, attributes) pairs for one vehicle, working backward in time."""
    offset_ms, stop, delay = (
        600_000 - rng.choice((0, 0, 10_000, 180_000)),
        rng.randrange(12),
        1.0,
    )
    (lat, lng), vtype = rng.choice(_COORDINATES), (
        5 if vehicle_id in (None, "a", "hot") else 2
    )
    first_stop = 500 if vehicle_id == "3" else 100 if vtype == 5 else 110
    messages = []
    for index in range(count):
        stop = (stop + rng.choice((0, 0, 1, 1, 2))) % 12
        delay = rng.choice((delay, delay, delay, -1.0, 0.0, 0.5, 2.0, 5.0))
        record = report(
            vehicle_id,
            offset_ms,
            vtype=vtype,
            delay=delay,
            laststopid=first_stop + stop,
            bearing=rng.choice((-1.0, 0.0, 45.0, 45.1, 135.0, 314.9, 315.0, 360.0)),
            lat=lat + rng.uniform(-0.001, 0.001),
            lng=(lng + rng.uniform(-0.001, 0.001) + 180) % 360 - 180,
        )
        for name, values in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.06:
                record[name] = rng.choice((None, *values))
        correction = record | {
            "delay": rng.choice((None, 0.0, 7.0)),
            "laststopid": first_stop,
        }
        inactive_record = record | {"isinactive": "true"}
        extra_records = rng.choice(
            [[]] * 12 + [[record], [record] * 3, [correction], [inactive_record]]
        )
        messages += [
            (MIDNIGHT_MS + offset_ms + rng.choice(_LAGS_MS), payload)
            for payload in (record, *extra_records)
        ]
        offset_ms -= (
            86_400_000 * gap_days if index == count * 2 // 3 else rng.choice(_GAPS_MS)
        )
    return messages


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate dirty rows for all three tables, with one train sending a third of the reports."""
    rng = random.Random(seed)
    counts = dict.fromkeys(_IDS, 45) | {"hot": 320, "once": 1}
    messages = [
        message
        for vehicle_id, count in counts.items()
        for message in _generate_dirty_reports(
            rng, vehicle_id, count, rng.choice((1, 3))
        )
    ]
    messages.sort(key=lambda message: message[0])

    archived = [
        record
        for _, record in messages[:-15]
        if rng.random() < 0.9 and record["id"] != "4"
    ]
    reports = make_archive_rows(archived)
    for row in reports[::2]:
        spatial_reference = {"wkid": rng.choice((4326, 4326, 4326, 5514, None))}
        row["geometry"] = {
            "x": row["lng"],
            "y": row["lat"],
            "spatialreference": spatial_reference,
        }
    reports += rng.choices(reports, k=40)

    raw_messages = [
        (arrival * 1000, make_feed_line(record)) for arrival, record in messages
    ]
    raw_messages += [
        (rng.choice(raw_messages)[0] + 20_000_999, malformed)
        for malformed in _MALFORMED_VALUES
    ]
    raw_messages.sort(key=lambda message: message[0])
    feed = [
        {"message_id": 3 * index - 50, "received_at": arrival, "value": value}
        for index, (arrival, value) in enumerate(raw_messages)
    ]
    captures = [
        {"file_name": rng.choice(_FILE_NAMES), "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(
            [*(make_capture_line(v) for _, v in raw_messages), *_MALFORMED_LINES], 1
        )
    ]
    for rows in (reports, feed, captures):
        rng.shuffle(rows)
    return {"reports": reports, "feed_lines": feed, "capture_lines": captures}
