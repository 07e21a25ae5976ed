"""Schemas for vehicle reports and their raw source formats."""

from collections.abc import Iterable

# Report attributes and their wire types. Flags and the timestamp are serialized as strings.
ATTRIBUTES = {
    "id": "string",
    "vtype": "int",
    "ltype": "int",
    "lat": "double",
    "lng": "double",
    "bearing": "double",
    "lineid": "int",
    "linename": "string",
    "routeid": "int",
    "course": "string",
    "lf": "string",
    "delay": "double",
    "laststopid": "int",
    "finalstopid": "int",
    "isinactive": "string",
    "lastupdate": "string",
    "globalid": "string",
}

# Feed codes: the vtype for trains, the sentinel for an unknown bearing, and the spatial
# reference id of the WGS 84 latitude/longitude coordinate system.
TRAIN_VTYPE = 5
UNKNOWN_BEARING = -1.0
WGS84 = 4326

FEED_SCHEMA = "message_id bigint, received_at timestamp, value string"
CAPTURE_SCHEMA = "file_name string, line_no bigint, raw_line string"
ARCHIVE_SCHEMA = ", ".join(
    [
        "report_id bigint",
        *(f"{name} {data_type}" for name, data_type in ATTRIBUTES.items()),
        "geometry struct<x: double, y: double, spatialreference: struct<wkid: int>>",
    ]
)

# Column types of the typed reports that the library stores.
_TYPED_COLUMNS = ATTRIBUTES | {
    "lf": "boolean",
    "isinactive": "boolean",
    "lastupdate": "bigint",
    "event_time": "timestamp",
    "event_date": "date",
}
TYPED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TYPED_COLUMNS.items()
)


def build_attributes_type(fields: Iterable[str] = ATTRIBUTES) -> str:
    """Build the attributes' wire struct type, pruned to ``fields`` so the parser skips the rest."""
    fields_ddl = ", ".join(f"{name}: {ATTRIBUTES[name]}" for name in fields)
    return f"struct<{fields_ddl}>"
