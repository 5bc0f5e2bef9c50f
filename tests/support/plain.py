"""Naive reference readers for archives and feeds, implemented independently of the library to verify its output."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from railtempo.schemas import GTFS_TABLES
from tests.support.build import EPOCH


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def unzip(content: bytes) -> dict[str, bytes] | None:
    """Return an archive's contents keyed by file name, or None if it is not a valid ZIP file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except zipfile.BadZipFile:
        return None


def table_of(member: str) -> str:
    return re.sub(r"\.txt$", "", member.split("/")[-1])


def parse_csv_rows(content: bytes) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]


def fit(text: str | None, data_type: str) -> object:
    """Cast a string to the given type, returning None if it is empty, malformed or out of range."""
    if not text or data_type == "string":
        return text or None
    if data_type == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if data_type == "date":
        try:
            return (
                date(int(text[:4]), int(text[4:6]), int(text[6:]))
                if re.fullmatch("[0-9]{8}", text)
                else None
            )
        except ValueError:
            return None
    limit = 2**31 if data_type == "int" else 2**63
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def read_text_records(archive: dict, table: str) -> list[dict]:
    """Return a table's rows as strings keyed by column name, or an empty list if the table is missing."""
    header, *rows = parse_csv_rows(archive["tables"].get(table, b"")) or [[]]
    return [
        {name: (row + [""] * len(header))[header.index(name)] for name in header}
        for row in rows
    ]


def read_typed_records(archive: dict, table: str) -> list[dict]:
    """Return a table's rows cast to its schema in `GTFS_TABLES`."""
    column_types = {
        column.name: column.dataType.simpleString() for column in GTFS_TABLES[table]
    }
    return [
        {
            name: fit(row.get(name), data_type)
            for name, data_type in column_types.items()
        }
        for row in read_text_records(archive, table)
    ]


def _decode_fields(message: bytes) -> dict[int, list]:
    stream = io.BytesIO(message)
    fields = defaultdict(list)

    def read_bytes(count: int) -> bytes:
        if len(chunk := stream.read(count)) < count:
            raise ValueError("cut off")
        return chunk

    def read_varint() -> int:
        byte = read_bytes(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("no such wire type")
        fields[field_number].append(readers[wire_type]())
    return fields


def _last_field_value(fields: dict, field_number: int, default: object) -> object:
    return fields[field_number][-1] if fields[field_number] else default


def _event(stop_update: dict, field_number: int) -> tuple[datetime | None, int]:
    event = _decode_fields(_last_field_value(stop_update, field_number, b""))
    time, delay = (
        (_last_field_value(event, field, 0) + 2**63) % 2**64 - 2**63 for field in (2, 1)
    )
    return EPOCH + timedelta(seconds=time) if time else None, delay


def decode(content: bytes) -> dict | None:
    """Decode a feed into its timestamp, entity counts and stop time updates. Return None if it is unreadable."""
    try:
        feed = _decode_fields(content)
        if not feed[1]:
            return None
        timestamp = _last_field_value(_decode_fields(feed[1][-1]), 3, 0)
        entities = [_decode_fields(entity) for entity in feed[2]]
        updates = [
            (
                _last_field_value(entity, 1, b"").decode(),
                _last_field_value(stop_update, 4, b"").decode(),
                *_event(stop_update, 3),
                *_event(stop_update, 2),
            )
            for entity in entities
            for stop_update in map(
                _decode_fields, _decode_fields(_last_field_value(entity, 3, b""))[2]
            )
        ]
    except ValueError:
        return None
    snapshot_time = EPOCH + timedelta(seconds=timestamp)
    return {
        "stamp": timestamp,
        "entities": len(entities),
        "trip_entities": sum(bool(entity[3]) for entity in entities),
        "updates": [(*update, snapshot_time) for update in updates],
    }


def readable_archives(data_dir: str) -> Iterator[dict]:
    for row in read_table_rows(data_dir, "timetable_archives"):
        if (files := unzip(row["content"])) is not None:
            tables = {table_of(name): content for name, content in files.items()}
            yield {**row, "id": row["archive_id"], "files": files, "tables": tables}


def readable_blobs(data_dir: str) -> Iterator[dict]:
    for row in read_table_rows(data_dir, "feed_blobs"):
        if (feed := decode(row["content"])) is not None:
            yield {**row, "id": row["blob_id"], **feed}


def daily(downloads: Iterator[dict], since: date = date.min) -> list[dict]:
    """Return the latest download for each network and run date, sorted by run date."""
    sorted_downloads = sorted(
        downloads, key=lambda row: (row["run_date"], row["fetched_at"], row["id"])
    )
    return list(
        {
            (row["network_id"], row["run_date"]): row
            for row in sorted_downloads
            if row["run_date"] >= since
        }.values()
    )


def group_by(items: Iterator, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)
