"""Builders for synthetic test data: tables, zipped timetables and feeds."""

import io
import struct
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from railtempo.schemas import INPUT_TABLES

EPOCH = datetime(1970, 1, 1)
MONDAY = date(2026, 10, 26)
TUESDAY = date(2026, 10, 27)
WEDNESDAY = date(2026, 10, 28)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def update(
    trip: str,
    stop: str,
    day: date,
    arrival: datetime | None,
    delay: int = 0,
    **overrides: object,
) -> dict:
    """Build a trip update row. The snapshot time defaults to noon on `day`."""
    row = {
        "departure_delay": 0,
        "recuperation_date": datetime.combine(day, time(12)),
        **overrides,
    }
    return {
        "trip_id": trip,
        "stop_id": stop,
        "run_date": day,
        "arrival_time": arrival,
        "arrival_delay": delay,
        **row,
    }


def make_download(
    download_id: int,
    network_id: int,
    day: date,
    content: bytes,
    minute: int | None = None,
) -> dict:
    """Build an archive or blob row. By default, fetch times increase with `download_id`."""
    fetched_at = datetime.combine(day, time(7)) + timedelta(
        minutes=download_id if minute is None else minute
    )
    keys = {
        "archive_id": download_id,
        "blob_id": download_id,
        "network_id": network_id,
        "run_date": day,
    }
    return {**keys, "fetched_at": fetched_at, "content": content}


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def _encode_varint(number: int) -> bytes:
    number, encoded = number % (1 << 64), bytearray()
    while number > 127:
        encoded.append(number & 127 | 128)
        number >>= 7
    return bytes([*encoded, number])


def field(number: int, value: int | float | str | bytes | None) -> bytes:
    """Encode a single protobuf field, or return empty bytes if `value` is None."""
    if value is None:
        return b""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload


def encode_stop_update(
    stop: str | None, arrival: tuple | None = None, departure: tuple | None = None
) -> bytes:
    """Encode a stop time update. `arrival` and `departure` are (time, delay) tuples."""
    events = [
        event and field(2, event[0]) + field(1, event[1])
        for event in (arrival, departure)
    ]
    return field(4, stop) + field(2, events[0]) + field(3, events[1])


def entity(
    trip: str | bytes | None, *stop_updates: bytes, descriptor: str = "described"
) -> bytes:
    """Encode a trip update entity as a field of the feed message."""
    trip_update = field(1, field(1, descriptor)) + b"".join(
        field(2, stop_update) for stop_update in stop_updates
    )
    return field(2, field(1, trip) + field(3, trip_update))


def header(timestamp: int | None, version: str = "2.0") -> bytes:
    return field(1, field(1, version) + field(3, timestamp))


def unix_time(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(seconds=1)


def timetable(*trips: str, **extra_tables: str) -> bytes:
    """Build a zipped GTFS timetable with all trips on route `R`."""
    tables = {
        "trips": "trip_id,route_id\n" + "".join(f"{trip},R\n" for trip in trips),
        "routes": "route_id,route_long_name\nR,North - South\n",
        **extra_tables,
    }
    return make_zip({f"{name}.txt": text for name, text in tables.items()})


def feed(**delays: int) -> bytes:
    """Build a GTFS Realtime feed with one arrival per trip, delayed by the given number of seconds."""
    noon = unix_time(datetime.combine(MONDAY, time(12)))
    return header(noon) + b"".join(
        entity(trip, encode_stop_update("P", (noon, delay)))
        for trip, delay in delays.items()
    )
