"""Decode GTFS-realtime feeds.

Each blob is first split into slices on entity boundaries, without decoding the entities. Spark repartitions the
slices so that even the largest network's feed is decoded in parallel, then flattens and casts the nested result.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.functions.clock import from_epoch
from railtempo.schemas import BYTES, FEED_TRIP_UPDATE, INT, LONG, TEXT, struct
from railtempo.sources.content import inspect_content, explode_content
from railtempo.sources.downloads import deduplicate_downloads, readable, with_content
from railtempo.sources.messages import (
    as_record,
    as_text,
    get_message_class,
    to_spark_type,
    try_parse,
)
from railtempo.storage.scratch import materialize

SLICE_BYTES = 256 << 10

# Trip and stop `schedule_relationship` values from the GTFS-realtime specification.
TRIP_CANCELLED = 3
STOP_SKIPPED = 1

_INSPECTION_SCHEMA = struct(
    problem=TEXT,
    version=TEXT,
    incrementality=INT,
    feed_ts=LONG,
    entities=LONG,
    trip_entities=LONG,
    stop_updates=LONG,
)
_SLICE_SCHEMA = struct(_slice=INT, content=BYTES)
_ENTITY_SCHEMA = struct(feed_ts=LONG, id=TEXT, trip_update=FEED_TRIP_UPDATE)
_FULL_ENTITY_SCHEMA = struct(
    feed_ts=LONG, incrementality=INT, entity=to_spark_type("Entity")
)


def _inspect(content: bytes) -> dict:
    feed = try_parse(get_message_class("Feed"), content)
    if feed is None:
        return {"problem": "malformed message"}
    if not feed.HasField("header"):
        return {"problem": "no header"}
    header = as_record(feed.header)
    stop_counts = [
        len(entity.trip_update.stop_time_update)
        for entity in feed.entity
        if entity.HasField("trip_update")
    ]
    return {
        "version": header.get("version"),
        "incrementality": header.get("incrementality"),
        "feed_ts": feed.header.timestamp,
        "entities": len(feed.entity),
        "trip_entities": len(stop_counts),
        "stop_updates": sum(stop_counts),
    }


def _slice(content: bytes, slice_bytes: int) -> Iterator[tuple]:
    """Split a feed into smaller feeds of roughly `slice_bytes`, each with the original header."""
    envelope_class = get_message_class("Envelope")
    feed = envelope_class.FromString(content)
    entities, size = [], 0
    for index, entity in enumerate(feed.entity, 1):
        entities.append(entity)
        size += len(entity)
        if size >= slice_bytes or index == len(feed.entity):
            yield index, envelope_class(
                header=feed.header, entity=entities
            ).SerializeToString()
            entities, size = [], 0


def _decode(content: bytes) -> Iterator[tuple]:
    feed = get_message_class("Feed").FromString(content)
    for entity in feed.entity:
        trip_update = None
        if entity.HasField("trip_update"):
            trip, stops = entity.trip_update.trip, []
            for stop in entity.trip_update.stop_time_update:
                arrival, departure = stop.arrival, stop.departure
                events = (arrival.time, arrival.delay), (
                    departure.time,
                    departure.delay,
                )
                stops.append(
                    (as_text(stop.stop_id), *events, stop.schedule_relationship)
                )
            trip_update = (
                as_text(trip.trip_id),
                as_text(trip.start_date),
                trip.schedule_relationship,
            ), stops
        yield feed.header.timestamp, as_text(entity.id), trip_update


def _decode_without_defaults(content: bytes) -> Iterator[tuple]:
    feed = get_message_class("Feed").FromString(content)
    for entity in feed.entity:
        yield feed.header.timestamp, as_text(entity.id), as_record(entity).get(
            "trip_update"
        )


def _decode_full_entities(content: bytes) -> Iterator[tuple]:
    feed = get_message_class("Envelope").FromString(content)
    entity_class = get_message_class("Entity", whole=True)
    for entity_bytes in feed.entity:
        entity = try_parse(entity_class, entity_bytes)
        yield feed.header.timestamp, feed.header.incrementality, (
            None if entity is None else as_record(entity)
        )


def check_blobs(blobs: DataFrame) -> DataFrame:
    """Add feed metadata, counts and a `problem` column, which is null if the blob parses and has a header."""
    return blobs.withColumn(
        "_found", inspect_content(_inspect, _INSPECTION_SCHEMA)
    ).select(*blobs.columns, "_found.*")


def latest_daily_blobs(blobs: DataFrame) -> DataFrame:
    """Return the most recently fetched valid blob for each network and day."""
    return with_content(
        materialize(readable(deduplicate_downloads(check_blobs(blobs), "blob_id"))),
        blobs,
        "blob_id",
    )


def _repartition_slices(
    blobs: DataFrame, keep_cols: Sequence[str], slice_bytes: int
) -> DataFrame:
    slices = explode_content(
        blobs.select(*keep_cols, "content"),
        partial(_slice, slice_bytes=slice_bytes),
        _SLICE_SCHEMA,
    )
    # Include `keep_cols` in the hash, or all downloads with identical content would land in the same partition.
    rebalanced = slices.withColumn(
        "_slice", F.xxhash64(*keep_cols, "_slice", "content")
    ).hint("rebalance", "_slice")
    return rebalanced.drop("_slice")


def decode_entities(
    blobs: DataFrame,
    *keep_cols: str,
    as_sent: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Decode valid blobs into one nested row per entity, passing through `keep_cols`.

    Unset trip update fields take their protobuf defaults (0 or an empty string). With `as_sent` they are null
    instead, at the cost of slower decoding.
    """
    return explode_content(
        _repartition_slices(blobs, keep_cols, slice_bytes),
        _decode_without_defaults if as_sent else _decode,
        _ENTITY_SCHEMA,
    )


def decode_whole_entities(blobs: DataFrame, *keep_cols: str) -> DataFrame:
    """Decode every `entity` in valid blobs, including vehicles and alerts.

    Unset fields and malformed entities are null.
    """
    return explode_content(
        _repartition_slices(blobs, keep_cols, SLICE_BYTES),
        _decode_full_entities,
        _FULL_ENTITY_SCHEMA,
    )


def _event_columns(event: str) -> list[Column]:
    time = F.col(f"_stop.{event}.time")
    delay = F.col(f"_stop.{event}.delay")
    return [
        F.when(time != 0, from_epoch(time)).alias(f"{event}_time"),
        F.coalesce(delay.cast("bigint"), F.lit(0)).alias(f"{event}_delay"),
    ]


def flatten_entities(entities: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten entities into one typed row per stop update, with `keep_cols` appended.

    The entity ID is used as `trip_id`. Unset times become null but unset delays become 0, so a stop without an
    arrival still counts toward mean delays. Entities without stop updates produce no rows.
    """
    stops = entities.select(
        "id",
        from_epoch("feed_ts").alias("recuperation_date"),
        *keep_cols,
        F.explode("trip_update.stop_time_update").alias("_stop"),
    )
    return stops.select(
        F.col("id").alias("trip_id"),
        F.coalesce("_stop.stop_id", F.lit("")).alias("stop_id"),
        *_event_columns("departure"),
        *_event_columns("arrival"),
        "recuperation_date",
        *keep_cols,
    )


def read_stop_updates(blobs: DataFrame, *keep_cols: str) -> DataFrame:
    """Decode valid blobs into typed stop updates, with `keep_cols` appended."""
    return flatten_entities(decode_entities(blobs, *keep_cols), *keep_cols)
