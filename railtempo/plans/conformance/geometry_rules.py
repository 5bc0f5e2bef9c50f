"""Spatial validation rules: zone geometry, stop-to-shape distance and pathway reachability within stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.functions.geo import distance_to_segment_m, position
from railtempo.operators.joins import lookup_join, salted_join
from railtempo.operators.ordered import with_running_aggregates, running_last
from railtempo.plans.conformance.findings import (
    DOWNLOAD_ID,
    check,
    union_findings,
    error,
    warning,
)
from railtempo.plans.conformance.opened import Timetables
from railtempo.plans.conformance.row_rules import BOARDING_AREA, ENTRANCE, PLATFORM
from railtempo.plans.conformance.specification import ZONES_FILE
from railtempo.storage.scratch import materialize, materialize_with_metric

MAX_METRES_FROM_SHAPE = 100

_ZONES_SCHEMA = "type string, features array<struct<type string, id string, geometry struct<type string, coordinates string>>>"
_POLYGON_SCHEMA = "array<array<array<double>>>"
_HAS_INVALID_COORDINATES = "exists(ring, point -> (abs(get(point, 0)) <= 180 AND abs(get(point, 1)) <= 90) IS NOT TRUE)"
_MIN_BAND_DEGREES = 1e-9
# Tolerance in square degrees, larger than the floating-point error for collinear points.
_ORIENTATION_EPSILON = 1e-12
_STOP_KEY = [DOWNLOAD_ID, "stop_id"]


def _rings(geometry: Column) -> Column:
    """Return the rings of a Polygon or MultiPolygon, or null for any other geometry type."""
    polygon, multipolygon = (
        F.from_json(geometry["coordinates"], schema)
        for schema in (_POLYGON_SCHEMA, f"array<{_POLYGON_SCHEMA}>")
    )
    return F.when(geometry["type"] == "Polygon", polygon).when(
        geometry["type"] == "MultiPolygon", F.flatten(multipolygon)
    )


def _edges_by_latitude_band(zones: DataFrame) -> DataFrame:
    """Return one row per ring edge (`side`) and latitude `band` it touches. Band height is the ring's mean edge height."""
    rings = zones.select(DOWNLOAD_ID, "id", F.explode("rings").alias("ring")).filter(
        f"size(ring) > 4 AND NOT {_HAS_INVALID_COORDINATES}"
    )
    end_vertices = F.slice("ring", 2, F.size("ring"))
    edges = F.transform(
        end_vertices,
        lambda end, index: F.struct(
            F.col("ring")[index].alias("start"), end.alias("end")
        ),
    )
    total_edge_height = F.aggregate(
        edges,
        F.lit(0.0),
        lambda acc, edge: acc + F.abs(edge["end"][1] - edge["start"][1]),
    )
    band_height = F.greatest(
        total_edge_height / F.size(end_vertices), F.lit(_MIN_BAND_DEGREES)
    )
    rings = rings.withColumns(
        {"ring_id": F.xxhash64("ring"), "height": band_height, "sides": edges}
    )
    bands = F.sequence(
        *(
            F.floor(F.col("side")[endpoint][1] / F.col("height"))
            for endpoint in ("start", "end")
        )
    )
    exploded_edges = rings.withColumn("side", F.explode("sides"))
    return exploded_edges.select(
        DOWNLOAD_ID, "id", "ring_id", "side", F.explode(bands).alias("band")
    ).distinct()


def _ring_self_intersections(zones: DataFrame) -> DataFrame:
    """Flag self-intersecting rings in `crossed`. Only edges that share a latitude band are compared."""

    def straddles_line(line: Column, edge: Column) -> Column:
        """Return whether the endpoints of `edge` lie on opposite sides of `line`."""
        (x1, y1), (x2, y2) = (
            (line[endpoint][0], line[endpoint][1]) for endpoint in ("start", "end")
        )
        orientations = [
            (x2 - x1) * (edge[endpoint][1] - y1) - (y2 - y1) * (edge[endpoint][0] - x1)
            for endpoint in ("start", "end")
        ]
        return (F.least(*orientations) < -_ORIENTATION_EPSILON) & (
            F.greatest(*orientations) > _ORIENTATION_EPSILON
        )

    band_key = [DOWNLOAD_ID, "ring_id", "band"]
    edges = materialize(_edges_by_latitude_band(zones))
    edge_pairs = salted_join(
        edges,
        edges.select(*band_key, F.col("side").alias("other")).distinct(),
        band_key,
        "side",
    )
    intersects = straddles_line(F.col("side"), F.col("other")) & straddles_line(
        F.col("other"), F.col("side")
    )
    return edge_pairs.groupBy(DOWNLOAD_ID, "id", "ring_id").agg(
        F.bool_or(intersects).alias("crossed")
    )


def check_zones(timetables: Timetables) -> DataFrame:
    """Check for malformed GeoJSON FeatureCollections, invalid zone IDs or geometries, and references to unknown zones."""
    json_text = F.expr("string(listagg(content) WITHIN GROUP (ORDER BY part))")
    files = materialize(
        timetables.zones.groupBy(DOWNLOAD_ID).agg(
            F.from_json(json_text, _ZONES_SCHEMA).alias("file")
        )
    )
    zones = files.select(DOWNLOAD_ID, F.inline("file.features")).withColumn(
        "rings", _rings(F.col("geometry"))
    )
    zone_id_counts = (
        zones.dropna(subset="id")
        .groupBy(DOWNLOAD_ID, F.col("id").alias("value"))
        .agg(F.count("*").alias("zones"))
    )
    location_id_filter = "column_name = 'location_id' OR defines AND id_name IN ('stop_id', 'location_group_id')"
    location_ids = lookup_join(
        timetables.values.filter(location_id_filter),
        files.select(DOWNLOAD_ID),
        DOWNLOAD_ID,
        "left_semi",
    )
    is_malformed = "NOT file.type <=> 'FeatureCollection' OR file.features IS NULL"
    is_unclosed_ring = "size(ring) < 4 OR get(ring, 0) != try_element_at(ring, -1)"
    return union_findings(
        check(files, ZONES_FILE, error("malformed_zones", is_malformed)),
        check(
            zones,
            ZONES_FILE,
            error("zone_without_id", "coalesce(id, '') = ''"),
            error(
                "zone_without_area",
                "NOT type <=> 'Feature' OR (size(rings) > 0) IS NOT TRUE",
            ),
            error(
                "invalid_ring",
                f"exists(rings, ring -> {is_unclosed_ring} OR {_HAS_INVALID_COORDINATES})",
            ),
            example="id",
        ),
        check(
            _ring_self_intersections(zones),
            ZONES_FILE,
            error("ring_crosses_itself", "crossed"),
            example="id",
        ),
        check(
            zone_id_counts,
            ZONES_FILE,
            error("repeated_key", "zones > 1"),
            example="value",
            weight="zones",
        ),
        check(
            lookup_join(location_ids, zone_id_counts, [DOWNLOAD_ID, "value"], "left"),
            F.concat_ws(".", "table_name", "column_name"),
            error(
                "dangling_id",
                "column_name = 'location_id' AND value IS NOT NULL AND zones IS NULL",
            ),
            error(
                "id_shared_with_zone",
                "column_name != 'location_id' AND zones IS NOT NULL",
            ),
            example="value",
            weight="copies",
        ),
    )


def check_stops_on_shapes(timetables: Timetables) -> DataFrame:
    """Check for stops that are too far from the shape of a trip that serves them."""
    shape_key = [DOWNLOAD_ID, "shape_id"]
    trip_key = [DOWNLOAD_ID, "trip_id"]
    point = position("typed.shape_pt_lat", "typed.shape_pt_lon").alias("end")
    points = (
        timetables.table("shapes")
        .select(*shape_key, "typed.shape_pt_sequence", point)
        .dropna()
    )
    segments = with_running_aggregates(
        points,
        shape_key,
        ["shape_pt_sequence", "end"],
        {"start": running_last(F.col("end"))},
    ).dropna()
    stop_times = lookup_join(
        timetables.table("stop_times"),
        timetables.by_id("trips", "trip_id", "shape_id"),
        trip_key,
    )
    shape_stops = lookup_join(
        stop_times.select(*shape_key, "stop_id").distinct(),
        timetables.places("stop_id", "place"),
        _STOP_KEY,
    )
    shape_stops = materialize(
        shape_stops.select(*shape_key, "stop_id", "place.position").dropna()
    )
    min_distance_m = F.min(
        distance_to_segment_m(F.col("position"), F.col("start"), F.col("end"))
    ).alias("metres")
    stop_distances = (
        salted_join(shape_stops, segments, shape_key, "stop_id")
        .groupBy(*shape_key, "salt", "stop_id")
        .agg(min_distance_m)
    )
    distance_rule = warning("stop_far_from_shape", f"metres > {MAX_METRES_FROM_SHAPE}")
    return check(stop_distances, "shapes", distance_rule, example="stop_id")


def _entrance_reachability(pathways: DataFrame, stops: DataFrame) -> DataFrame:
    """Use breadth-first search to find locations reachable from an entrance (`inwards`) and those that can reach one."""
    edges = materialize(
        pathways.selectExpr(
            DOWNLOAD_ID,
            "stack(4, from_stop_id, to_stop_id, true, true, to_stop_id, from_stop_id, false, true, "
            "to_stop_id, from_stop_id, true, two_way, from_stop_id, to_stop_id, false, two_way) "
            "AS (stop_id, next_id, inwards, is_open)",
        ).filter("is_open")
    )
    entrances = stops.filter(f"location_type = {ENTRANCE}")
    visited = entrances.select(
        *_STOP_KEY,
        F.explode(F.lit([True, False])).alias("inwards"),
        F.lit(True).alias("is_new"),
    )
    while True:
        neighbours = lookup_join(
            edges, visited.filter("is_new"), [*_STOP_KEY, "inwards"]
        )
        neighbours = neighbours.select(DOWNLOAD_ID, "next_id", "inwards", "is_new")
        combined = visited.withColumn("is_new", F.lit(False)).union(neighbours)
        deduplicated = combined.groupBy(*_STOP_KEY, "inwards").agg(
            F.bool_and("is_new").alias("is_new")
        )
        visited, new_count = materialize_with_metric(
            deduplicated, F.count_if("is_new"), replacing=visited
        )
        if not new_count:
            return visited


def check_platform_access(timetables: Timetables) -> DataFrame:
    """Check stations with pathways for platforms that are not connected to an entrance in both directions.

    If a platform has boarding areas, those are checked instead.
    """
    pathways = timetables.table("pathways").withColumn(
        "two_way", F.col("is_bidirectional").eqNullSafe("1")
    )
    location_type = F.coalesce("location_type", F.lit("0")).alias("location_type")
    stops = timetables.by_id("stops", "stop_id", location_type, "parent_station")
    parents = stops.select(*_STOP_KEY, "parent_station").toDF(
        DOWNLOAD_ID, "parent_station", "grandparent"
    )
    stops = lookup_join(stops, parents, [DOWNLOAD_ID, "parent_station"], "left")
    stops = materialize(
        stops.withColumn("station", F.coalesce("grandparent", "parent_station"))
    )

    endpoints = pathways.select(
        DOWNLOAD_ID, F.explode(F.array("from_stop_id", "to_stop_id")).alias("stop_id")
    )
    stations_with_pathways = (
        stops.join(endpoints.distinct(), _STOP_KEY)
        .select(DOWNLOAD_ID, "station")
        .distinct()
    )
    boarding_area_parents = (
        stops.filter(f"location_type = {BOARDING_AREA}")
        .select(DOWNLOAD_ID, "parent_station")
        .toDF(*_STOP_KEY)
    )
    platforms = stops.filter(f"location_type IN ({PLATFORM}, {BOARDING_AREA})")
    platforms = platforms.join(boarding_area_parents.distinct(), _STOP_KEY, "left_anti")
    direction_counts = (
        _entrance_reachability(pathways, stops)
        .groupBy(*_STOP_KEY)
        .agg(F.count("*").alias("directions"))
    )
    return check(
        lookup_join(
            platforms, stations_with_pathways, [DOWNLOAD_ID, "station"], "left_semi"
        ).join(direction_counts, _STOP_KEY, "left"),
        "pathways",
        error("platform_out_of_reach", "NOT directions <=> 2"),
        example="stop_id",
    )
