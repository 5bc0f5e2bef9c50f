"""Station graph analysis: connected components, centrality and route similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.operators.betweenness import betweenness
from railtempo.operators.components import connected_components
from railtempo.operators.joins import lookup_join
from railtempo.operators.pagerank import page_rank
from railtempo.operators.similar_sets import find_similar_sets
from railtempo.plans.planned import station_links, station_steps, with_station
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(7, 10)


def _station_graph(
    stop_times: DataFrame, stops: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the served stations as nodes, and directed edges between them weighted by distinct trip count."""
    edges = materialize(
        station_steps(stop_times, stops)
        .groupBy(
            F.col("previous_id").alias("source"), F.col("station_id").alias("target")
        )
        .agg(F.count_distinct("trip_id").alias("weight"))
    )
    return edges.select(F.col("target").alias("node")).distinct(), edges.filter(
        F.col("source") != F.col("target")
    )


def station_components(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Assign each station to a connected component, identified by its smallest station ID."""
    edges = station_links(
        with_station(stop_times.select("trip_id", "stop_id").dropna(), stops)
    )
    components = connected_components(edges).toDF("station_id", "component_id")
    sizes = components.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return lookup_join(components, sizes, "component_id").select(
        "station_id", "component_id", "component_size"
    )


def rank_stations(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each station's PageRank over the planned train movements, accurate to within 0.1 percent."""
    return page_rank(*_station_graph(stop_times, stops)).toDF("station_id", "score")


def bottleneck_stations(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each station's degree and approximate betweenness centrality (share of shortest paths through it)."""
    stations, directed_edges = _station_graph(stop_times, stops)
    symmetric_edges = directed_edges.select("source", "target").union(
        directed_edges.select("target", "source")
    )
    edges = symmetric_edges.distinct().toDF("node", "neighbour")
    degrees = edges.groupBy("node").agg(F.count("*").alias("neighbours"))
    return (
        betweenness(stations, edges)
        .join(degrees, "node", "left")
        .fillna(0, "neighbours")
        .select(F.col("node").alias("station_id"), "neighbours", "betweenness")
    )


def overlapping_routes(
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    threshold: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find all route pairs whose station sets have a Jaccard similarity of at least `threshold`."""
    trip_routes = trips.select("trip_id", "route_id").dropna().distinct()
    route_stops = (
        lookup_join(stop_times.dropna(subset="stop_id"), trip_routes, "trip_id")
        .select("route_id", "stop_id")
        .distinct()
    )
    members = with_station(route_stops, stops).select(
        F.col("route_id").alias("set"), F.col("station_id").alias("item")
    )
    return find_similar_sets(members, threshold).toDF(
        "route_a", "route_b", "shared_stations", "similarity"
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connected components of the station graph, which reveal isolated lines."""
    return station_components(*read_tables(spark, data_dir, "stop_times", "stops"))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the importance of each station as its PageRank."""
    return rank_stations(*read_tables(spark, data_dir, "stop_times", "stops"))


def approx_station_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate betweenness per station, showing where a disruption would affect the most shortest paths."""
    return bottleneck_stations(*read_tables(spark, data_dir, "stop_times", "stops"))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report routes that serve nearly the same stations, such as replacement buses and duplicate lines."""
    return overlapping_routes(
        *read_tables(spark, data_dir, "trips", "stop_times", "stops")
    )
