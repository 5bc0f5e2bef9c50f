"""Change detection between a network's consecutive timetable exports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.aggregates import set_fingerprint
from railtempo.operators.joins import lookup_join
from railtempo.sources.exports import EXPORT_KEY, Exports, daily_exports
from railtempo.sources.tables import read_table


def with_adjacent_export_dates(exports: DataFrame) -> DataFrame:
    """Return each export's key with the `previous_date` and `next_date` of the network's adjacent exports."""
    window = Window.partitionBy("network_id").orderBy("run_date")
    return exports.select(*EXPORT_KEY).withColumns(
        {
            "previous_date": F.lag("run_date").over(window),
            "next_date": F.lead("run_date").over(window),
        }
    )


def _digests(exports: Exports, table: str, output_col: str, *columns: str) -> DataFrame:
    """Hash the set of distinct values of `columns` in `table`, per export and trip."""
    rows = exports.rows(table).filter(F.col("trip_id").isNotNull())
    distinct_rows = rows.select(*EXPORT_KEY, "trip_id", *columns).distinct()
    return distinct_rows.groupBy(*EXPORT_KEY, "trip_id").agg(
        set_fingerprint(*columns).alias(output_col)
    )


def changed_trips(archives: DataFrame) -> DataFrame:
    """Return the trips that were added, removed, rerouted or retimed since the network's previous export."""
    exports = daily_exports(archives, ["trips", "stop_times"])
    trip_digests = _digests(exports, "trips", "routes", "route_id").join(
        _digests(
            exports, "stop_times", "calls", "stop_id", "arrival_time", "departure_time"
        ),
        [*EXPORT_KEY, "trip_id"],
        "left",
    )

    def comparison_side(old_date_col: str, new_date_col: str, is_new: bool) -> Column:
        return F.struct(
            F.col(old_date_col).alias("since"),
            F.col(new_date_col).alias("until"),
            F.lit(is_new).alias("is_new"),
        )

    # Each export is the new side of one comparison and the old side of the next.
    sides = F.array(
        comparison_side("previous_date", "run_date", True),
        comparison_side("run_date", "next_date", False),
    )
    version = F.struct("routes", "calls")
    version_pairs = (
        lookup_join(
            trip_digests, with_adjacent_export_dates(exports.listing), EXPORT_KEY
        )
        .select("network_id", "trip_id", version.alias("version"), F.inline(sides))
        .dropna(subset=["since", "until"])
        .groupBy(
            "network_id",
            F.col("until").alias("run_date"),
            "trip_id",
            F.col("since").alias("previous_date"),
        )
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("version"))).alias("old"),
            F.max(F.when(F.col("is_new"), F.col("version"))).alias("new"),
        )
    )
    is_rerouted, is_retimed = (
        ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))
        for field in ("routes", "calls")
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(is_rerouted & is_retimed, "both")
        .when(is_rerouted, "rerouted")
        .when(is_retimed, "retimed")
    )
    return (
        version_pairs.withColumn("change", change_type)
        .drop("old", "new")
        .filter(F.col("change").isNotNull())
    )


def timetable_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips that changed between consecutive timetable exports."""
    return changed_trips(read_table(spark, data_dir, "timetable_archives"))
