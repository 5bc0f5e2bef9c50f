"""Command-line interface: `python -m railtempo <command>`. A scheduler runs one command per job and day."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.jobs import (
    as_run,
    backfill,
    bronze,
    compaction,
    daily,
    export,
    gated_gold,
    gold,
    planned_calls,
    refresh,
    route_tables,
    silver,
    update_tables,
)
from railtempo.jobs.days import (
    validate_days,
    day_range,
    collect_distinct_days,
    filter_by_days,
    today,
)
from railtempo.operators.data_tests import summarize
from railtempo.plans.models import ROUTE_TESTS
from railtempo.reports import discover_reports
from railtempo.schemas import GTFS_TABLES
from railtempo.session import Settings, build_session
from railtempo.sources.downloads import (
    DOWNLOAD_FILES,
    LayoutError,
    downloads_from_files,
    stream_downloads,
)
from railtempo.sources.loaded import read_lake_table, timetable_in_force
from railtempo.sources.tables import get_max_batch_bytes, read_table, stream_table
from railtempo.storage.catalog import create_temp_views, register_external_tables
from railtempo.storage.lake import GOLD_MODELS, Lake, MissingInputError
from railtempo.streaming import downloads, routes, trips

log = logging.getLogger(__name__)

_SCHEDULE_TABLES = ("stop_times", "trips", "calendar_dates")
# These commands only store or display downloaded data, so they accept dates before the collection start date.
_DATE_OPTIONAL_COMMANDS = ("load-entities", "load-other-tables", "member")


class UsageError(Exception):
    """Raised when a command cannot run with the given options."""


class DataTestsFailed(Exception):
    """Raised when a data test fails."""


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and resolved options for a single command invocation."""

    spark: SparkSession
    options: argparse.Namespace
    days: list[date]

    @property
    def lake(self) -> Lake:
        if not self.options.root:
            raise UsageError("give the storage root with --root or RAILTEMPO_ROOT")
        return Lake(self.spark, self.options.root)

    @property
    def input(self) -> str:
        if not self.options.input:
            raise UsageError("give the folder of input tables with --input")
        return self.options.input

    def table(self, name: str, all_days: bool = False) -> DataFrame:
        """Read a table from `--downloads` or `--input` if set, otherwise from the lake for the requested days."""
        if self.options.downloads and name in DOWNLOAD_FILES:
            return downloads_from_files(self.spark, self.options.downloads, name)
        if not self.options.input and (name == "trip_updates" or name in GTFS_TABLES):
            return read_lake_table(self.lake, name, None if all_days else self.days)
        return read_table(self.spark, self.input, name)

    def stream(self, name: str) -> DataFrame:
        """Open a file stream on `--downloads` if set, otherwise on the table in the input directory."""
        if self.options.downloads and name in DOWNLOAD_FILES:
            return stream_downloads(
                self.spark,
                self.options.downloads,
                name,
                get_max_batch_bytes(self.spark),
            )
        return stream_table(self.spark, self.input, name)


def _build_gold_from_input(run: CommandContext, test: bool) -> gated_gold.BuildResult:
    feed_days = collect_distinct_days(
        filter_by_days(run.table("trip_updates"), run.days)
    )
    statuses = {
        day: gated_gold.BUILT if day in feed_days else gated_gold.NO_FEED
        for day in run.days
    }
    failures = (
        gold.run_models(
            run.lake, run.table, feed_days, test=test, only=run.options.models
        )
        if feed_days
        else {}
    )
    return gated_gold.BuildResult(statuses, failures)


def _run_gold(run: CommandContext) -> DataFrame:
    mode = run.options.mode
    models = run.options.models
    if mode == "test":
        _require_models(run.lake, *models)
        result = gated_gold.BuildResult(
            {}, gold.run_models(run.lake, run.table, run.days, build=False, only=models)
        )
    elif run.options.input:
        result = _build_gold_from_input(run, test=mode == "both")
    else:
        result = gated_gold.build_days(
            run.lake, run.days, test=mode == "both", only=models
        )
    if run.options.database and result.failures:
        register_external_tables(run.lake, run.options.database, result.failures)
    if result.lacking():
        raise MissingInputError(result.lacking())
    report = gold.build_model_report(run.lake, run.days[-1], result.failures)
    if any(result.failures.values()):
        raise DataTestsFailed(report)
    return report


def _require_models(lake: Lake, *models: str) -> None:
    if missing := [model for model in models if not lake.gold(model).exists()]:
        raise MissingInputError(f"{', '.join(missing)} has not been built")


def _run_tests(run: CommandContext) -> DataFrame:
    if not run.lake.gold("dim_routes").exists():
        raise UsageError("dim_routes has not been built")
    test_results = summarize(run.lake.gold("dim_routes").read(), ROUTE_TESTS)
    if not test_results.filter(~F.col("passed")).isEmpty():
        raise DataTestsFailed(test_results)
    return test_results


def _run_ranking(run: CommandContext) -> DataFrame:
    _require_models(run.lake, "fact_train_trips", "dim_routes")
    create_temp_views(run.lake)
    return gold.dashboard_ranking(run.spark)


def _run_refresh(run: CommandContext) -> DataFrame:
    if not refresh.refresh(
        run.lake,
        run.table("timetable_archives"),
        run.table("feed_blobs"),
        run.options.database,
    ):
        raise UsageError("no day has both a readable timetable and a readable feed")
    return run.lake.gold("train_delay").read()


def _run_backfill(run: CommandContext) -> DataFrame:
    history, trips = (
        run.table(name) if run.options.input else None
        for name in ("trip_updates", "trips")
    )
    inputs = run.table("feed_blobs"), history, trips
    return backfill.backfill(
        run.lake, *inputs, run.days[0], run.days[-1], redo=run.options.redo
    ).orderBy("date")


def _run_rewrite_fact(run: CommandContext) -> DataFrame:
    gold.rewrite_fact_day(
        run.lake, run.days[0], keep_other_days=not run.options.drop_other_days
    )
    return run.lake.fact().read().groupBy("date").count()


def _run_sketch_trips(run: CommandContext) -> DataFrame:
    update_tables.write_trip_sketches(run.lake, run.table("trip_updates"), run.days)
    return update_tables.estimate_trips_per_stop(
        update_tables.trip_sketches(run.lake).read()
    )


def _run_member(run: CommandContext) -> DataFrame:
    member = bronze.read_landed_member(
        run.lake, run.options.network, run.days[0], run.options.name
    )
    if run.options.save:
        with open(run.options.save, "xb") as file:
            file.write(member.first().content)
    return member


def _run_export(run: CommandContext) -> DataFrame:
    if not run.options.input and not any(
        day <= run.days[-1] for day in run.lake.exports().days()
    ):
        raise MissingInputError(f"no timetable has been loaded by {run.days[-1]}")
    read_timetable = partial(timetable_in_force, run.lake, day=run.days[-1])
    return (
        export.export_timetable(
            run.lake, run.table if run.options.input else read_timetable
        )
        .groupBy("member")
        .count()
    )


def _run_report(run: CommandContext) -> DataFrame:
    if not (run.options.input or run.options.root):
        raise UsageError(
            "give the folder of input tables with --input, or a lake with --root"
        )
    return discover_reports()[run.options.name](
        run.spark, run.options.input or run.options.root
    )


def _make_daily_command(
    job: Callable[..., DataFrame], *tables: str
) -> Callable[[CommandContext], DataFrame]:
    return lambda run: job(run.lake, *map(run.table, tables), run.days)


def _make_undated_command(
    job: Callable[..., DataFrame], *tables: str
) -> Callable[[CommandContext], DataFrame]:
    return lambda run: job(
        run.lake, *(run.table(name, all_days=True) for name in tables)
    )


def _make_streaming_command(
    job: Callable[..., DataFrame], source: str, *tables: str
) -> Callable[[CommandContext], DataFrame]:
    return lambda run: job(run.lake, run.stream(source), *map(run.table, tables))


COMMANDS: dict[str, tuple[str, Callable[[CommandContext], DataFrame]]] = {
    "load-timetable": (
        "land archives and write the timetable",
        _make_daily_command(daily.load_timetable, "timetable_archives"),
    ),
    "load-feed": (
        "land feeds and write the trip updates",
        _make_daily_command(daily.load_feed, "feed_blobs"),
    ),
    "load-entities": (
        "land feeds and write their nested entities",
        _make_daily_command(daily.load_entities, "feed_blobs"),
    ),
    "load-other-tables": (
        "land archives and make typed tables of their other members",
        _make_daily_command(daily.load_other_tables, "timetable_archives"),
    ),
    "member": ("read a landed timetable file back", _run_member),
    "prepare": (
        "both loads, the dimensions and the fact",
        _make_daily_command(daily.prepare, "timetable_archives", "feed_blobs"),
    ),
    "refresh": (
        "rebuild and publish everything from the latest downloads",
        _run_refresh,
    ),
    "table": (
        "read a timetable table as last refreshed",
        lambda run: silver.read_current(run.lake, run.options.name),
    ),
    "gold": ("build and test the warehouse models", _run_gold),
    "test": ("run the data tests on the route dimension", _run_tests),
    "ranking": ("rank the routes by delay, as the dashboard does", _run_ranking),
    "backfill": ("catch up or redo a range of days", _run_backfill),
    "rewrite-fact": (
        "write a day of the fact again without repeated rows",
        _run_rewrite_fact,
    ),
    "publish-routes": (
        "serve the day's routes if they pass their tests",
        _make_daily_command(route_tables.publish_tested_routes, "timetable_archives"),
    ),
    "upsert-routes": (
        "merge the day's routes into the stored ones",
        _make_daily_command(route_tables.upsert_routes, "routes", "timetable_archives"),
    ),
    "route-history": (
        "extend the history of route names from the day on",
        lambda run: route_tables.extend_route_history(
            run.lake, run.table("timetable_archives"), run.days[0]
        ),
    ),
    "screen-updates": (
        "quarantine implausible updates",
        _make_daily_command(update_tables.screen_updates, "trip_updates", "stops"),
    ),
    "stop-state": (
        "merge updates into the newest state",
        _make_daily_command(update_tables.merge_stop_state, "trip_updates"),
    ),
    "final-calls": (
        "store the last report of every loaded call",
        _make_daily_command(update_tables.write_final_calls),
    ),
    "change-log": (
        "log the changes of announced delays",
        _make_daily_command(update_tables.write_change_log, "trip_updates"),
    ),
    "sketch-trips": ("summarize which trips each stop saw", _run_sketch_trips),
    "compact": (
        "merge the small files of the updates",
        lambda run: compaction.compact_updates(run.lake, run.days),
    ),
    "planned-calls": (
        "expand the timetable into dated calls",
        _make_undated_command(planned_calls.write_planned_calls, *_SCHEDULE_TABLES),
    ),
    "as-run": (
        "store the timetable as really run",
        _make_undated_command(
            as_run.write_events_as_run, "trip_updates", *_SCHEDULE_TABLES
        ),
    ),
    "export": ("publish the timetable as clean GTFS files", _run_export),
    "stream-feeds": (
        "append newly landed feeds",
        _make_streaming_command(downloads.append_feeds, "feed_blobs"),
    ),
    "stream-timetables": (
        "follow newly landed timetables",
        _make_streaming_command(downloads.refresh_trips, "timetable_archives"),
    ),
    "stream-route-means": (
        "renew the mean delay per route name",
        _make_streaming_command(
            routes.update_route_means, "feed_entities", "trips", "routes"
        ),
    ),
    "stream-route-periods": (
        "renew the sliding figures per route",
        _make_streaming_command(routes.update_route_periods, "trip_updates", "trips"),
    ),
    "stream-distinct": (
        "append updates not seen before",
        _make_streaming_command(trips.append_unseen_updates, "trip_updates"),
    ),
    "stream-alerts": (
        "open and close delay alerts",
        _make_streaming_command(trips.update_alerts, "trip_updates"),
    ),
    "stream-journeys": (
        "piece snapshots together into journeys",
        _make_streaming_command(trips.update_journeys, "trip_updates"),
    ),
    "report": ("run a report on the input tables or on the lake", _run_report),
}


def _build_parser(settings: Settings) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--root",
        default=settings.root,
        help="storage root of the lake: a path or a URI",
    )
    common.add_argument(
        "--input", help="folder of input tables, each as <name>.parquet"
    )
    common.add_argument(
        "--downloads",
        help="folder of fetched files, as run_date=<day>/network_id=<n>/*.zip and *.pb",
    )
    common.add_argument(
        "--day",
        type=date.fromisoformat,
        help="day to process; today in Europe/Paris by default",
    )
    common.add_argument(
        "--until",
        type=date.fromisoformat,
        help="last day, to process a range that starts at --day",
    )
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its top",
    )

    parser = argparse.ArgumentParser(
        prog="railtempo", description="Rail timetable and delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    parsers = {
        name: subparsers.add_parser(name, parents=[common], help=help_text)
        for name, (help_text, _) in COMMANDS.items()
    }
    parsers["gold"].add_argument(
        "--mode", choices=["build", "test", "both"], default="both"
    )
    parsers["gold"].add_argument(
        "--models", nargs="+", choices=GOLD_MODELS, default=list(GOLD_MODELS)
    )
    for name in ("gold", "refresh"):
        parsers[name].add_argument(
            "--database",
            default=settings.database,
            help="catalog database to publish in",
        )
    parsers["backfill"].add_argument(
        "--redo", action="store_true", help="also run the days that are finished"
    )
    parsers["rewrite-fact"].add_argument(
        "--drop-other-days", action="store_true", help="leave only this day"
    )
    parsers["table"].add_argument(
        "name", help="the name of a member without .txt, such as stops or shapes"
    )
    parsers["member"].add_argument("name", help="the member's full name in its archive")
    parsers["member"].add_argument(
        "--network", type=int, default=0, help="the network that published it"
    )
    parsers["member"].add_argument(
        "--save", help="also write its bytes to this new local file"
    )
    parsers["report"].add_argument(
        "name", choices=discover_reports(), metavar="name", help="one of %(choices)s"
    )
    return parser


def _resolve_days(options: argparse.Namespace) -> list[date]:
    start_date = options.day or today()
    days = day_range(start_date, options.until or start_date)
    try:
        days = (
            days if options.command in _DATE_OPTIONAL_COMMANDS else validate_days(days)
        )
    except ValueError as error:
        raise UsageError(str(error)) from error
    if not days:
        raise UsageError("--until lies before --day")
    return days


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Exit codes: 0 for success, 1 for a failed data test, 2 for a usage error, 3 for missing input."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    settings = Settings.from_environment()
    parser = _build_parser(settings)
    options = parser.parse_args(argv)
    exit_code = 0
    try:
        days = _resolve_days(options)
        result = COMMANDS[options.command][1](
            CommandContext(spark or build_session(settings), options, days)
        )
    except DataTestsFailed as failure:
        result, exit_code = failure.args[0], 1
    except MissingInputError as error:
        log.error("%s", error)
        return 3
    except (UsageError, LayoutError) as error:
        parser.error(str(error))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=60)
    return exit_code
