"""An incrementally refreshed materialized view over a date-partitioned table."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame

from railtempo.schemas import DATE, struct
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import DailyTable, empty_dataframe


class DerivedDailyTable:
    """Materializes `transform` over the partitions of `source`. The transform must process each day independently.

    Every write generates new file names, so a hash of the names detects changes to a source partition. The hash is
    committed to a journal once the derived partition is fully written. Partitions without a matching hash are
    recomputed on read, so readers never see stale or partially written data.
    """

    def __init__(
        self, source: DailyTable, path: str, transform: Callable[[DataFrame], DataFrame]
    ):
        self._source, self._derive = source, transform
        schema = transform(empty_dataframe(source.spark, source.schema)).schema
        self._stored = DailyTable(
            source.spark, f"{path}/days", schema, [source.day_column]
        )
        self._journal = SnapshotTable(source.spark, f"{path}/journal", struct(day=DATE))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the derived rows for the given days (all by default), reflecting the current source data."""
        digests = self._digests(days)
        stale_days = self._stale(digests)
        return self._stored.read(digests.keys() - stale_days).unionByName(
            self._derive(self._source.read(stale_days))
        )

    def renew(self, days: Iterable[date]) -> list[date]:
        """Refresh the new or changed partitions among `days` and return their dates."""
        digests = self._digests(days)
        if stale_days := sorted(self._stale(digests)):
            self._stored.load_days(
                self._derive(self._source.read(stale_days)), stale_days
            )
            updated_digests = self._noted() | {
                str(day): digests[day] for day in stale_days
            }
            self._journal.commit(
                empty_dataframe(self._source.spark, self._journal.schema),
                days=updated_digests,
            )
        return stale_days

    def _digests(self, days: Iterable[date] | None) -> dict[date, str]:
        partition_pattern = re.compile(rf".*/{self._source.day_column}=([\d-]+)/(.+)")
        digests = defaultdict(sha256)
        for file_path in sorted(self._source.read(days).inputFiles()):
            day, file_name = partition_pattern.fullmatch(file_path).groups()
            digests[date.fromisoformat(day)].update(file_name.encode())
        return {day: digest.hexdigest() for day, digest in digests.items()}

    def _noted(self) -> dict[str, str]:
        return self._journal.notes().get("days", {})

    def _stale(self, digests: dict[date, str]) -> set[date]:
        committed_digests = self._noted()
        return {
            day
            for day, digest in digests.items()
            if committed_digests.get(str(day)) != digest
        }
