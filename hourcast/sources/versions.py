"""Versioned, file-based outputs with atomic overwrites and updates.

Each write goes to a new folder and becomes visible once a numbered commit record referencing that
folder is added to ``_commits``. An interrupted write therefore has no effect, and readers never see
partial output. Superseded folders are retained so that in-progress reads are unaffected.
:meth:`CommitLog.unused_folders` lists them for external cleanup, and setting
``spark.hourcast.keepVersions`` lets a long-running job delete the ones it wrote itself. Each output
supports only one writer at a time.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import create_local_df, select_columns
from hourcast.functions.calendar import day_number
from hourcast.schema import SERIES_KEYS, Schema, enforce_schema, to_ddl
from hourcast.settings import keep_versions, partition_days, series_buckets
from hourcast.sources.files import Location, ManagedFolder

# Compact a partition once appends have fragmented it across this many folders.
MAX_PARTITION_FOLDERS = 16

# Timestamps and positions increase in fixed steps, so delta encoding is far more compact than dictionary encoding.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ts": "false",
    "parquet.enable.dictionary#pos": "false",
}


class CommitLog:
    """The commit history of one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Location(spark, root)
        self.number = self._newest_number()
        self.record: dict[str, Any] = (
            self._record_file(self.number).read_json() if self.number else {}
        )
        self._last_used: dict[ManagedFolder, int] = {}

    def _record_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:09d}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        upper_bound = 1
        while self._record_file(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._record_file(n).exists(),
            )
            - 1
        )

    def new_folder_name(self) -> str:
        folder = ManagedFolder(self.root, f"v{self.number + 1:06d}", digits=8)
        self._last_used[folder] = self.number + 1
        return folder.name

    def commit(self, folders: Iterable[str], **metadata: Any) -> None:
        """Commit the given folders and metadata as the current version."""
        record = {"folders": sorted(set(folders)), **metadata}
        self._record_file(self.number + 1).create_json(record)
        self.number, self.record = self.number + 1, record
        self._expire()

    def _expire(self) -> None:
        """Delete folders created by this instance that no retained version references."""
        active_folders = set(self.record["folders"])
        versions_to_keep = keep_versions(self.root.spark)
        for folder, last_used in list(self._last_used.items()):
            if folder.name in active_folders:
                self._last_used[folder] = self.number
            elif self.number - last_used >= versions_to_keep:
                folder.discard()
                del self._last_used[folder]
            elif math.isinf(versions_to_keep):
                del self._last_used[folder]

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Location]:
        """Yield a new output location and commit it as the current version if the block succeeds."""
        folder_name = self.new_folder_name()
        yield self.root / folder_name
        self.commit([folder_name], **metadata)

    def current(self) -> Location:
        """Return the latest published folder."""
        if not self.record:
            raise FileNotFoundError(f"No finished output in {self.root.path}")
        return self.root / self.record["folders"][-1]

    def unused_folders(self) -> list[str]:
        """List folders left by superseded versions and uncommitted writes."""
        version_folders = (
            name
            for name in self.root.names()
            if re.fullmatch(r"v\d{6,}-[0-9a-f]{8}", name)
        )
        return [
            (self.root / name).path
            for name in version_folders
            if name not in self.record.get("folders", [])
        ]


def partition_by_days(spark: SparkSession, ts_col: str) -> str:
    """Return a partition expression that buckets timestamps into ranges of whole days."""
    return f"floor({day_number(ts_col)} / {partition_days(spark)})"


def partition_by_weekdays(spark: SparkSession, ts_col: str) -> str:
    """Like :func:`partition_by_days`, but each partition holds one weekday, given by its number modulo 7."""
    return f"7 * floor({day_number(ts_col)} / {7 * partition_days(spark)}) + weekday({ts_col})"


def partition_by_series(spark: SparkSession, n_rows: int | None = None) -> str:
    """Return an expression that hash-partitions by series, sized for about ``n_rows`` rows if given."""
    return f"pmod(xxhash64({', '.join(SERIES_KEYS)}), {series_buckets(spark, n_rows)})"


class PartitionedTable:
    """A Parquet table whose updates rewrite only the affected partitions.

    ``partitioning`` is an integer expression with a bounded range, such as :func:`partition_by_days`. It is
    fixed by the first commit. Set ``is_clustered`` to skip the shuffle on write when each task already
    holds only a few table partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: Schema, partitioning: str
    ):
        self.spark = spark
        self.schema = schema
        self.versions = CommitLog(spark, root)
        self.partitioning = self.versions.record.get("partitioning", partitioning)

    @property
    def _folders_by_partition(self) -> dict[str, list[str]]:
        return self.versions.record.get("partitions", {})

    @property
    def is_empty(self) -> bool:
        return not self._folders_by_partition

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that the given rows or keys map to."""
        return [
            f"part={row.part}"
            for row in select_columns(rows, part=self.partitioning).distinct().collect()
        ]

    def partitions_in_phase(self, rows: DataFrame, period: int) -> list[str]:
        """Return the stored partitions whose number matches any partition of ``rows``, modulo ``period``."""

        def get_phase(partition: str) -> int:
            return int(partition.removeprefix("part=")) % period

        phases = set(map(get_phase, self.partitions_of(rows)))
        return [
            partition
            for partition in self._folders_by_partition
            if get_phase(partition) in phases
        ]

    def read(
        self, partitions: Iterable[str] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect the result.

        Files committed at or before ``after_version`` are skipped.
        """
        stored_partitions = self._folders_by_partition
        paths = [
            (self.versions.root / folder / partition).path
            for partition in (stored_partitions if partitions is None else partitions)
            for folder in stored_partitions.get(partition, [])
            if int(folder[1:].partition("-")[0]) > after_version
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the given rows or keys map to."""
        return self.read([] if self.is_empty else self.partitions_of(rows))

    def overwrite(
        self, rows: DataFrame, is_clustered: bool = False, **metadata: Any
    ) -> None:
        self._commit(rows, {}, metadata, is_clustered)

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        self._commit(rows, self._folders_by_partition, metadata)

    def replace(
        self,
        keys: DataFrame,
        rows: DataFrame,
        is_clustered: bool = False,
        **metadata: Any,
    ) -> None:
        """Delete existing rows that match ``keys`` and insert ``rows`` in a single commit."""
        stored_partitions = self._folders_by_partition
        affected_partitions = (
            set(self.partitions_of(keys)) if stored_partitions else set()
        )
        unmatched_df = self.read(affected_partitions).join(
            keys, keys.columns, "left_anti"
        )
        retained_partitions = {
            name: folders
            for name, folders in stored_partitions.items()
            if name not in affected_partitions
        }
        self._commit(
            select_columns(rows, *self.schema).unionByName(unmatched_df),
            retained_partitions,
            metadata,
            is_clustered,
        )

    def _commit(
        self,
        rows: DataFrame,
        retained_partitions: Mapping[str, list[str]],
        metadata: Mapping[str, Any],
        is_clustered: bool = False,
    ) -> None:
        folder_name = self.versions.new_folder_name()
        folder = self.versions.root / folder_name
        rows = enforce_schema(rows, self.schema, self.versions.root.path)
        if to_compact := {
            partition
            for partition, dirs in retained_partitions.items()
            if len(dirs) >= MAX_PARTITION_FOLDERS
        }:
            rows = rows.unionByName(self.read(to_compact))
            retained_partitions = {
                partition: dirs
                for partition, dirs in retained_partitions.items()
                if partition not in to_compact
            }
        rows = select_columns(rows, "*", part=self.partitioning)
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        rows = rows if is_clustered else rows.hint("rebalance", "part")
        rows.write.options(**_FILE_OPTIONS).partitionBy("part").parquet(folder.path)
        partitions = dict(retained_partitions)
        for entry in folder.names():
            if entry.startswith("part="):
                partitions[entry] = [*retained_partitions.get(entry, []), folder_name]
        folders = [folder for dirs in partitions.values() for folder in dirs]
        self.versions.commit(
            folders, partitioning=self.partitioning, partitions=partitions, **metadata
        )
