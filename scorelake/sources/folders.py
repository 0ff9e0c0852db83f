"""Atomic commits for plain Parquet tables, using immutable directories.

Spark cannot overwrite partitions atomically: a job that fails while committing may leave some of
them deleted. Instead, each write goes to a new versioned directory and becomes visible only once Spark
writes its ``_SUCCESS`` marker. A commit adds rows and records which partitions it overwrites::

    <table>/00000001-<random>/day=2024-05-01/
    <table>/00000002-<random>.<batch>/day=2024-05-01/
    <table>/00000002-<random>.<batch>/day=2024-05-02/
    <table>/00000002-<random>.<batch>/_replaces-2024-05-01/

This module never deletes files, so concurrent readers are unaffected by writes.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scorelake.schemas import PARTITION_COLUMN
from scorelake.session import COMPACT_PARQUET_OPTIONS, setting

# Sentinel indicating that a commit overwrites all partitions.
ALL_PARTITIONS = "everything"

_PARTITION_PREFIX = f"{PARTITION_COLUMN}="
_REPLACES_PREFIX = "_replaces-"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Readers skip Parquet pages using min/max ID statistics, so smaller pages improve data skipping.
_WRITE_OPTIONS = {_SUCCESS_MARKER_OPTION: True, "parquet.page.row.count.limit": 1000}


class _Commit(NamedTuple):
    folder: str
    batch: str
    partitions: dict[str, str]
    replaces: set[str]


class TableFolder:
    """A table's root directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._finished: dict[str, _Commit] = {}

    def exists(self) -> bool:
        return any(self._writes())

    def holds(self, batch_id: str) -> bool:
        """Return whether the given batch has been committed."""
        return any(self._writes(suffix=f".{batch_id}"))

    def last_batch(self) -> str | None:
        """Return the most recently committed batch ID, if any."""
        return next((commit.batch for commit in self._writes() if commit.batch), None)

    def current(self) -> dict[str, list[str]]:
        """Return the active data directories for each partition, keyed by partition start date."""
        paths_by_partition: dict[str, list[str]] = {}
        replaced_partitions: set[str] = set()
        for commit in self._writes():
            for day in commit.partitions.keys() - replaced_partitions:
                paths_by_partition.setdefault(day, []).append(commit.partitions[day])
            replaced_partitions |= commit.replaces
            if ALL_PARTITIONS in replaced_partitions:
                break
        return paths_by_partition

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need. They can be deleted in any order.

        Commits older than the last full overwrite are returned as whole directories, except for the
        latest commit with a batch ID, since a stream may still replay that batch.
        """
        active_paths = set().union(*self.current().values())
        last_batch_commit = next(
            (commit for commit in self._writes() if commit.batch), None
        )
        stale_paths, all_replaced = [], False
        for commit in self._writes():
            stale_paths += (
                [commit.folder]
                if all_replaced and commit != last_batch_commit
                else set(commit.partitions.values()) - active_paths
            )
            all_replaced |= ALL_PARTITIONS in commit.replaces
        return sorted(stale_paths)

    def write(
        self,
        df: DataFrame,
        replaced_partitions: Iterable[str],
        batch_id: str | None = None,
        copied: DataFrame | None = None,
    ) -> None:
        """Write ``df`` partitioned by ``day``, overwriting the partitions in ``replaced_partitions``.

        ``copied`` holds rows read directly from the table's files. They are written first and committed atomically with ``df``.
        """
        version = 1 + max(
            (int(name.partition("-")[0]) for name in self._write_names()), default=0
        )
        commit_dir = f"{self._path}/{version:08d}-{uuid.uuid4().hex[:8]}" + (
            f".{batch_id}" if batch_id else ""
        )
        for day in replaced_partitions:
            self._files.mkdirs(
                self._hadoop_path(f"{commit_dir}/{_REPLACES_PREFIX}{day}")
            )
        if copied is not None:
            _copy_without_sorting(copied, commit_dir)
        df.write.options(**COMPACT_PARQUET_OPTIONS, **_WRITE_OPTIONS).parquet(
            commit_dir, mode="append", partitionBy=PARTITION_COLUMN
        )

    def _writes(self, suffix: str = "") -> Iterator[_Commit]:
        """Yield completed commits, newest first. Commits are immutable, so their directory listings are cached."""
        for name in self._write_names(suffix):
            commit_dir = f"{self._path}/{name}"
            if name not in self._finished and "_SUCCESS" in (
                children := self._names_in(commit_dir)
            ):
                partitions = {
                    day: f"{commit_dir}/{_PARTITION_PREFIX}{day}"
                    for day in _extract_suffixes(children, _PARTITION_PREFIX)
                }
                batch_id = name.partition(".")[2]
                self._finished[name] = _Commit(
                    commit_dir,
                    batch_id,
                    partitions,
                    _extract_suffixes(children, _REPLACES_PREFIX),
                )
            if name in self._finished:
                yield self._finished[name]

    def _write_names(self, suffix: str = "") -> list[str]:
        names = self._names_in(self._path)
        return sorted(
            (name for name in names if name[0].isdigit() and name.endswith(suffix)),
            reverse=True,
        )

    def _names_in(self, directory: str) -> list[str]:
        path = self._hadoop_path(directory)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]


def _copy_without_sorting(df: DataFrame, commit_dir: str) -> None:
    """Copy existing rows in read order, without sorting or writing a ``_SUCCESS`` marker.

    Each file holds one partition and is already sorted, so no sort is needed as long as each task reads one file.
    Spark only skips its implicit sort by partition column when concurrent output writers are enabled.
    """
    spark = df.sparkSession
    options = COMPACT_PARQUET_OPTIONS | _WRITE_OPTIONS | {_SUCCESS_MARKER_OPTION: False}
    with (
        setting(
            spark,
            "spark.sql.files.openCostInBytes",
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        ),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
    ):
        df.write.options(**options).parquet(
            commit_dir, mode="append", partitionBy=PARTITION_COLUMN
        )


def _extract_suffixes(names: Iterable[str], prefix: str) -> set[str]:
    return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}
