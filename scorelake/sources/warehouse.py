"""Date-partitioned Parquet warehouse tables with append, merge and overwrite operations.

Writes are atomic and rewrite only the partitions in which rows are updated or deleted. Each table
supports a single writer at a time, except that appends may run concurrently.
"""

from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake.functions.times import TimeWindow, day_of
from scorelake.operators.frames import create_empty_df, union_by_name
from scorelake.operators.joins import is_broadcast
from scorelake.operators.keys import KeySet
from scorelake.schemas import CLUSTER_COLUMN, PARTITION_COLUMN, TABLES, TableSpec
from scorelake.session import checkpoint
from scorelake.sources.folders import ALL_PARTITIONS, TableFolder
from scorelake.sources.tables import check_schema

# Spark's partition name for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A single warehouse table.

    Writes that would double-count on retry take a ``batch_name`` as an idempotency key. The name is
    committed together with the rows, and a batch that is already committed is skipped.

    With ``merge_files``, a write sorts and compacts the unchanged rows of the affected partitions, as
    frequent writes require. Otherwise they are copied file by file, so that no task has to buffer them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        *,
        merge_files: bool = True,
    ) -> None:
        self.spec = spec
        self.folder = TableFolder(spark, path)
        self._spark = spark
        self._merge_files = merge_files
        self._unique_on = spec.key if spec.unique else ()
        self._last_opened: tuple[list[str], DataFrame] | None = None

    def exists(self) -> bool:
        return self.folder.exists()

    def read(self, focus: TimeWindow | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. Empty if the table does not exist.

        If ``focus`` is given, partitions entirely outside that window are pruned.
        """
        return self.stored(self._partitions_in(focus) if focus else None).select(
            *self.spec.columns
        )

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the rows of the given partitions (all by default), including bookkeeping columns."""
        partition_paths = self.folder.current()
        paths = sorted(
            path
            for day in partition_paths
            if partitions is None or day in partitions
            for path in partition_paths[day]
        )
        if not paths:
            return create_empty_df(self._spark, self.spec.stored_schema)
        # Reuse the last DataFrame: creating one lists every file, and a write reads the same files several times.
        if not self._last_opened or self._last_opened[0] != paths:
            self._last_opened = paths, self._spark.read.schema(
                self.spec.stored_schema
            ).parquet(*paths)
        return self._last_opened[1]

    def matching(self, keys: KeySet) -> DataFrame:
        """Return the stored rows that match ``keys``."""
        partitions = (
            self._partitions_of(keys.rows)
            if self.spec.dated_by in keys.rows.columns
            else None
        )
        return keys.matching(self.stored(partitions), self._unique_on)

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table, empty or populated from ``df``, if it does not exist."""
        if not self.exists():
            self.replace(self.stored() if df is None else df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, [ALL_PARTITIONS])

    def compact(self) -> None:
        """Rewrite the table into fewer files and directories. Run periodically on frequently updated tables."""
        self.replace(
            self.stored() if self.spec.dated_by else self.stored().hint("rebalance")
        )

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append ``df`` without reading the table."""
        if not self.folder.holds(batch_name):
            self._write(df, [], batch_name)

    def replace_window(self, df: DataFrame, window: TimeWindow) -> None:
        """Overwrite the rows within ``window`` with ``df``, whose rows must all fall within that window."""
        in_window = window.contains(self.spec.dated_by)
        overlapping_partitions = self._partitions_in(window)
        affected_partitions = (
            self._partitions_of(self.stored(overlapping_partitions).filter(in_window))
            if overlapping_partitions
            else set()
        )
        self._write(
            union_by_name([self.stored(affected_partitions).filter(~in_window), df]),
            affected_partitions,
        )

    def upsert(self, df: DataFrame, keys: KeySet) -> None:
        """Replace all stored rows that match ``keys`` with ``df``. ``keys`` must include every key in ``df``."""
        if not self.folder.current():
            self.replace(df)
            return
        affected_partitions = self._partitions_holding(keys)
        candidate_df, unchanged_df = keys.split(self.stored(affected_partitions))
        self._rewrite(
            affected_partitions,
            unchanged_df,
            (
                df
                if keys.few
                else union_by_name([keys.others(candidate_df, self._unique_on), df])
            ),
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_name: str | None = None,
    ) -> None:
        """Merge ``changes_df`` into the stored rows with the same keys, leaving other rows unchanged.

        ``merge_fn`` receives the union of both and returns the rows to store. It must process each key
        independently, since it may also receive stored rows whose key has no changes.
        """
        if batch_name and self.folder.holds(batch_name):
            return
        if not self.spec.dated_by or not self.folder.current():
            self._write(
                merge_fn(union_by_name([self.stored(), changes_df])),
                [ALL_PARTITIONS],
                batch_name,
            )
            return
        changes_df = checkpoint(changes_df)
        self.revise(
            KeySet(changes_df, self.spec.key),
            lambda stored_df: merge_fn(union_by_name([stored_df, changes_df])),
            batch_name,
        )

    def revise(
        self,
        keys: KeySet,
        transform: Callable[[DataFrame], DataFrame],
        batch_name: str | None = None,
        *,
        stale: Column | None = None,
        focus: TimeWindow | None = None,
    ) -> None:
        """Apply ``transform`` to the stored rows that match ``keys`` and replace them with the result.

        ``transform`` may receive non-matching rows too. It also receives the rows that satisfy the
        ``stale`` predicate, all of which must fall within ``focus``.
        """
        affected_partitions = (
            set()
            if stale is None
            else self._partitions_of(self.read(focus).filter(stale))
        )
        affected_partitions |= self._partitions_holding(
            keys, besides=affected_partitions
        )
        stored_df = self.stored(affected_partitions)
        stale = F.lit(False) if stale is None else stale.eqNullSafe(True)
        candidate_df, unchanged_df = keys.split(stored_df.filter(~stale))
        self._rewrite(
            affected_partitions,
            unchanged_df,
            transform(union_by_name([candidate_df, stored_df.filter(stale)])),
            batch_name,
        )

    def _rewrite(
        self,
        partitions: Collection[str],
        unchanged_df: DataFrame,
        df: DataFrame,
        batch_name: str | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``unchanged_df`` plus the new rows in ``df``.

        The unchanged rows are already clustered by day and test, so large inputs are copied without a shuffle.
        """
        if partitions and not is_broadcast(self.stored(partitions)):
            self._write(df, partitions, batch_name, unchanged_df)
        else:
            self._write(union_by_name([unchanged_df, df]), partitions, batch_name)

    def _partitions_in(self, window: TimeWindow) -> set[str]:
        """Return the stored partitions that overlap ``window``."""
        exclusive_lower_bound = window.first_day - timedelta(
            days=self.spec.partition_days
        )
        return {
            day
            for day in self.folder.current()
            if str(exclusive_lower_bound) < day <= str(window.last_day)
        }

    def _partitions_holding(
        self, keys: KeySet, besides: Collection[str] = ()
    ) -> set[str]:
        """Return the partitions that store rows for ``keys``, excluding those in ``besides``.

        Scans the table's key and date columns unless ``keys`` includes the date column.
        """
        candidate_partitions = self.folder.current().keys() - besides
        if not candidate_partitions:
            return set()
        has_date_column = self.spec.dated_by in keys.rows.columns
        dated_df = (
            keys.rows
            if has_date_column
            else keys.matching(self.stored(candidate_partitions), self._unique_on)
        )
        return self._partitions_of(dated_df) & candidate_partitions

    def _partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition names for ``df``. Collects at most one per calendar day, regardless of row count."""
        days_df = df.select(self._partition().alias(PARTITION_COLUMN)).distinct()
        return {
            day or _NULL_PARTITION
            for (day,) in days_df.select(
                F.col(PARTITION_COLUMN).cast("string")
            ).collect()
        }

    def _partition(self) -> Column:
        """Return an expression for the start date of each row's partition."""
        if not self.spec.dated_by:
            return F.lit(None).cast("date")
        epoch_day = F.unix_date(day_of(self.spec.dated_by))
        return F.date_from_unix_date(
            epoch_day - F.pmod(epoch_day, self.spec.partition_days)
        )

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and validate their types. Missing bookkeeping columns read back as null."""
        bookkeeping_fields = [
            field for field in self.spec.bookkeeping if field.name in df.columns
        ]
        expected_schema = StructType([*self.spec.schema, *bookkeeping_fields])
        df = df.select(*expected_schema.fieldNames())
        check_schema(self.spec.name, df.schema, expected_schema)
        return df

    def _write(
        self,
        df: DataFrame,
        replaced_partitions: Collection[str],
        batch_name: str | None = None,
        unchanged_df: DataFrame | None = None,
    ) -> None:
        df = self._declared_columns(df).withColumn(PARTITION_COLUMN, self._partition())
        if self.spec.dated_by:
            # Rebalance so that a small partition gets one file and a large one is split across many tasks.
            df = df.hint("rebalance", PARTITION_COLUMN)
        if unchanged_df is not None:
            unchanged_df = self._declared_columns(unchanged_df).withColumn(
                PARTITION_COLUMN, self._partition()
            )
            if self._merge_files:
                df = union_by_name([unchanged_df, df])
                unchanged_df = None
        if CLUSTER_COLUMN in self.spec.key:
            df = df.sortWithinPartitions(
                PARTITION_COLUMN,
                CLUSTER_COLUMN,
                *(name for name in self.spec.key if name != CLUSTER_COLUMN),
            )
        self.folder.write(df, replaced_partitions, batch_name, copied=unchanged_df)


class Warehouse:
    """A directory of tables. ``warehouse[spec]`` returns the table for a spec, whether or not it exists yet."""

    def __init__(
        self, spark: SparkSession, root: str, *, merge_files: bool = True
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._merge_files = merge_files
        self._tables: dict[str, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark,
                f"{self.root}/{spec.name}",
                spec,
                merge_files=self._merge_files,
            )
        return self._tables[spec.name]

    def for_repairs(self) -> "Warehouse":
        """Return the same warehouse with file merging disabled, for rare, sparse updates across a table's history."""
        return Warehouse(self.spark, self.root, merge_files=False)

    def tables(self) -> list[Table]:
        """Return the tables that exist."""
        return [self[spec] for spec in TABLES.values() if self[spec].exists()]

    def register_views(self) -> None:
        """Register a snapshot of every existing table as a temporary view of the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.spec.name)
