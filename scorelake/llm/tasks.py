"""Shared helpers for passing rows to Arrow tasks and joining the results back."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.session import setting, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

SMALL_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4194304b")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the documents with a non-null id."""
    return drop_null_ids(docs).select(F.col("doc_id").cast("long"), "text")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` (at most one row per document) onto the documents with a non-null id."""
    result_columns = [column for column in results.columns if column != "doc_id"]
    return drop_null_ids(docs).drop(*result_columns).join(results, "doc_id", "left")


def get_num_partitions(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the session's shuffle partition count, raised if needed to stay within ``max_per_task`` per task."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / max_per_task))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few megabytes to keep the JVM and Python buffers small."""
    return setting(spark, *SMALL_ARROW_BATCH_CONF)


def to_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch for Spark, reinterpreting uint64 hashes as int64 because Spark has no unsigned types."""
    return pa.record_batch(
        {name: _to_signed(values) for name, values in columns.items()}
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), _to_signed(values))


def columns_to_numpy(
    batch: pa.RecordBatch | pa.Table, *columns: str
) -> list[np.ndarray]:
    """Convert the given columns, which must not contain nulls, to NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete, contiguous groups of a numeric ``key``.

    Unlike ``applyInArrow``, this has no per-group call overhead, which matters when most groups are tiny.
    The caller must bound the group size. If the result depends on the row order within a group, pass
    ``order``: a task that is retried after executor loss must produce identical rows.
    """
    sorted_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key, *order)
    return sorted_df.mapInArrow(
        lambda batches: map(func, _rebatch_by_key(batches, key)), schema
    )


class MemoCache:
    """Memoises an expensive batch function per string. The whole cache is cleared when it exceeds its capacity."""

    # Python's fixed memory overhead per entry, excluding the part proportional to the string's length.
    _ENTRY_BYTES = 120

    def __init__(self, capacity_bytes: int = 96 << 20) -> None:
        self._capacity = capacity_bytes
        self._known: dict[bytes, object] = {}
        self._used = 0

    def get(
        self, strings: Sequence[bytes], compute: Callable[[list[bytes]], Iterable]
    ) -> list:
        """Return the results for distinct ``strings``, calling ``compute`` only on the cache misses."""
        if self._used > self._capacity:
            self._known, self._used = {}, 0
        cache = self._known
        if misses := [string for string in strings if string not in cache]:
            cache.update(zip(misses, compute(misses), strict=True))
            self._used += self._ENTRY_BYTES * len(misses) + 3 * sum(map(len, misses))
        return list(map(cache.__getitem__, strings))


def _to_signed(values: np.ndarray | pa.Array) -> np.ndarray | pa.Array:
    return (
        values.view(np.int64)
        if isinstance(values, np.ndarray) and values.dtype == np.uint64
        else values
    )


def _rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Realign sorted batches so that no key is split across two of them."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
