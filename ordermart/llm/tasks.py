"""Run NumPy code in Spark tasks on pieces, which are size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.llm.arrays import from_lists, run_offsets, to_blobs, to_lists
from ordermart.session import override_settings
from ordermart.sources.storage import materialize

PIECE_BYTES = 1024 * 1024
BATCH_BYTES = 8 * PIECE_BYTES
GROUP_BYTES = 64 * PIECE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array | list]


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary, aliased as `text`, treating null as empty."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields plain columns in `schema` order.

    Each batch has several copies in off-heap memory, so its size is capped at `BATCH_BYTES` unless
    the session already sets a limit. The setting is not restored because the result is lazy.
    """
    arrow_schema = _arrow_schema(schema)
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_pieces(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    size: int = PIECE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of whole rows with about `size` bytes or elements in column `by`.

    Task memory therefore scales with the piece size or the largest row, not the partition size.
    """

    def process_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[by].type)
                else pc.binary_length
            )
            cumulative_size = np.cumsum(
                length_func(batch[by]).fill_null(0).to_numpy(), dtype=np.int64
            )
            for start, end in pairwise(run_offsets(cumulative_size // size)):
                yield func(batch.slice(start, end - start))

    return map_partitions(df, process_pieces, schema)


def map_rows(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Apply `func` to the Arrow scalars of each row. Intended for rows with many packed values."""
    return map_partitions(
        df,
        lambda batches: (
            func(*row) for batch in batches for row in zip(*batch.columns)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must bound the group size."""
    arrow_schema = _arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `func` to each pair. Either side may be empty."""
    arrow_schema = _arrow_schema(schema)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda a, b: _to_arrow_table(func(a, b), arrow_schema), schema
    )


@contextmanager
def group_batch_limit(spark: SparkSession) -> Iterator[None]:
    """Temporarily raise the batch limit so a group of up to `GROUP_BYTES` is sent as one batch.

    The worker loads the whole group anyway, so `BATCH_BYTES` would only split it needlessly in
    transit. A custom limit set on the session is preserved.
    """
    current_limit = spark.conf.get(BATCH_BYTES_SETTING, None)
    is_default = current_limit in (None, str(BATCH_BYTES))
    with override_settings(
        spark, {BATCH_BYTES_SETTING: str(GROUP_BYTES) if is_default else current_limit}
    ):
        yield


def partition_by_hash(
    hashes: np.ndarray, n_buckets: int, *columns: np.ndarray
) -> Columns:
    """Pack rows for a shuffle: one row per range of unsigned hashes, with each column as an array.

    The first column is the bucket ID. Row order is preserved within each bucket.
    """
    bucket_ids = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return bucket_ids[order[offsets[:-1]]], *(
        to_lists(offsets, column[order]) for column in columns
    )


def partition_blobs_by_hash(
    hashes: np.ndarray, n_buckets: int, *columns: np.ndarray
) -> Columns:
    """Like `partition_by_hash`, but serialize each column to bytes readable by `from_blobs`."""
    bucket_ids, row_indices = partition_by_hash(
        hashes, n_buckets, np.arange(len(hashes))
    )
    offsets, order = from_lists(row_indices)
    return bucket_ids, *(
        to_blobs(offsets, column.take(order, axis=0)) for column in columns
    )


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, cleaning up its shuffle files."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with override_settings(df.sparkSession, settings):
        return materialize(df)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    _release_memory()
    return pa.table(_to_record_batch(columns, schema))


def _release_memory() -> None:
    """Release unused Arrow memory so Spark's idle Python workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
