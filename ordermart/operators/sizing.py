"""Table size and skew estimates, used to choose between equivalent plans of different cost."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ordermart.session import override_settings

HOT_KEY_ROWS_SETTING = "spark.ordermart.hotKeyRows"
HOT_KEY_ROWS = 250_000
TASK_ROWS_SETTING = "spark.ordermart.taskRows"
TASK_ROWS = 250_000
BROADCAST_BYTES = 8 * 1024 * 1024

_SAMPLED_ROWS_PER_HOT_KEY = 200
_STORED_BYTES_PER_TASK = 32 * 1024 * 1024
_SHUFFLED_BYTES_PER_ROW = 32
_SCANNED_BYTES_PER_ROW = 64
_MIN_SCAN_BYTES = 1024 * 1024

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(table: DataFrame) -> int:
    """Estimate a partition count for a table: one per core, or more if it is large."""
    spark = table.sparkSession
    partitions_by_size = _estimate_bytes(table) // _STORED_BYTES_PER_TASK
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for a job's main table."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


@contextmanager
def partition_sizing(table: DataFrame) -> Iterator[None]:
    """Override partition settings so task count, not task size, scales with a materialized table.

    Spark starts every shuffle with the same number of partitions and coalesces them by compressed
    size. Rows of ids are many times larger in memory, so sorts and aggregations spill.
    Session settings that already give smaller tasks are preserved. DataFrames evaluated after the
    context exits are not affected.
    """
    spark = table.sparkSession
    rows_per_task = get_rows_per_task(spark)
    parse_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(table.count() / rows_per_task)
    )
    byte_limits = {
        _SHUFFLE_BYTES_SETTING: rows_per_task * _SHUFFLED_BYTES_PER_ROW,
        _SCAN_BYTES_SETTING: max(
            rows_per_task * _SCANNED_BYTES_PER_ROW, _MIN_SCAN_BYTES
        ),
    }
    overrides = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in byte_limits.items()
    }
    overrides |= {
        "spark.sql.shuffle.partitions": num_partitions,
        _INITIAL_PARTITIONS_SETTING: num_partitions,
    }
    with override_settings(
        spark, {name: str(value) for name, value in overrides.items()}
    ):
        yield


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the size threshold. Larger tables use a shuffle join."""
    return broadcast(df) if _estimate_bytes(df) <= BROADCAST_BYTES else df


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether materialized numeric keys are small enough to broadcast, based on row count.

    Dense keys compress so well that file size is a poor estimate of their memory footprint.
    """
    return keys.count() * len(keys.columns) * 8 <= BROADCAST_BYTES


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Hint a broadcast join for materialized numeric keys if they fit, or else a sort-merge join."""
    return keys.hint("broadcast" if can_broadcast_keys(keys) else "merge")


def has_hot_key(table: DataFrame, *key: str, nulls: bool = False) -> bool:
    """Return whether any key of a materialized table has too many rows for one task.

    A key is hot if it exceeds both `spark.ordermart.hotKeyRows` and the average number of rows per
    shuffle partition. Small tables are ruled out by row count; larger ones are checked with a small
    sample of the key columns. Null keys are ignored unless `nulls` is set.
    """
    spark = table.sparkSession
    threshold = hot_key_rows(spark)
    if table.count() <= threshold:
        return False
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    keys = table.select(*key) if nulls else table.select(*key).dropna()
    sample_counts = keys.sample(fraction, seed=0).groupBy(*key).count()
    max_count, sample_size = (
        sample_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return max_count > max(
        threshold * fraction, sample_size / get_shuffle_partitions(spark)
    )


def _estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a materialized table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
