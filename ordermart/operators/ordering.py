"""Row numbers, running totals and run detection over ordered data too large for one task.

The rows are range-partitioned by the sort order and materialized, so partition boundaries stay
stable across task retries. Each range partition (slice) is then processed independently, and only
one summary row per partition is needed to propagate results across partition boundaries.
"""

import decimal
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from ordermart.operators.joins import lookup
from ordermart.sources.storage import materialize

_SLICE, _POSITION = "_slice", "_position"
_EXACT = decimal.Context(prec=80)

Order = Sequence[Column | str]
SameRun = Callable[[Column, Column], Column]


def number_rows(
    df: DataFrame, output_col: str, order: Order, first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers in sort order, starting at `first`.

    The numbering is independent of input partitioning and cluster size.
    """
    partitioned = _sort_into_slices(df, order)
    partition_stats = (
        partitioned.groupBy(_SLICE).agg(count("*"), F.min(_POSITION)).collect()
    )
    offsets, next_number = {}, first
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    row_number = col(_POSITION) + _lookup_by_slice(offsets, "bigint")
    return partitioned.select(row_number.alias(output_col), *df.columns)


def running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum column per entry in `totals`. Values must not be null."""
    partitioned = _sort_into_slices(df, order)
    sums = partitioned.groupBy(_SLICE).agg(
        *(F.sum(v).alias(name) for name, v in totals.items())
    )
    partition_sums = sorted(sums.collect())
    dtypes = dict(sums.dtypes)
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def cumulative_sum(name: str) -> Column:
        with decimal.localcontext(_EXACT):
            prefix_sums = list(
                accumulate((row[name] for row in partition_sums), initial=0)
            )
        offsets = {
            row[_SLICE]: amount for row, amount in zip(partition_sums, prefix_sums)
        }
        return _lookup_by_slice(offsets, dtypes[name]) + F.sum(totals[name]).over(
            window
        )

    return partitioned.select(
        *df.columns, *(cumulative_sum(name).alias(name) for name in totals)
    )


def label_runs(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    hot: bool,
    same_run: SameRun = equal_null,
) -> DataFrame:
    """Label runs of consecutive rows within each non-null key (gaps and islands).

    `order` must be unique within a key. A row continues the previous row's run if
    `same_run(previous value, value)` is true; the predicate must not return null. Adds `run_no`,
    starting at 1 per key, plus `run_start` and `next_run_start`, structs holding the order columns
    of the first row of the current and next run. Set `hot` if a key may be too large for one
    task, to split keys across range partitions.
    """
    partition_cols = [*key, _SLICE] if hot else list(key)
    source = _sort_into_slices(df, [*key, *order]) if hot else df
    prepared = source.withColumns({"_place": struct(*order), "_value": value})

    window = Window.partitionBy(*partition_cols)
    ascending = window.orderBy(*order)
    cumulative = ascending.rowsBetween(Window.unboundedPreceding, 0)
    # Reverse the sort to stay linear: an unbounded following frame is recomputed for every row.
    following = window.orderBy(*map(desc, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )

    is_run_boundary = (F.row_number().over(ascending) > 1) & ~same_run(
        lag("_value").over(ascending), col("_value")
    )
    flagged = prepared.withColumn("_break", when(is_run_boundary, col("_place")))
    if hot:
        flagged = lookup(
            flagged,
            _carry_between_slices(flagged, key, same_run),
            partition_cols,
            "inner",
        )
    else:
        flagged = flagged.withColumns(
            {
                "_first_run_no": lit(1),
                "_first_run_start": F.first("_place").over(cumulative),
                "_start_after": lit(None),
            }
        )
    return flagged.select(
        *df.columns,
        (col("_first_run_no") + count("_break").over(cumulative)).alias("run_no"),
        coalesce(F.max("_break").over(cumulative), "_first_run_start").alias(
            "run_start"
        ),
        coalesce(F.min("_break").over(following), "_start_after").alias(
            "next_run_start"
        ),
    )


def _carry_between_slices(
    flagged: DataFrame, key: Sequence[str], same_run: SameRun
) -> DataFrame:
    """Per key and partition, return the first row's run and the next run start in a later one."""
    summaries = flagged.groupBy(*key, _SLICE).agg(
        F.min("_place").alias("head"),
        min_by("_value", "_place").alias("head_value"),
        max_by("_value", "_place").alias("tail_value"),
        count("_break").alias("breaks"),
        F.min("_break").alias("first_break"),
        F.max("_break").alias("last_break"),
    )
    window = Window.partitionBy(*key)
    ascending = window.orderBy(_SLICE)
    preceding = ascending.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = ascending.rowsBetween(Window.unboundedPreceding, 0)
    following = window.orderBy(desc(_SLICE)).rowsBetween(Window.unboundedPreceding, -1)

    continues_run = (F.row_number().over(ascending) > 1) & same_run(
        lag("tail_value").over(ascending), col("head_value")
    )
    summaries = summaries.withColumn("head_start", when(~continues_run, col("head")))
    prior_boundary_count = F.sum("breaks").over(cumulative) - col("breaks")
    prior_run_start = F.max(coalesce("last_break", "head_start")).over(preceding)
    return summaries.select(
        *key,
        _SLICE,
        (count("head_start").over(cumulative) + prior_boundary_count).alias(
            "_first_run_no"
        ),
        coalesce("head_start", prior_run_start).alias("_first_run_start"),
        F.min(coalesce("head_start", "first_break"))
        .over(following)
        .alias("_start_after"),
    )


def _sort_into_slices(df: DataFrame, order: Order) -> DataFrame:
    """Sort and materialize the rows with their partition id and consecutive positions within it."""
    position_cols = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def _lookup_by_slice(
    values: Mapping[int, int | decimal.Decimal], data_type: str
) -> Column:
    """Look up each row's value in a literal array indexed by shuffle partition id."""
    entries = ",".join(str(values.get(i, 0)) for i in range(max(values, default=0) + 1))
    return split(lit(entries), ",").cast(f"array<{data_type}>")[col(_SLICE)]
