"""Skew-tolerant joins for data where one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits skewed join partitions, with two exceptions that these
helpers work around: a join that shares its shuffle with an adjacent aggregation, window or join,
and the right side of a left join.
"""

import math
import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, max_by, min_by, row_number

# Comparing a row against this many periods costs about as much as shuffling it once more.
LONG_HISTORY_THRESHOLD = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join like `df.join(lookup_df, key, how)`, tolerating hot keys in `df`.

    The join keys are masked with a value derived from the column names of `lookup_df`. This gives
    the join its own shuffles, so AQE can split it even when an adjacent aggregation or join uses
    the same key. `where` is an additional join condition.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    right_keys = {name: f"_their_{name}" for name in join_keys}
    mask = zlib.crc32(" ".join(lookup_df.columns).encode())
    predicates = [f"`{name}` = {right_keys[name]}" for name in join_keys]
    first_key = join_keys[0]
    if dict(lookup_df.dtypes)[first_key] == "bigint":
        # XOR keeps the key a single bigint, which Spark sorts and hashes fastest.
        predicates[0] = (
            f"(`{first_key}` ^ {mask}L) = ({right_keys[first_key]} ^ {mask}L)"
        )
    else:
        predicates.append(
            f"hash(`{first_key}`, {mask}) = hash({right_keys[first_key]}, {mask})"
        )
    keys_match = F.expr(" AND ".join(predicates))
    condition = keys_match if where is None else keys_match & where
    return df.join(lookup_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def left_join_many(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    hot: bool,
    child_keys: DataFrame | None = None,
    hot_parents: bool = False,
) -> DataFrame:
    """Left-join each parent row to all of its children.

    Set `hot` if `children` may be skewed. The join then runs as an inner join, which AQE can split
    on both sides, unioned with the unmatched parents. To find those, `child_keys` can supply a
    table that has the same keys as `children` and is cheaper to read. Set `hot_parents` if
    `parents` may be skewed. With neither flag, this is a plain left join that shares shuffles and
    filters with adjacent operators.
    """
    if not hot:
        return (
            lookup(parents, children, key)
            if hot_parents
            else parents.join(children, key, "left")
        )
    distinct_keys = (
        (children if child_keys is None else child_keys).select(key).distinct()
    )
    unmatched = lookup(parents, distinct_keys, key, "left_anti")
    return union_all([lookup(parents, children, key, "inner"), unmatched])


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, Column], hot: bool
) -> DataFrame:
    """Add aggregates computed over all rows with the same non-null key.

    A window needs only one shuffle but sends each key to a single task. If `hot` is set, a key may
    be too large for that, so the aggregates are computed separately and joined back.
    """
    if not hot:
        window = Window.partitionBy(key)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    aggregated = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(df, aggregated, key, "inner")


def filter_referenced(df: DataFrame, referencing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` (unique by key) whose key appears in `referencing_df`."""
    return df.join(referencing_df.select(key).distinct(), key, "left_semi")


def filter_unreferenced(
    df: DataFrame, referencing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of `df` (unique by key) whose key does not appear in `referencing_df`."""
    return df.join(referencing_df.select(key).distinct(), key, "left_anti")


def as_of_join(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    timestamp_col: str,
    most_periods: int = 1,
) -> DataFrame:
    """Left-join each row by key to the period that was valid at `timestamp_col`.

    Periods are half-open, [`valid_from`, `valid_to`), and null means unbounded. Periods of the same
    key must not overlap. A row with a null timestamp matches the period with a null `valid_from`.

    `most_periods` estimates the maximum number of periods per key and does not affect results. Long
    histories are split into buckets of sqrt(`most_periods`) periods. Each row is matched to a
    bucket and then to a period within it, so it is never compared against the full history.
    """
    started = f"valid_from IS NULL OR valid_from <= {timestamp_col}"
    not_ended = (
        f"valid_to IS NULL OR {timestamp_col} IS NULL OR {timestamp_col} < valid_to"
    )
    in_period = F.expr(f"({started}) AND ({not_ended})")

    def join_intervals(
        left: DataFrame, intervals: DataFrame, *join_keys: str
    ) -> DataFrame:
        return lookup(left, intervals, join_keys, where=in_period).drop(
            "valid_from", "valid_to"
        )

    if most_periods <= LONG_HISTORY_THRESHOLD:
        return join_intervals(df, periods, key)
    window = Window.partitionBy(key).orderBy("valid_from", asc_nulls_last("valid_to"))
    ranked = periods.withColumn("_place", row_number().over(window))
    ranked = ranked.withColumn("_era", F.expr(f"_place DIV {math.isqrt(most_periods)}"))
    buckets = ranked.groupBy(key, "_era").agg(
        min_by("valid_from", "_place").alias("valid_from"),
        max_by("valid_to", "_place").alias("valid_to"),
    )
    return join_intervals(join_intervals(df, buckets, key), ranked, key, "_era").drop(
        "_era", "_place"
    )
