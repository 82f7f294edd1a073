"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    floor,
    log1p,
    signum,
    struct,
    when,
)

from ordermart.operators.joins import lookup

# Each histogram bucket (band) has a relative width of about 1/BAND_RESOLUTION.
BAND_RESOLUTION = 200


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `row_count` and named percentiles, at rank ceil(percentile * n / 100).

    To avoid sorting whole groups, a log-scale histogram with a few thousand buckets per group
    locates the target ranks. Only the distinct values in the buckets containing those ranks are
    sorted. Values must not be null.
    """
    as_double = col("value").cast("double")
    value_counts = (
        df.groupBy(struct(*group_cols).alias("group"), col(value_col).alias("value"))
        .count()
        .withColumn(
            "band", floor(signum(as_double) * log1p(F.abs(as_double)) * BAND_RESOLUTION)
        )
    )

    group_window = Window.partitionBy("group")
    histogram = value_counts.groupBy("group", "band").agg(
        F.sum("count").alias("in_band")
    )
    buckets = histogram.withColumns(
        {
            "below": F.sum("in_band").over(group_window.orderBy("band"))
            - col("in_band"),
            "row_count": F.sum("in_band").over(group_window),
        }
    )

    def target_rank(percentile: int) -> Column:
        return expr(f"(row_count * {percentile} + 99) div 100")

    has_target_rank = exists(
        array(*map(target_rank, percentiles.values())),
        lambda rank: (rank > col("below")) & (rank <= col("below") + col("in_band")),
    )
    bucket_window = Window.partitionBy("group", "band").orderBy("value")
    ranked = lookup(
        value_counts, buckets.filter(has_target_rank), ["group", "band"], "inner"
    ).withColumn("reaches", col("below") + F.sum("count").over(bucket_window))
    quantile_exprs = [
        F.min(when(col("reaches") >= target_rank(percentile), col("value"))).alias(name)
        for name, percentile in percentiles.items()
    ]
    quantiles = ranked.groupBy("group", "row_count").agg(*quantile_exprs)
    return quantiles.select("group.*", "row_count", *percentiles)
