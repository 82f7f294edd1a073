"""Approximate reports from fixed-size sketches, for when a small, known error is acceptable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from ordermart.functions.dates import month_start
from ordermart.operators.joins import lookup
from ordermart.reports.measures import (
    get_line_sales,
    get_order_sales,
    normalize_product_types,
)
from ordermart.sources.mart import Mart
from ordermart.sources.tables import SourceTables

BUYER_SKETCHES = "summary/buyers_by_type_and_month"

# 2**14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2000
PERCENTS = (25, 50, 75, 90, 99)


def approx_distinct_buyers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per product type and month; all-time totals have a null month.

    The monthly HyperLogLog sketches are published and can be merged over any range of months.
    """
    tables = SourceTables(spark, source)
    sketches_df = (
        get_line_sales(tables)
        .filter(isnotnull("customer_id"))
        .join(normalize_product_types(tables), "product_id")
        .groupBy(
            "product_type_code", month_start("date_order_placed").alias("order_month")
        )
        .agg(
            count("*").alias("items"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    published_df = Mart(spark, target).publish(BUYER_SKETCHES, sketches_df)
    group_cols = ["product_type_code", "order_month"]
    return published_df.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        F.sum("items").alias("item_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and upper quantiles of order value per month.

    Each estimate is the value of an actual order whose rank is close to the target rank.
    """
    orders_df = get_order_sales(SourceTables(spark, source)).select(
        month_start("date_order_placed").alias("order_month"),
        "amount",
        col("amount").cast("double").alias("estimate"),
    )
    probabilities = [percent / 100 for percent in PERCENTS]
    estimates_df = (
        orders_df.groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            lit(list(PERCENTS)).alias("pct"),
            percentile_approx("estimate", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select("order_month", "order_count", inline(arrays_zip("pct", "estimate")))
    )
    # The sketch stores doubles, so join back to the orders to recover the exact decimal amount.
    return (
        lookup(orders_df, estimates_df, ["order_month", "estimate"], "inner")
        .groupBy("order_month", "pct", "order_count")
        .agg(F.min("amount").alias("order_value"))
    )
