"""Customer reports: recency, frequency and monetary (RFM) scores and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    first,
    isnotnull,
    lead,
    lit,
    months_between,
    sequence,
)

from ordermart.functions.dates import month_start
from ordermart.functions.money import MONEY_TOTAL, total
from ordermart.operators.quantiles import exact_quantiles
from ordermart.reports.measures import get_dated_orders, compute_order_totals
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables, Tables

# Maps each score to the SQL expression for its measure, where higher is better.
RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "amount",
}
QUINTILES = {"q1": 20, "q2": 40, "q3": 60, "q4": 80}


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value.

    A score is 1 plus a point for each full 20% of customers with a strictly worse value. This is
    equivalent to counting exact quintile boundaries below the value, so no ranking is needed.
    """
    activity_df = compute_customer_activity(SourceTables(spark, source))
    measure_cols = [
        expr(sql).cast(MONEY_TOTAL).alias(name) for name, sql in RFM_MEASURES.items()
    ]
    unpivoted_df = activity_df.unpivot([], measure_cols, "score", "value")
    quintile_rows = exact_quantiles(unpivoted_df, ["score"], "value", QUINTILES).take(
        len(RFM_MEASURES)
    )

    def compute_score(name: str) -> Column:
        bounds = [
            row[quintile]
            for row in quintile_rows
            if row.score == name
            for quintile in QUINTILES
        ]
        return sum(
            ((expr(RFM_MEASURES[name]) > bound).cast("int") for bound in bounds), lit(1)
        )

    return activity_df.withColumns({name: compute_score(name) for name in RFM_MEASURES})


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    `retention` is the share of a cohort that ordered in a month. Months with no active customers
    are included, up to the month of the latest order.
    """
    orders_df = _get_customer_orders(SourceTables(spark, source))
    order_month = month_start("date_order_placed")

    def months_since_cohort(month: Column | str) -> Column:
        return months_between(month, "cohort_month").cast("int")

    activity_df = (
        orders_df.groupBy("customer_id", order_month.alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since_cohort("month").alias("age"))
        .agg(count("*").alias("customers"), F.sum("count").alias("orders"))
        .withColumn("last_month", orders_df.select(F.max(order_month)).scalar())
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    gap_end = coalesce(
        lead("age").over(cohort_window) - 1, months_since_cohort("last_month")
    )
    gap_filled_df = activity_df.withColumns(
        {"cohort_size": first("customers").over(cohort_window), "quiet_until": gap_end}
    ).withColumn("months_since", explode(sequence("age", "quiet_until")))
    return gap_filled_df.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "if(months_since = age, customers, 0) AS active_customers",
        "if(months_since = age, orders, 0) AS order_count",
    ).withColumn("retention", col("active_customers") / col("cohort_size"))


def compute_customer_activity(tables: Tables) -> DataFrame:
    """Return each buyer's order count, amount and recency relative to the latest order overall."""
    orders_df = _get_customer_orders(tables)
    max_order_date = orders_df.select(F.max("date_order_placed")).scalar()
    return materialize(
        orders_df.join(compute_order_totals(tables), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("date_order_placed").alias("latest"),
            count("*").alias("order_count"),
            total("amount").alias("amount"),
        )
        .withColumn("recency_days", datediff(max_order_date, "latest"))
        .select("customer_id", "recency_days", "order_count", "amount")
    )


def _get_customer_orders(tables: Tables) -> DataFrame:
    return get_dated_orders(tables).filter(isnotnull("customer_id"))
