"""Order fulfilment reports covering shipping, invoicing and payment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    min_by,
    struct,
    to_date,
    when,
)

from ordermart.functions.dates import timestamp_literal, month_start, seconds_between
from ordermart.functions.money import (
    MONEY_TOTAL,
    prorate_amount,
    line_amount,
    coalesce_zero,
    total,
)
from ordermart.functions.text import normalize_code
from ordermart.operators.joins import lookup, with_group_aggregates
from ordermart.operators.ordering import running_totals
from ordermart.operators.quantiles import exact_quantiles
from ordermart.operators.sizing import has_hot_key
from ordermart.reports.measures import (
    get_dated_orders,
    compute_order_totals,
    with_payments,
    with_shipping,
)
from ordermart.sources.mart import Mart
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables

ORDER_LIFECYCLE = "fact/order_lifecycle"


def order_lifecycle(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a snapshot with one row per order: its amount, milestones and outstanding balance.

    Lines and billing are aggregated to order grain before joining to avoid double counting.
    """
    tables = SourceTables(spark, source)
    order_totals_df = (
        with_shipping(tables)
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            total(line_amount()).alias("amount"),
            count("links").alias("shipped_items"),
            F.min("first_shipped_at").alias("first_shipped_at"),
            F.max("last_shipped_at").alias("last_shipped_at"),
        )
    )
    billing_df = (
        with_payments(tables["invoices"], tables["payments"])
        .groupBy("order_id")
        .agg(
            count("*").alias("invoice_count"),
            F.min("invoice_date").alias("first_invoiced_at"),
            F.sum("payment_count").alias("payment_count"),
            total("paid").alias("paid"),
            F.max("last_paid_at").alias("last_paid_at"),
        )
    )
    measure_cols = (
        "item_count",
        "amount",
        "shipped_items",
        "invoice_count",
        "payment_count",
        "paid",
    )
    snapshot_df = (
        tables["customer_orders"]
        .select("order_id", "customer_id", "date_order_placed")
        .join(order_totals_df, "order_id", "left")
        .join(billing_df, "order_id", "left")
        .withColumns({name: coalesce_zero(name) for name in measure_cols})
        .withColumn("balance", col("amount") - col("paid"))
    )
    return Mart(spark, target).publish(ORDER_LIFECYCLE, snapshot_df)


def receivables_ageing(
    spark: SparkSession, source: str, cutoff: str = "2017-01-01"
) -> DataFrame:
    """Bucket customer receivables at `cutoff` by days since each order's first valid invoice.

    Valid invoices are dated before the cutoff and not void. An order is open if its total exceeds
    the payments made before the cutoff; overpaid orders do not offset open ones.
    """
    tables = SourceTables(spark, source)
    cutoff_ts = timestamp_literal(cutoff)
    is_valid_invoice = (col("invoice_date") < cutoff_ts) & ~normalize_code(
        "invoice_status_code"
    ).eqNullSafe("VOID")
    billing_df = (
        with_payments(
            tables["invoices"],
            tables["payments"].filter(col("payment_date") < cutoff_ts),
        )
        .groupBy("order_id")
        .agg(
            datediff(
                cutoff_ts, F.min(when(is_valid_invoice, col("invoice_date")))
            ).alias("age"),
            total("paid").alias("paid"),
        )
        .dropna(subset="age")
    )

    def sum_balance_where(age_condition: str) -> Column:
        return total(when(expr(age_condition), col("balance")))

    return (
        tables["customer_orders"]
        .join(billing_df, "order_id")
        .join(compute_order_totals(tables), "order_id", "left")
        .withColumn("balance", coalesce_zero("amount") - col("paid"))
        .filter("balance > 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("open_orders"),
            total("balance").alias("total_due"),
            sum_balance_where("age <= 30").alias("due_0_30"),
            sum_balance_where("age BETWEEN 31 AND 60").alias("due_31_60"),
            sum_balance_where("age BETWEEN 61 AND 90").alias("due_61_90"),
            sum_balance_where("age > 90").alias("due_over_90"),
        )
    )


def allocate_payments(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each order's payments to its lines pro rata by line amount.

    Shares are truncated to four decimals. The largest line gets the remainder so totals reconcile.
    """
    tables = SourceTables(spark, source)
    is_skewed = has_hot_key(tables["order_items"], "order_id")
    lines_df = (
        tables["order_items"]
        .select(
            "order_item_id", "order_id", line_amount().cast(MONEY_TOTAL).alias("amount")
        )
        .filter("order_id IS NOT NULL AND amount > 0")
    )
    paid_df = (
        with_payments(tables["invoices"], tables["payments"])
        .groupBy("order_id")
        .agg(total("paid").alias("paid"))
    )
    largest_first = struct(-col("amount"), "order_item_id")
    order_aggs = {
        "whole": F.sum("amount"),
        "largest": min_by("order_item_id", largest_first),
    }
    with_totals_df = with_group_aggregates(lines_df, "order_id", order_aggs, is_skewed)
    joined_df = (
        lookup(with_totals_df, paid_df, "order_id")
        if is_skewed
        else with_totals_df.join(paid_df, "order_id", "left")
    )
    shares_df = joined_df.withColumn(
        "share", coalesce_zero(prorate_amount("paid", "amount", "whole"))
    )

    with_share_totals_df = with_group_aggregates(
        shares_df, "order_id", {"shared": F.sum("share")}, is_skewed
    )
    remainder = when(
        col("order_item_id") == col("largest"), col("paid") - col("shared")
    )
    return with_share_totals_df.select(
        *lines_df.columns, (col("share") + coalesce_zero(remainder)).alias("allocated")
    )


def shipping_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact order-to-shipment lead time percentiles by order month and customer country.

    Each percentile is the lead time of an actual shipment, in whole seconds. Shipments that are
    undated or dated before their order are excluded.
    """
    tables = SourceTables(spark, source)
    placed_at = col("date_order_placed")
    shipped_at = col("shipment_date")
    orders_df = get_dated_orders(tables).join(
        tables["customers"], "customer_id", "left"
    )
    lead_times_df = (
        tables["shipments"]
        .join(orders_df, "order_id")
        .filter(shipped_at >= placed_at)
        .select(
            month_start(placed_at).alias("order_month"),
            normalize_code("country").alias("country"),
            seconds_between(placed_at, shipped_at).alias("seconds"),
        )
    )
    percentiles = {
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    quantiles_df = exact_quantiles(
        lead_times_df, ["order_month", "country"], "seconds", percentiles
    )
    return quantiles_df.withColumnRenamed("row_count", "shipment_count")


def daily_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Build a daily snapshot of order lines that are placed, not cancelled and not yet shipped.

    A line leaves the backlog on the day of its first shipment. Lines are aggregated into daily
    opened and closed deltas, so the cost does not depend on how long they stay open.
    """
    tables = SourceTables(spark, source)
    open_date = to_date("date_order_placed")
    ship_date = to_date("first_shipped_at")
    close_date = when(ship_date.isNotNull(), greatest(open_date, ship_date))
    deltas_df = materialize(
        with_shipping(tables)
        .filter(~normalize_code("order_item_status_code").eqNullSafe("CANCELLED"))
        .join(get_dated_orders(tables), "order_id")
        .select(
            open_date.alias("opens"),
            close_date.alias("closes"),
            line_amount().alias("amount"),
        )
        .selectExpr(
            "stack(2, opens, true, amount, closes, false, -amount) AS (day, opens, change)"
        )
        .groupBy(col("day").alias("snapshot_date"))
        .agg(
            expr("count_if(opens) AS opened_items"),
            expr("count_if(NOT opens) AS closed_items"),
            total("change").alias("change"),
        )
    )
    gap_filled_df = (
        deltas_df.filter("opened_items > 0")
        .selectExpr(
            "explode(sequence(min(snapshot_date), max(snapshot_date))) AS snapshot_date"
        )
        .join(deltas_df, "snapshot_date", "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("opened_items", "closed_items", "change")
            }
        )
    )
    backlog_measures = {
        "open_items": expr("opened_items - closed_items"),
        "open_amount": col("change"),
    }
    return running_totals(gap_filled_df, ["snapshot_date"], backlog_measures).drop(
        "change"
    )
