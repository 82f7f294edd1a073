"""Detect source rows that are individually valid but conflict with or duplicate other rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from ordermart.functions.money import MONEY_TOTAL, line_amount, coalesce_zero, total
from ordermart.functions.text import normalize_code
from ordermart.operators.joins import lookup, with_group_aggregates
from ordermart.operators.ordering import label_runs
from ordermart.operators.sizing import has_hot_key
from ordermart.reports.measures import get_dated_orders, with_payments
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables

LINK_PROBLEMS = {
    "no_shipment": "has_shipment IS NULL",
    "no_item": "has_item IS NULL",
    "repeated": "link_rows > 1",
    "link_order": "lowest_link_order <> order_id OR highest_link_order <> order_id",
    "shipment_order": "shipment_order_id <> order_id",
    "invoice_order": "invoice_order_id <> order_id",
    "before_order": "shipment_date < date_order_placed",
}

# Invoice statuses that imply a payment was received, and those that imply none was.
STATUSES_WITH_MONEY = ("PAID", "UNDERPAID")
STATUSES_WITHOUT_MONEY = ("ISSUED", "VOID")


def find_shipment_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find shipment links that are orphaned, duplicated or inconsistent with their order line.

    Staging joins links on line id alone, so it accepts a shipment that references another order or
    predates the order. Returns one row per link for each of its `LINK_PROBLEMS`.
    """
    tables = SourceTables(spark, source)
    links = (
        tables["shipment_items"]
        .groupBy("shipment_id", "order_item_id")
        .agg(
            count("*").alias("link_rows"),
            F.min("order_id").alias("lowest_link_order"),
            F.max("order_id").alias("highest_link_order"),
        )
    )
    invoices = tables["invoices"].selectExpr(
        "invoice_number", "order_id AS invoice_order_id"
    )
    shipments = (
        tables["shipments"]
        .withColumnRenamed("order_id", "shipment_order_id")
        .withColumn("has_shipment", lit(True))
        .join(invoices, "invoice_number", "left")
    )
    items = (
        tables["order_items"]
        .withColumn("has_item", lit(True))
        .join(tables["customer_orders"], "order_id", "left")
    )
    problems = array(
        *(when(expr(condition), name) for name, condition in LINK_PROBLEMS.items())
    )
    return (
        links.join(shipments, "shipment_id", "left")
        .join(items, "order_item_id", "left")
        .select("shipment_id", "order_item_id", explode(problems).alias("problem"))
        .dropna(subset="problem")
    )


def find_duplicate_payments(
    spark: SparkSession, source: str, gap_seconds: int = 600
) -> DataFrame:
    """Find payments within `gap_seconds` of the previous one with the same invoice and amount.

    `original_payment_id` is the first payment in each run of duplicates.
    """
    payments = SourceTables(spark, source)["payments"]
    key = ["invoice_number", "payment_amount"]
    runs = label_runs(
        payments.dropna(subset=[*key, "payment_date"]),
        key,
        order=["payment_date", "payment_id"],
        value=col("payment_date"),
        hot=has_hot_key(payments, *key),
        same_run=lambda prev, curr: curr - prev <= lit(timedelta(seconds=gap_seconds)),
    )
    labelled = runs.selectExpr(
        "payment_id", *key, "run_start.payment_id AS original_payment_id"
    )
    return labelled.filter("payment_id <> original_payment_id")


def find_duplicate_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find possibly resubmitted orders: the same customer and timestamp, but a new id.

    `same_lines` is true if an order with a lower id also has identical lines. The original is the
    lowest such id, or else the lowest id for that customer and timestamp. `amount` is the order's
    contribution to sales. Lines are compared by a sum of 64-bit hashes, which supports partial
    aggregation for orders of any size.
    """
    tables = SourceTables(spark, source)
    orders = get_dated_orders(tables)
    dedup_key = ["customer_id", "date_order_placed"]
    duplicate_keys = orders.groupBy(*dedup_key).count().filter("count > 1")
    candidates = lookup(orders, duplicate_keys, dedup_key, "left_semi")
    line_json = to_json(struct("product_id", "order_item_quantity", "order_item_price"))
    order_summaries = (
        lookup(tables["order_items"], candidates, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            total(line_amount()).alias("amount"),
            F.sum(xxhash64(line_json).cast("decimal(19,0)")).alias("lines"),
        )
    )
    group_keys = {
        "moment": struct(*dedup_key),
        "submission": struct(*dedup_key, "lines"),
    }
    labelled = materialize(
        candidates.join(order_summaries, "order_id", "left").withColumns(group_keys)
    )
    for group_col in group_keys:
        labelled = with_group_aggregates(
            labelled, group_col, {f"{group_col}_id": F.min("order_id")}, hot=True
        )
    return labelled.filter("order_id > moment_id").select(
        "order_id",
        *dedup_key,
        coalesce_zero("amount").cast(MONEY_TOTAL).alias("amount"),
        expr(
            "if(order_id > submission_id, submission_id, moment_id) AS original_order_id"
        ),
        expr("order_id > submission_id AS same_lines"),
    )


def find_invoice_status_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices marked as paid without a positive net payment, or as open or void with one.

    The net payment is the sum of an invoice's payments after refunds.
    """
    tables = SourceTables(spark, source)
    status = col("invoice_status_code")
    has_net_payment = col("paid") > 0
    invoices = with_payments(tables["invoices"], tables["payments"]).select(
        "invoice_number",
        normalize_code("invoice_status_code").alias("invoice_status_code"),
        coalesce_zero("payment_count").alias("payment_count"),
        coalesce_zero("paid").cast(MONEY_TOTAL).alias("paid"),
    )
    is_overstated = status.isin(*STATUSES_WITH_MONEY) & ~has_net_payment
    is_understated = status.isin(*STATUSES_WITHOUT_MONEY) & has_net_payment
    return invoices.filter(is_overstated | is_understated)
