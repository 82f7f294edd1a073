"""Streaming jobs that incrementally update order lines, order counts, payments and shipments.

These jobs never drop late rows, so they do not use watermarks. Large tables are filtered to the
micro-batch's join keys before joining, so a small batch scans a source table without shuffling it.
Lookups against a job's own tables read only the affected key ranges.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
)

from ordermart.functions.dates import date_key
from ordermart.functions.money import MONEY_TOTAL, line_amount
from ordermart.functions.text import normalize_code
from ordermart.model import NOT_AVAILABLE
from ordermart.operators.joins import (
    lookup,
    union_all,
    filter_unreferenced,
    filter_referenced,
)
from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart
from ordermart.sources.storage import materialize, release
from ordermart.sources.tables import SourceTables, Tables
from ordermart.streaming.runs import SortedRuns
from ordermart.streaming.sink import BatchChanges, run_available_now

SALES = "live/sales"
DAILY_ORDERS = "live/daily_orders"
SHIPPED_LINES = SortedRuns("live/shipped_lines", "shipment_id")
INVOICES = SortedRuns("live/invoices", "invoice_number")
EARLY_PAYMENTS = SortedRuns("live/payments_before_invoice", "invoice_number")
MATCHED_PAYMENTS = SortedRuns("live/matched_payments", "payment_id")

# Orders are pre-aggregated before the shuffle, and state grows by only a few thousand rows a year.
DAILY_STATE_TASKS = 2


def stream_enrich_order_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich order lines with order, customer and product data and append them to the sales table.

    Each line is appended exactly once. Lookup tables are read at processing time, and unmatched
    lookups produce nulls.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    mart.declare(SALES, _enrich_order_lines(tables["order_items"], tables).schema)

    def append_sales(batch_df: DataFrame) -> BatchChanges:
        return BatchChanges(
            add={SALES: mart.write(SALES, _enrich_order_lines(batch_df, tables))}
        )

    run_available_now(
        mart, "sales", tables.stream("order_items", files_per_batch), append_sales
    )
    return mart.read(SALES)


def stream_daily_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain order counts by day and status, updating past days when orders arrive late.

    Running counts are held in Spark's state store, with one entry per day and status. Orders
    without a date are excluded.
    """
    mart = Mart(spark, target)
    daily_counts = (
        SourceTables(spark, source)
        .stream("customer_orders", files_per_batch)
        .filter(isnotnull("date_order_placed"))
        .groupBy(
            to_date("date_order_placed").alias("order_date"),
            normalize_code("order_status_code").alias("order_status_code"),
        )
        .agg(
            count("*").alias("order_count"),
            count_if(isnull("customer_id")).alias("anonymous_orders"),
            F.min("date_order_placed").alias("first_order_at"),
            F.max("date_order_placed").alias("last_order_at"),
        )
    )
    mart.declare(DAILY_ORDERS, daily_counts.schema)

    def overwrite_counts(counts_df: DataFrame) -> BatchChanges:
        return BatchChanges(replace={DAILY_ORDERS: mart.write(DAILY_ORDERS, counts_df)})

    run_available_now(
        mart,
        "daily_orders",
        daily_counts,
        overwrite_counts,
        "complete",
        DAILY_STATE_TASKS,
    )
    return mart.read(DAILY_ORDERS)


def stream_dedup_shipment_items(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate shipment scans by shipment and order line, however late a duplicate arrives.

    Duplicates are removed with an anti-join against the target table. Streaming state would keep
    a second copy of the keys indefinitely and shuffle all duplicates of a scan to a single task.
    Scans with no matching shipment are dropped.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    dedup_keys = ["shipment_id", "order_item_id"]
    scans = tables.stream("shipment_items", files_per_batch).select(*dedup_keys)
    shipments = tables["shipments"].selectExpr(
        "shipment_id",
        "order_id AS shipment_order_id",
        "shipment_date",
        "shipment_tracking_number",
    )
    mart.declare(SHIPPED_LINES.name, scans.join(shipments, "shipment_id").schema)

    def append_new_scans(batch_df: DataFrame) -> BatchChanges:
        distinct_scans = materialize(batch_df.distinct())
        new_scans = distinct_scans.join(
            SHIPPED_LINES.matching(mart, distinct_scans), dedup_keys, "left_anti"
        )
        updated_table = SHIPPED_LINES.extended(
            mart, new_scans.join(shipments, "shipment_id")
        )
        release(distinct_scans)
        return BatchChanges({SHIPPED_LINES.name: updated_table})

    run_available_now(mart, "shipped_lines", scans, append_new_scans)
    return SHIPPED_LINES.read(mart)


def stream_invoice_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    term_days: int = 30,
) -> DataFrame:
    """Join streamed invoices to payments made within the payment term, keeping unpaid invoices.

    Either side can arrive arbitrarily late, so rows are buffered in mart tables rather than in
    streaming state. A payment is buffered only if it arrives before its invoice.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    invoices = tables.stream("invoices", files_per_batch).drop("invoice_status_code")
    payments = tables.stream("payments", files_per_batch)
    due_date = col("invoice_date") + lit(timedelta(days=term_days))
    is_within_term = col("payment_date").between(col("invoice_date"), due_date)
    mart.declare(INVOICES.name, invoices.schema)
    mart.declare(EARLY_PAYMENTS.name, payments.schema)
    mart.declare(
        MATCHED_PAYMENTS.name, lookup(payments, invoices, "invoice_number").schema
    )

    def match_payments(batch_df: DataFrame) -> BatchChanges:
        new_invoices = batch_df.filter(isnull("payment_id")).select(*invoices.columns)
        valid_payments = batch_df.dropna(
            subset=["payment_id", "invoice_number", "payment_date"]
        )
        new_payments = valid_payments.select(*payments.columns)
        candidate_invoices = materialize(
            INVOICES.matching(mart, new_payments).unionByName(new_invoices)
        )
        pending_payments = EARLY_PAYMENTS.matching(mart, new_invoices).unionByName(
            new_payments
        )
        appends_by_table = {
            INVOICES: new_invoices,
            EARLY_PAYMENTS: lookup(
                new_payments, candidate_invoices, "invoice_number", "left_anti"
            ),
            MATCHED_PAYMENTS: lookup(
                pending_payments,
                candidate_invoices,
                "invoice_number",
                "inner",
                is_within_term,
            ),
        }
        write_jobs = (
            partial(table.extended, mart, df) for table, df in appends_by_table.items()
        )
        write_results = run_concurrently(spark, *write_jobs)
        release(candidate_invoices)
        return BatchChanges(
            {
                table.name: result
                for table, result in zip(appends_by_table, write_results)
            }
        )

    run_available_now(
        mart, "invoice_payments", union_all([invoices, payments]), match_payments
    )
    matched_payments = MATCHED_PAYMENTS.read(mart)
    unpaid_invoices = filter_unreferenced(
        INVOICES.read(mart).dropna(subset="invoice_date"),
        matched_payments,
        "invoice_number",
    )
    return union_all([matched_payments, unpaid_invoices]).select(
        "invoice_number",
        "payment_id",
        "order_id",
        "invoice_date",
        "payment_date",
        "payment_amount",
    )


def _enrich_order_lines(order_lines: DataFrame, tables: Tables) -> DataFrame:
    def join_parent(
        child_df: DataFrame, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        return lookup(
            child_df, filter_referenced(parent_df, child_df, join_key), join_key
        )

    orders = filter_referenced(tables["customer_orders"], order_lines, "order_id")
    orders_with_customers = join_parent(orders, tables["customers"], "customer_id")
    lines_with_products = join_parent(order_lines, tables["products"], "product_id")
    return lookup(lines_with_products, orders_with_customers, "order_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "date_order_placed",
        date_key("date_order_placed").alias("date_key"),
        "country",
        "product_type_code",
        coalesce("product_size", lit(NOT_AVAILABLE)).alias("product_size"),
        line_amount().cast(MONEY_TOTAL).alias("amount"),
    )
