"""Shared report measures: sales per line and per order, and payments per invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from ordermart.functions.money import line_amount, total
from ordermart.functions.text import normalize_code
from ordermart.sources.hot_edges import prepare_shipment_links
from ordermart.sources.tables import Tables


def get_dated_orders(tables: Tables) -> DataFrame:
    orders_df = tables["customer_orders"].select(
        "order_id", "customer_id", "date_order_placed"
    )
    return orders_df.filter(isnotnull("date_order_placed"))


def get_line_sales(tables: Tables) -> DataFrame:
    """Return the lines of dated orders, with their customer ID and order date."""
    return tables["order_items"].join(get_dated_orders(tables), "order_id")


def compute_order_totals(tables: Tables) -> DataFrame:
    """Aggregate order lines into `item_count`, `quantity` and `amount` per order ID."""
    return (
        tables["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            F.sum("order_item_quantity").alias("quantity"),
            total(line_amount()).alias("amount"),
        )
    )


def get_order_sales(tables: Tables) -> DataFrame:
    """Return dated orders that have lines, with their totals.

    Lines are aggregated before the join, so both sides have one row per order.
    """
    return compute_order_totals(tables).join(get_dated_orders(tables), "order_id")


def normalize_product_types(tables: Tables) -> DataFrame:
    """Return products with normalized type codes, including codes not in the reference data."""
    return tables["products"].withColumn(
        "product_type_code", normalize_code("product_type_code")
    )


def with_payments(invoices_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Add `payment_count`, `paid` and `last_paid_at` to invoices (null if no payments exist)."""
    payment_totals_df = payments_df.groupBy("invoice_number").agg(
        count("*").alias("payment_count"),
        F.sum("payment_amount").alias("paid"),
        F.max("payment_date").alias("last_paid_at"),
    )
    return invoices_df.join(payment_totals_df, "invoice_number", "left")


def with_shipping(tables: Tables) -> DataFrame:
    """Add `links`, `first_shipped_at` and `last_shipped_at` to order lines (null if unshipped)."""
    shipment_stats_df = (
        prepare_shipment_links(tables)
        .join(tables["shipments"], "shipment_id")
        .groupBy("order_item_id")
        .agg(
            F.sum("copies").alias("links"),
            F.min("shipment_date").alias("first_shipped_at"),
            F.max("shipment_date").alias("last_shipped_at"),
        )
    )
    return tables["order_items"].join(shipment_stats_df, "order_item_id", "left")
