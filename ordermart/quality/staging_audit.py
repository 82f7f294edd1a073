"""Audits of the staging join's coverage, fan-out and dropped rows.

The join produces `shipment_factor * billing_factor * method_factor` rows per order line. These
audits compute each factor from its own table and multiply them to avoid running the full join.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, to_date, when

from ordermart.functions.dates import month_start
from ordermart.functions.money import line_amount, total
from ordermart.model import CALENDAR_DAYS, CUSTOMERS, DATES, PRODUCTS
from ordermart.operators.codes import decode
from ordermart.operators.joins import (
    lookup,
    union_all,
    filter_unreferenced,
    filter_referenced,
)
from ordermart.operators.sizing import partition_sizing
from ordermart.plans.dimensions import get_matched_shipment_links, get_orders_with_lines
from ordermart.quality.profiling import CODED_TABLES
from ordermart.reports.measures import with_payments, with_shipping
from ordermart.sources.schemas import ROW_ID_COLUMNS
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables, Tables

# For each join step, the SQL expression for how many of an order line's staged rows have a match.
MATCHED_ROWS = {
    "order": "if(has_order, staged_rows, 0)",
    "product": "if(has_product, staged_rows, 0)",
    "customer": "if(has_customer, staged_rows, 0)",
    "shipment": "links * billing_factor * method_factor",
    "invoice": "shipment_factor * billing_rows * method_factor",
    "payment": "shipment_factor * payments * method_factor",
    "stored_method": "shipment_factor * billing_factor * methods",
    "product_type": "if(product_type_code IS NULL, 0, staged_rows)",
    "order_status": "if(order_status_code IS NULL, 0, staged_rows)",
    "order_item_status": "if(order_item_status_code IS NULL, 0, staged_rows)",
    "invoice_status": "shipment_factor * coded_billing_rows * method_factor",
    "payment_method": "shipment_factor * billing_factor * coded_methods",
}


def stage_join_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the staged rows and order lines matched at each step of the staging join.

    The join keeps unmatched lines, so a broken reference only shows up as a low count here.
    """
    tables = SourceTables(spark, source)
    decoded_tables = {
        name: decode(tables[name], tables["ref_codes"], code_set)
        for code_set, name in CODED_TABLES.items()
    }
    products_df = decoded_tables["products"].withColumn("has_product", lit(True))
    lines_df = _compute_fanout_factors(ChainMap(decoded_tables, tables)).join(
        products_df, "product_id", "left"
    )
    stack_args = ", ".join(
        f"'{step}', coalesce(sum({matched_sql}), 0), count_if({matched_sql} > 0)"
        for step, matched_sql in MATCHED_ROWS.items()
    )
    return lines_df.selectExpr(
        "coalesce(sum(staged_rows), 0) AS all_rows",
        f"stack({len(MATCHED_ROWS)}, {stack_args}) AS (step, matched_rows, matched_items)",
    ).selectExpr("step", "all_rows AS staged_rows", "matched_rows", "matched_items")


def audit_staging_fanout(spark: SparkSession, source: str) -> DataFrame:
    """List order lines that fan out in the staging join, with their fan-out factors.

    The factors count a line's shipment links, its order's invoices and payments, and its customer's
    stored payment methods. Lines that produce a single staged row are excluded.
    """
    fanout_df = _compute_fanout_factors(SourceTables(spark, source)).filter(
        "staged_rows > 1"
    )
    factor_cols = ("shipment_factor", "billing_factor", "method_factor")
    return fanout_df.select("order_item_id", "order_id", *factor_cols, "staged_rows")


def reconcile_staged_totals(spark: SparkSession, source: str) -> DataFrame:
    """Report how much staging fan-out overstates monthly sales and payment totals.

    Staged totals count a line or payment once per staged row; true totals count it once. Lines
    without a dated order are reported under a null month.
    """
    tables = SourceTables(spark, source)
    order_totals_df = (
        _with_shipment_factor(tables)
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.sum(line_amount()).alias("amount"),
            F.sum("shipment_factor").alias("shipped_rows"),
            F.sum(line_amount() * col("shipment_factor")).alias("shipped_amount"),
        )
    )
    monthly_totals_df = (
        _with_order_factors(order_totals_df, tables)
        .groupBy(month_start("date_order_placed").alias("order_month"))
        .agg(
            expr("sum(shipped_rows * billing_factor * method_factor) AS staged_rows"),
            F.sum("items").alias("item_count"),
            total(expr("shipped_amount * billing_factor * method_factor")).alias(
                "staged_amount"
            ),
            total("amount").alias("true_amount"),
            total(expr("paid * shipped_rows * method_factor")).alias("staged_paid"),
            total("paid").alias("true_paid"),
        )
    )
    with partition_sizing(tables["order_items"]):
        return materialize(monthly_totals_df)


def rows_missing_from_stage(spark: SparkSession, source: str) -> DataFrame:
    """List source rows that never reach staging because they do not join to any order line.

    Examples include unsold products, and orders without lines along with their invoices and
    payments. These rows explain why the mart's row counts are lower than the source's.
    """
    tables = SourceTables(spark, source)
    items_df = tables["order_items"]
    orders_df = get_orders_with_lines(tables)
    customers_df = filter_referenced(tables["customers"], orders_df, "customer_id")
    invoices_df = lookup(tables["invoices"], orders_df, "order_id", "left_semi")

    def find_unmatched_rows(
        table_name: str, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        return lookup(tables[table_name], parent_df, join_key, "left_anti")

    missing_by_table = {
        "customer_orders": filter_unreferenced(
            tables["customer_orders"], items_df, "order_id"
        ),
        "products": filter_unreferenced(tables["products"], items_df, "product_id"),
        "customers": filter_unreferenced(tables["customers"], orders_df, "customer_id"),
        "shipments": filter_unreferenced(
            tables["shipments"], get_matched_shipment_links(tables), "shipment_id"
        ),
        "invoices": find_unmatched_rows("invoices", orders_df, "order_id"),
        "payments": find_unmatched_rows("payments", invoices_df, "invoice_number"),
        "customer_payment_methods": find_unmatched_rows(
            "customer_payment_methods", customers_df, "customer_id"
        ),
    }
    missing_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{ROW_ID_COLUMNS[name]} AS row_id")
        for name, df in missing_by_table.items()
    )
    with partition_sizing(items_df):
        return materialize(missing_df)


def find_unlinked_order_lines(
    spark: SparkSession, source: str, days: tuple[str, str] = CALENDAR_DAYS
) -> DataFrame:
    """List order lines that would load without a product, customer or date key, with the reason.

    These lines are dropped by any report that joins the fact table to that dimension.
    """
    tables = SourceTables(spark, source)

    def join_with_match_flag(
        df: DataFrame, parent_df: DataFrame, entity: str
    ) -> DataFrame:
        return df.join(
            parent_df.withColumn(f"has_{entity}", lit(True)), f"{entity}_id", "left"
        )

    def missing_key_reason(entity: str) -> Column:
        null_id_reason = when(isnull(f"{entity}_id"), f"no_{entity}_id")
        return null_id_reason.when(isnull(f"has_{entity}"), f"unknown_{entity}")

    orders_df = join_with_match_flag(
        tables["customer_orders"], tables["customers"], "customer"
    )
    items_df = join_with_match_flag(
        tables["order_items"], tables["products"], "product"
    )
    order_date = to_date("date_order_placed")
    missing_date_reason = when(order_date.isNull(), "no_order_date").when(
        ~order_date.between(*days), "outside_calendar"
    )
    reasons = [
        missing_key_reason("product").alias(PRODUCTS.label),
        coalesce(missing_key_reason("order"), missing_key_reason("customer")).alias(
            CUSTOMERS.label
        ),
        coalesce(missing_key_reason("order"), missing_date_reason).alias(DATES.label),
    ]
    lines_df = join_with_match_flag(items_df, orders_df, "order")
    return lines_df.unpivot("order_item_id", reasons, "dimension", "reason").dropna(
        subset="reason"
    )


def _compute_fanout_factors(tables: Tables) -> DataFrame:
    lines_df = _with_order_factors(_with_shipment_factor(tables), tables)
    return lines_df.selectExpr(
        "*", "shipment_factor * billing_factor * method_factor AS staged_rows"
    )


def _with_shipment_factor(tables: Tables) -> DataFrame:
    return with_shipping(tables).selectExpr(
        "*", "coalesce(links, 1) AS shipment_factor"
    )


def _with_order_factors(df: DataFrame, tables: Tables) -> DataFrame:
    billing_df = (
        with_payments(tables["invoices"], tables["payments"])
        .withColumn("rows", expr("coalesce(payment_count, 1)"))
        .groupBy("order_id")
        .agg(
            expr("sum(rows) AS billing_rows"),
            expr("sum(if(invoice_status_code IS NULL, 0, rows)) AS coded_billing_rows"),
            expr("sum(payment_count) AS payments"),
            expr("sum(paid) AS paid"),
        )
    )
    method_counts_df = (
        tables["customer_payment_methods"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("methods"),
            count("payment_method_code").alias("coded_methods"),
        )
    )
    customers_df = tables["customers"].selectExpr("customer_id", "true AS has_customer")
    accounts_df = customers_df.join(method_counts_df, "customer_id", "left")
    order_billing_df = tables["customer_orders"].join(billing_df, "order_id", "left")
    orders_df = lookup(
        order_billing_df.withColumn("has_order", lit(True)), accounts_df, "customer_id"
    )
    return lookup(df, orders_df, "order_id").selectExpr(
        "*",
        "coalesce(billing_rows, 1) AS billing_factor",
        "coalesce(methods, 1) AS method_factor",
    )
