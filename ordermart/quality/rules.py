"""Pre-load data quality checks of the source against the mart's keys and constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date

from ordermart.functions.dates import date_key
from ordermart.functions.text import STORED_LENGTH_SQL
from ordermart.model import (
    ACCOUNT_FIELDS,
    CALENDAR_DAYS,
    CUSTOMERS,
    INVOICE_PAYMENTS,
    ORDERS,
    PRODUCT_FIELDS,
    PRODUCTS,
    SHIPMENTS,
)
from ordermart.operators.joins import union_all
from ordermart.operators.sizing import partition_sizing
from ordermart.sources.schemas import ROW_ID_COLUMNS
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables

# The mart fields populated by each extract and feed.
EXTRACT_FIELDS = {
    "customers": ACCOUNT_FIELDS,
    "customer_payment_methods": (
        CUSTOMERS.field("payment_method_code"),
        CUSTOMERS.field("credit_card_number"),
    ),
    "products": PRODUCT_FIELDS,
    "customer_orders": (ORDERS.field("order_details"),),
    "shipments": (SHIPMENTS.field("shipment_tracking_number"),),
    "invoices": (INVOICE_PAYMENTS.field("invoice_status_code"),),
}
FEEDS = {"staging_customers": CUSTOMERS, "staging_products": PRODUCTS}

# Maps each parent table to the tables with a foreign key to its ID column.
CHILD_TABLES = {
    "customer_orders": ("order_items", "invoices", "shipments", "shipment_items"),
    "customers": ("customer_orders", "customer_payment_methods"),
    "invoices": ("payments", "shipments"),
    "products": ("order_items",),
    "shipments": ("shipment_items",),
    "order_items": ("shipment_items",),
}


def check_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate business keys within each batch of a feed.

    `row_count > stage_ids` indicates redelivered rows, which are harmless. `variants > 1`
    indicates conflicting records that the merge has to resolve.
    """
    tables = SourceTables(spark, source)

    def count_by_key(table_name: str, key: str) -> DataFrame:
        content_cols = [
            c for c in tables[table_name].columns if c not in ("stage_id", "changed_at")
        ]
        variants_df = (
            tables[table_name]
            .dropna(subset=key)
            .groupBy(*content_cols)
            .agg(
                count("*").alias("row_count"),
                count_distinct("stage_id").alias("stage_ids"),
                F.max("stage_id").alias("last_stage_id"),
            )
        )
        return variants_df.groupBy(
            lit(table_name).alias("table_name"),
            "batch_at",
            col(key).alias("business_id"),
        ).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("stage_ids").alias("stage_ids"),
            count("*").alias("variants"),
            F.max("last_stage_id").alias("last_stage_id"),
        )

    key_counts_df = union_all(
        count_by_key(name, *table.business_key) for name, table in FEEDS.items()
    )
    return key_counts_df.filter("row_count > 1")


def check_foreign_keys(
    spark: SparkSession, source: str, days: tuple[str, str] = CALENDAR_DAYS
) -> DataFrame:
    """List orphaned foreign keys and order dates outside the calendar range.

    Each missing value is listed once per referencing column, with its row count.
    Dates are reported as yyyymmdd. Null foreign keys are ignored.
    """
    tables = SourceTables(spark, source)

    def count_references(child: str, column: str, df: DataFrame) -> DataFrame:
        counts_df = df.dropna(subset=column).groupBy(column).count()
        return counts_df.selectExpr(
            f"'{child}.{column}' AS reference",
            f"bigint({column}) AS missing_value",
            "count AS row_count",
        )

    def find_orphaned_keys(child: str, parent: str) -> DataFrame:
        parent_keys_df = tables[parent].selectExpr(
            f"{ROW_ID_COLUMNS[parent]} AS missing_value"
        )
        references_df = count_references(child, ROW_ID_COLUMNS[parent], tables[child])
        return references_df.join(parent_keys_df, "missing_value", "left_anti").select(
            *references_df.columns
        )

    date_col = "date_order_placed"
    out_of_range_df = tables["customer_orders"].filter(
        ~to_date(date_col).between(*days)
    )
    violation_dfs = [
        *(
            find_orphaned_keys(child, parent)
            for parent in CHILD_TABLES
            for child in CHILD_TABLES[parent]
        ),
        count_references(
            "customer_orders",
            date_col,
            out_of_range_df.withColumn(date_col, date_key(date_col)),
        ),
    ]
    with partition_sizing(tables["order_items"]):
        return materialize(union_all(violation_dfs))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in every source column that maps to a not-null mart column.

    Passing columns are reported too, so a clean run can be distinguished from a missing one.
    """
    tables = SourceTables(spark, source)
    fields_by_table = {
        **EXTRACT_FIELDS,
        **{name: table.fields for name, table in FEEDS.items()},
    }

    def count_nulls(table_name: str, columns: list[str]) -> DataFrame:
        counts_df = tables[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            *(f"count_if({column} IS NULL) AS {column}" for column in columns),
        )
        return counts_df.unpivot(
            ["table_name", "row_count"], columns, "column_name", "null_rows"
        )

    required_cols = {
        name: [f.name for f in fields if f.required]
        for name, fields in fields_by_table.items()
    }
    null_counts_df = union_all(
        count_nulls(name, columns) for name, columns in required_cols.items() if columns
    )
    return null_counts_df.selectExpr(
        "table_name", "column_name", "row_count", "null_rows", "null_rows = 0 AS passed"
    )


def check_lengths(spark: SparkSession, source: str) -> DataFrame:
    """List source values that exceed the maximum length of their target mart column.

    A database with these column sizes would reject or truncate them. Trailing spaces are ignored.
    """
    tables = SourceTables(spark, source)

    def measure_lengths(table_name: str) -> DataFrame:
        bounded_fields = [field for field in EXTRACT_FIELDS[table_name] if field.length]
        stack_args = ", ".join(
            f"'{field.name}', {field.length}, {STORED_LENGTH_SQL.format(field.name)}"
            for field in bounded_fields
        )
        return tables[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            f"{ROW_ID_COLUMNS[table_name]} AS row_id",
            f"stack({len(bounded_fields)}, {stack_args}) AS (column_name, max_length, actual_length)",
        )

    return union_all(map(measure_lengths, EXTRACT_FIELDS)).filter(
        "actual_length > max_length"
    )


def check_customer_kind(spark: SparkSession, source: str) -> DataFrame:
    """List customer rows with an invalid `organisation_or_person` value.

    Checks both the customers table and the feed. Nulls, lowercase and padded values are allowed.
    """
    tables = SourceTables(spark, source)
    kind_field = CUSTOMERS.field("organisation_or_person")

    def find_violations(table_name: str) -> DataFrame:
        invalid_df = tables[table_name].filter(kind_field.breaches["check"])
        return invalid_df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{ROW_ID_COLUMNS[table_name]} AS row_id",
            "customer_id",
            kind_field.name,
        )

    return find_violations("customers").unionByName(
        find_violations("staging_customers").distinct()
    )
