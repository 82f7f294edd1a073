"""Validate feeds and extracts against the mart's constraints and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from ordermart.model import CUSTOMERS, ORDERS, PRODUCTS, StarTable
from ordermart.operators.constraints import violated_rules
from ordermart.sources.extract import CORRUPT_RECORD_COLUMN, read_extract
from ordermart.sources.mart import Mart, Written
from ordermart.sources.tables import SourceTables


def quarantine_customer_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the customer feed and quarantine invalid rows with their rejection reasons.

    Checks the dimension's not-null, length and allowed-value constraints. Writes rows to
    `accepted/customers` or `quarantine/customers` and returns each row's validation result.
    """
    feed_df = SourceTables(spark, source)["staging_customers"]
    return quarantine_feed(Mart(spark, target), CUSTOMERS, feed_df)


def quarantine_product_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the product feed and quarantine invalid rows with their rejection reasons.

    Checks the dimension's not-null and length constraints. Writes rows to `accepted/products` or
    `quarantine/products` and returns each row's validation result.
    """
    feed_df = SourceTables(spark, source)["staging_products"]
    return quarantine_feed(Mart(spark, target), PRODUCTS, feed_df)


def import_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Import a directory of order extract files, quarantining invalid records.

    Valid records are written to the typed table `accepted/customer_orders`. Corrupt records and
    those whose `order_details` exceed the length limit go to `quarantine/customer_orders`.
    """
    extract_df = read_extract(spark, source, "customer_orders")
    length_violations = violated_rules([ORDERS.field("order_details")])
    reasons = when(isnotnull(CORRUPT_RECORD_COLUMN), "unreadable").otherwise(
        length_violations
    )
    validated_df = split_and_publish(
        Mart(spark, target),
        "customer_orders",
        extract_df,
        reasons,
        (CORRUPT_RECORD_COLUMN,),
    )
    return validated_df.drop(CORRUPT_RECORD_COLUMN, "reasons")


def quarantine_feed(mart: Mart, table: StarTable, feed_df: DataFrame) -> DataFrame:
    """Deduplicate a feed, split it by its dimension's constraints and return per-row results."""
    validated_df = split_and_publish(
        mart, table.subject, feed_df.distinct(), violated_rules(table.fields)
    )
    return validated_df.select("stage_id", *table.business_key, "accepted", "reasons")


def split_and_publish(
    mart: Mart,
    name: str,
    df: DataFrame,
    reasons: Column,
    diagnostic_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Publish rows with empty `reasons` to `accepted/<name>` and the rest to `quarantine/<name>`.

    Both are written in a single pass, so each row lands in exactly one. Only the quarantine table
    exposes `reasons` and `diagnostic_cols`. Returns all rows with `reasons` and `accepted`.
    """
    is_accepted = col("reasons") == ""
    status = when(is_accepted, "accepted").otherwise("refused")
    written = mart.write(
        f"sorted_out/{name}", df.withColumn("reasons", reasons), status
    )
    accepted = Written(df.drop(*diagnostic_cols).schema, written.only("accepted").parts)
    mart.commit(
        {f"accepted/{name}": accepted, f"quarantine/{name}": written.only("refused")}
    )
    return mart.read(written).withColumn("accepted", is_accepted)
