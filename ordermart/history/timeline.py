"""Point-in-time queries and change history for dimension members."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from ordermart.functions.dates import timestamp_literal
from ordermart.functions.text import normalize_text
from ordermart.history.batches import count_batches
from ordermart.history.feeds import UNTRACKED_CUSTOMER_COLUMNS
from ordermart.model import ACCOUNT_COLUMNS
from ordermart.operators.images import image_periods, latest_image_per_key
from ordermart.operators.joins import as_of_join, union_all
from ordermart.operators.ordering import label_runs
from ordermart.operators.sizing import has_hot_key
from ordermart.sources.tables import SourceTables, Tables

CUSTOMER_IMAGE_COLUMNS = ("customer_id", "stage_id", "batch_at", *ACCOUNT_COLUMNS)


def customers_as_of(
    spark: SparkSession, source: str, at: str = "2016-07-01 02:00"
) -> DataFrame:
    """Rebuild a snapshot of the mart's customers as of a timestamp.

    Returns each customer's latest row image delivered at or before `at`. Customers with no feed row
    by then come from the customers table and have a null stage id.
    """
    tables = SourceTables(spark, source)
    delivered = tables["staging_customers"].filter(
        col("batch_at") <= timestamp_literal(at)
    )
    images = union_all([delivered, tables["customers"]]).select(*CUSTOMER_IMAGE_COLUMNS)
    return latest_image_per_key(images, "customer_id")


def customer_attribute_changes(spark: SparkSession, source: str) -> DataFrame:
    """Build a log of customer attribute changes per batch, with passwords redacted.

    Each row image is compared with the previous one. Changes are classified as 'filled', 'cleared',
    'changed' or 'cosmetic'; `tracked` indicates whether the merge tracks changes to the column.
    """
    images = customer_periods(SourceTables(spark, source), *ACCOUNT_COLUMNS)
    values = array(*ACCOUNT_COLUMNS)
    previous_values = lag(values).over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    changed_images = images.select(
        "customer_id",
        col("valid_from").alias("batch_at"),
        lit(list(ACCOUNT_COLUMNS)).alias("column_name"),
        previous_values.alias("old"),
        values.alias("new"),
    ).filter("old <> new")
    changes = changed_images.select(
        "customer_id", "batch_at", inline(arrays_zip("column_name", "old", "new"))
    ).filter("old IS DISTINCT FROM new")

    change_type = (
        when(isnull("old"), "filled")
        .when(isnull("new"), "cleared")
        .when(normalize_text("old") == normalize_text("new"), "cosmetic")
        .otherwise("changed")
    )
    is_not_password = col("column_name") != "login_password"
    return changes.select(
        "customer_id",
        "batch_at",
        "column_name",
        change_type.alias("kind"),
        (~col("column_name").isin(*sorted(UNTRACKED_CUSTOMER_COLUMNS))).alias(
            "tracked"
        ),
        when(is_not_password, col("old")).alias("old_value"),
        when(is_not_password, col("new")).alias("new_value"),
    )


def product_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Build list-price validity periods by event time, including late-arriving changes.

    The catalogue price is the initial price. Feed rows without a change time fall back to their
    batch time, and ties go to the row delivered last. Periods are contiguous, and a null bound
    means the period is open-ended.
    """
    tables = SourceTables(spark, source)
    feed = tables["staging_products"]
    price_updates = (
        feed.dropna(subset=["product_id", "product_price"])
        .groupBy("product_id", coalesce("changed_at", "batch_at").alias("valid_from"))
        .agg(
            max_by("product_price", struct("batch_at", "stage_id")).alias(
                "product_price"
            )
        )
    )
    initial_prices = tables["products"].select("product_id", "product_price").dropna()
    runs = label_runs(
        union_all([price_updates, initial_prices]),
        key=["product_id"],
        order=["valid_from"],
        value=col("product_price"),
        hot=has_hot_key(feed, "product_id"),
    )
    return runs.filter("valid_from <=> run_start.valid_from").selectExpr(
        "product_id",
        "int(run_no) AS period_no",
        "product_price",
        "valid_from",
        "next_run_start.valid_from AS valid_to",
    )


def attributes_at_order_time(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each order line with the customer and product attributes as of its order time.

    Uses the latest feed row delivered by then, falling back to the source tables if there is none
    or the order is undated. The stage ids identify the feed rows used.
    """
    tables = SourceTables(spark, source)
    customers = customer_periods(tables, "town_city", "country")
    products = product_periods(tables, "product_type_code", "product_price")
    orders = join_at_order_time(
        tables, tables["customer_orders"], customers, "customer"
    )
    lines = tables["order_items"].join(
        orders.withColumnRenamed("stage_id", "customer_stage_id"), "order_id", "left"
    )
    return join_at_order_time(tables, lines, products, "product").selectExpr(
        "order_item_id",
        "customer_id",
        "product_id",
        "customer_stage_id",
        "stage_id AS product_stage_id",
        "town_city",
        "country",
        "product_type_code",
        "product_price",
    )


def join_at_order_time(
    tables: Tables, df: DataFrame, periods: DataFrame, entity: str
) -> DataFrame:
    """As-of join each row to the 'customer' or 'product' period valid when the order was placed."""
    num_batches = count_batches(tables[f"staging_{entity}s"])
    return as_of_join(
        df, periods, f"{entity}_id", "date_order_placed", most_periods=num_batches + 1
    )


def customer_periods(tables: Tables, *columns: str) -> DataFrame:
    """Return the given attributes of each customer per validity period between its batches."""
    return image_periods(
        tables["customers"], tables["staging_customers"], "customer_id", columns
    )


def product_periods(tables: Tables, *columns: str) -> DataFrame:
    """Return the given attributes of each product per validity period between its batches."""
    return image_periods(
        tables["products"], tables["staging_products"], "product_id", columns
    )
