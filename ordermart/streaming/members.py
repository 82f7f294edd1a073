"""Streaming jobs that update customers and products from their change feeds.

Rows may be late, out of order or duplicated. They are sequenced by batch timestamp and stage ID,
so the result is independent of arrival order. No watermark is needed and no late data is dropped.
Each micro-batch appends rows only for the keys it changes, so read these tables through their
`read` methods.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lit, row_number, struct

from ordermart.history.feeds import PRODUCT_FEED
from ordermart.history.timeline import CUSTOMER_IMAGE_COLUMNS
from ordermart.model import OPEN_END, PRODUCT_COLUMNS
from ordermart.operators.images import latest_images_per_batch, latest_image_per_key
from ordermart.operators.joins import union_all
from ordermart.operators.scd2 import close_versions
from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart
from ordermart.sources.storage import materialize, release
from ordermart.sources.tables import SourceTables
from ordermart.streaming.runs import SortedRuns
from ordermart.streaming.sink import BatchChanges, run_available_now


def _filter_effective_images(images: DataFrame) -> DataFrame:
    staged_images = latest_images_per_batch(
        images.dropna(subset="batch_at"), "product_id"
    )
    return union_all([images.filter(isnull("batch_at")), staged_images])


def _get_latest_histories(versions: DataFrame) -> DataFrame:
    is_latest = col("revision") == F.max("revision").over(
        Window.partitionBy("product_id")
    )
    return (
        versions.withColumn("is_newest", is_latest)
        .filter("is_newest")
        .drop("is_newest")
    )


LATEST_CUSTOMERS = SortedRuns(
    "live/customers", "customer_id", partial(latest_image_per_key, key="customer_id")
)
CUSTOMERS_WITHOUT_ID = "live/customers_without_id"
PRODUCT_IMAGES = SortedRuns(
    "live/product_images", "product_id", _filter_effective_images
)
PRODUCT_HISTORY = SortedRuns(
    "live/product_history", "product_id", _get_latest_histories
)


def stream_upsert_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's latest attributes from the customer change feed.

    `live/customers` is initialized from the customers table. Feed rows with a null customer ID are
    written to `live/customers_without_id`.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    initial_customers = _with_null_staging_columns(tables["customers"]).select(
        *CUSTOMER_IMAGE_COLUMNS
    )
    if LATEST_CUSTOMERS.name not in mart:
        mart.commit(
            {LATEST_CUSTOMERS.name: LATEST_CUSTOMERS.extended(mart, initial_customers)}
        )

    def upsert_batch(batch_df: DataFrame) -> BatchChanges:
        new_images = latest_image_per_key(
            batch_df.select(*CUSTOMER_IMAGE_COLUMNS), "customer_id"
        )
        written_customers, written_without_id = run_concurrently(
            spark,
            partial(LATEST_CUSTOMERS.extended, mart, new_images),
            partial(
                mart.write, CUSTOMERS_WITHOUT_ID, batch_df.filter(isnull("customer_id"))
            ),
        )
        return BatchChanges(
            {LATEST_CUSTOMERS.name: written_customers},
            {CUSTOMERS_WITHOUT_ID: written_without_id},
        )

    run_available_now(
        mart,
        "customers",
        tables.stream("staging_customers", files_per_batch),
        upsert_batch,
    )
    return LATEST_CUSTOMERS.read(mart)


def stream_merge_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the product change feed into a strict SCD Type 2 history.

    Unchanged row images are retained, because a late-arriving earlier row can make them changes.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    initial_products = _with_null_staging_columns(tables["products"])

    def write_product_changes(
        images: DataFrame, new_images: DataFrame, revision: int
    ) -> BatchChanges:
        versions = _build_product_versions(images).withColumn("revision", lit(revision))
        written_images, written_history = run_concurrently(
            spark,
            partial(PRODUCT_IMAGES.extended, mart, new_images),
            partial(PRODUCT_HISTORY.extended, mart, versions),
        )
        return BatchChanges(
            {PRODUCT_IMAGES.name: written_images, PRODUCT_HISTORY.name: written_history}
        )

    def merge_batch(batch_df: DataFrame) -> BatchChanges:
        new_images = materialize(
            latest_images_per_batch(batch_df, "product_id").select(
                *initial_products.columns
            )
        )
        combined_images = PRODUCT_IMAGES.matching(mart, new_images).unionByName(
            new_images
        )
        changes = write_product_changes(
            _filter_effective_images(combined_images), new_images, mart.commits
        )
        release(new_images)
        return changes

    if PRODUCT_IMAGES.name not in mart:
        mart.commit(
            write_product_changes(
                initial_products, initial_products, revision=0
            ).replace
        )
    run_available_now(
        mart,
        "products",
        tables.stream("staging_products", files_per_batch),
        merge_batch,
    )
    return PRODUCT_HISTORY.read(mart).drop("revision")


def _with_null_staging_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "CAST(NULL AS bigint) AS stage_id",
        "CAST(NULL AS timestamp_ntz) AS batch_at",
    )


def _build_product_versions(images: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version for each row image that differs from the previous one.

    Expects at most one image per product and batch.
    """
    product_window = Window.partitionBy("product_id").orderBy("batch_at")
    attributes = struct(*PRODUCT_COLUMNS)
    versions = (
        images.withColumn(
            "is_repeat", attributes.eqNullSafe(lag(attributes).over(product_window))
        )
        .filter("NOT is_repeat")
        .select(
            "product_id",
            row_number().over(product_window).alias("version_no"),
            *PRODUCT_COLUMNS,
            col("batch_at").alias("start_date"),
        )
    )
    return close_versions(
        versions, PRODUCT_FEED.variant("live", revised_open_end=OPEN_END).policy
    )
