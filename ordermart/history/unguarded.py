"""SCD2 merges that also match closed versions, for reconciling with a mart loaded that way.

Without a current-row guard, current rows multiply with every batch. These jobs reproduce that
result in separate tables and should not be used to maintain history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordermart.functions.dates import timestamp_literal
from ordermart.history.batches import BATCHES_PER_PASS, pending_passes
from ordermart.history.feeds import CUSTOMER_FEED, PRODUCT_FEED, Feed
from ordermart.history.intake import take_in
from ordermart.history.merging import merge_feed
from ordermart.operators import scd2
from ordermart.operators.images import latest_images_per_batch
from ordermart.operators.joins import lookup
from ordermart.operators.repeats import count_copies, repeat_rows
from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables, Tables

# Per feed, the one attribute that the unguarded merge compares against current versions only.
CURRENT_ONLY = {
    CUSTOMER_FEED.source: "payment_method_description",
    PRODUCT_FEED.source: "product_type_code",
}


def merge_dim_customers_as_written(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reproduce a customer merge that also matches closed versions and creates duplicate rows.

    Every stored version that differs from a staged row, including closed versions, inserts a
    current copy of that staged row.
    """
    return merge_feed_unguarded(
        Mart(spark, target), SourceTables(spark, source), CUSTOMER_FEED
    )


def merge_dim_products_as_written(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reproduce a product merge that also matches closed versions and creates duplicate rows.

    Every stored version that differs from a staged row, including closed versions, inserts a
    current copy of that staged row.
    """
    return merge_feed_unguarded(
        Mart(spark, target), SourceTables(spark, source), PRODUCT_FEED
    )


def reconcile_product_merges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the products whose rows differ between the unguarded and guarded merges.

    `versions` and `current_price` come from the correct, guarded merge. Joining to the unguarded
    dimension's current rows fans out a product's sales by `unguarded_current_rows`, of which
    `unguarded_other_prices` differ from the current price. Duplicate rows are counted rather than
    expanded, since their number can double with each batch.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    guarded, unguarded = run_concurrently(
        spark,
        partial(merge_feed, mart, tables, PRODUCT_FEED.variant("guarded")),
        partial(_merge_with_copy_counts, tables, PRODUCT_FEED),
    )
    current = guarded.filter("is_current").selectExpr(
        "product_id", "version_no AS versions", "product_price AS current_price"
    )
    price_mismatch = "is_current AND product_price IS DISTINCT FROM current_price"
    return (
        lookup(unguarded, current, "product_id", "inner")
        .groupBy(*current.columns)
        .agg(
            expr("sum(copies) AS unguarded_rows"),
            expr("sum(if(is_current, copies, 0)) AS unguarded_current_rows"),
            expr(f"sum(if({price_mismatch}, copies, 0)) AS unguarded_other_prices"),
        )
        .filter(
            "unguarded_rows <> versions OR unguarded_current_rows + unguarded_other_prices > 1"
        )
    )


def merge_feed_unguarded(
    mart: Mart, tables: Tables, feed: Feed, batches_per_pass: int = BATCHES_PER_PASS
) -> DataFrame:
    """Merge the feed's new batches into `dim/<dimension>_unguarded` and return that table."""
    variant = feed.variant("unguarded")
    policy = feed.policy
    name = variant.dimension.name
    staging_name = variant.dimension.companion("staging")
    if name not in mart:
        mart.publish(name, _initial_rows(tables, feed))

    for ingested in take_in(mart, variant, tables[feed.source], name, batches_per_pass):
        mart.commit({staging_name: ingested.images})
        images = mart.read(staging_name)
        row_counts = count_copies(mart.read(name))
        merged = scd2.merge_unguarded(
            row_counts, images, policy, CURRENT_ONLY[feed.source]
        )
        written = mart.write(
            name, repeat_rows(merged, "copies", hot=True).drop("copy_no")
        )
        mart.commit(
            {name: written, staging_name: mart[staging_name].emptied()},
            add=ingested.records(*ingested.labels),
            marks={name: [*mart.mark(name, []), *ingested.labels]},
        )
    return mart.read(name)


def _initial_rows(tables: Tables, feed: Feed) -> DataFrame:
    validity = {
        "is_current": lit(True),
        "opened_at": lit(None).cast("timestamp_ntz"),
        "end_date": timestamp_literal(feed.policy.open_end),
    }
    return feed.initial_members(tables).withColumns(validity)


def _merge_with_copy_counts(tables: Tables, feed: Feed) -> DataFrame:
    """Run the unguarded merge on the whole feed and return distinct rows with a `copies` count."""
    row_counts = count_copies(_initial_rows(tables, feed))
    policy = feed.policy
    for _, staged in pending_passes(tables[feed.source], [], BATCHES_PER_PASS):
        images = latest_images_per_batch(staged, policy.key)
        merged = scd2.merge_unguarded(
            row_counts, images, policy, CURRENT_ONLY[feed.source]
        )
        row_counts = materialize(merged)
    return row_counts
