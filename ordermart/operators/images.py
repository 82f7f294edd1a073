"""Deduplication and selection of row images from a change data capture (CDC) feed.

A feed row has a `batch_at`, a `stage_id` that orders rows within the batch, the business key and
the attributes. Images are always selected by aggregation, so the rows of a hot key are reduced
map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lead, when

from ordermart.operators.joins import union_all

REJECTED, SUPERSEDED = "REJECTED", "SUPERSEDED"


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by `stage_id`, leaving the feed partitioned for a join on that column."""
    return feed.dropDuplicates(["stage_id"])


def latest_images_per_batch(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest feed row for each batch and non-null key."""
    value_cols = ", ".join(
        name for name in feed.columns if name not in (key, "batch_at")
    )
    latest = expr(f"max_by(struct({value_cols}), stage_id) AS last")
    images = feed.dropna(subset=key).groupBy(key, "batch_at").agg(latest)
    return images.select(key, "batch_at", "last.*")


def discarded_images(feed: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows `latest_images_per_batch` drops, with the reason in `action`."""
    max_stage_id = F.max("stage_id").alias("stage_id")
    latest_ids = (
        feed.dropna(subset=key)
        .groupBy(key, "batch_at")
        .agg(max_stage_id)
        .select("stage_id")
    )
    discarded = deduplicate_feed(feed).join(latest_ids, "stage_id", "left_anti")
    return discarded.withColumn(
        "action", when(isnull(key), REJECTED).otherwise(SUPERSEDED)
    )


def latest_image_per_key(images: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key by batch and stage id. A null batch counts as the oldest."""
    value_cols = ", ".join(name for name in images.columns if name != key)
    latest = expr(f"max_by(struct({value_cols}), struct(batch_at, stage_id)) AS latest")
    return images.dropna(subset=key).groupBy(key).agg(latest).select(key, "latest.*")


def image_periods(
    initial_snapshot: DataFrame, feed: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key's images with their `stage_id` and validity period.

    Each key has at most one period per batch.
    """
    images = union_all(
        [
            initial_snapshot.select(key, *columns),
            latest_images_per_batch(
                feed.select(key, "batch_at", "stage_id", *columns), key
            ),
        ]
    )
    valid_to = lead("batch_at").over(Window.partitionBy(key).orderBy("batch_at"))
    return images.withColumn("valid_to", valid_to).withColumnRenamed(
        "batch_at", "valid_from"
    )
