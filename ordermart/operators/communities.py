"""Community detection by label propagation, grouping items that co-occur more often than chance.

No item pairs are generated. Each basket's two most frequent labels become candidates, so every
item sees the best label other than its own. An iteration is therefore linear in the number of
lines regardless of basket size, and every line votes. Votes are scored by a modularity-style gain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ordermart.operators.baskets import Baskets
from ordermart.operators.joins import lookup
from ordermart.operators.sizing import hot_key_rows
from ordermart.sources.storage import materialize, release

# Items are hashed into this many buckets. Each iteration freezes one to prevent label oscillation.
_RESTING_CLASSES = 4
# Votes are scaled to integers so that sums are order-independent and results are deterministic.
_VOTE = 1_000_000


def detect_communities(
    baskets: Baskets, steps: int = 6, resolution: float = 2.0
) -> DataFrame:
    """Assign a `label` to each co-occurring `item`. Higher resolution gives smaller communities."""
    lines = baskets.lines.filter("size > 1")
    null_model_scale = resolution * _VOTE / max(lines.count(), 1)
    items = lines.groupBy("item").agg(count("*").alias("degree"))
    labels = materialize(items.withColumn("label", col("item")))
    is_skewed = baskets.largest > hot_key_rows(lines.sparkSession)
    for step in range(steps):
        labelled_lines = lookup(lines, labels.drop("degree"), "item", "inner")
        is_frozen = (
            pmod(xxhash64("item"), lit(_RESTING_CLASSES)) == step % _RESTING_CLASSES
        )
        votes = (
            _with_candidate_labels(labelled_lines, step, is_skewed)
            .withColumn(
                "vote", expr(f"{_VOTE} * (count - int(label = nominee)) DIV (size - 1)")
            )
            .filter(~is_frozen & (col("vote") > 0))
            .groupBy("item", "nominee")
            .agg(F.sum("vote").alias("support"))
        )
        volumes = labels.groupBy("label").sum("degree").toDF("nominee", "volume")
        expected_support = (
            expr("degree * (volume - if(label = nominee, degree, 0D))")
            * null_model_scale
        )
        gain = struct(col("support") - expected_support, "nominee")
        updated_labels = (
            lookup(labels, lookup(votes, volumes, "nominee"), "item")
            .groupBy("item", "degree")
            .agg(max_by(coalesce("nominee", "label"), gain).alias("label"))
        )
        previous_labels = labels
        labels = materialize(updated_labels)
        release(previous_labels)
    return labels.drop("degree")


def _with_candidate_labels(
    labelled_lines: DataFrame, step: int, hot: bool
) -> DataFrame:
    """Return one row per line and candidate label (`nominee`), with its `count` in the basket.

    Window functions do this in one shuffle. If `hot` is set, a basket may be too large for one
    task, so the candidates are computed separately and joined back.
    """
    if hot:
        frequency_window = Window.partitionBy("basket").orderBy(
            desc("count"), xxhash64("basket", "nominee", lit(step))
        )
        candidates = (
            labelled_lines.groupBy("basket", col("label").alias("nominee"))
            .count()
            .withColumn("place", row_number().over(frequency_window))
            .filter("place <= 2")
        )
        return lookup(labelled_lines, candidates, "basket", "inner")
    sort_key = (
        f"struct(-count AS rarity, xxhash64(basket, label, {step}) AS lot, label)"
    )
    basket_window = "OVER (PARTITION BY basket)"
    return (
        labelled_lines.repartition("basket")
        .selectExpr("*", "count(*) OVER (PARTITION BY basket, label) AS count")
        .selectExpr("*", f"min({sort_key}) {basket_window} AS best")
        .selectExpr(
            "*",
            f"min(if(label = best.label, NULL, {sort_key})) {basket_window} AS runner_up",
        )
        .selectExpr(*labelled_lines.columns, "explode(array(best, runner_up)) AS named")
        .filter("named IS NOT NULL")
        .selectExpr(
            *labelled_lines.columns, "named.label AS nominee", "-named.rarity AS count"
        )
    )
