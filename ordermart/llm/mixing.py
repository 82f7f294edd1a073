"""Resample corpus sources to target mixture weights using capped water-filling.

Each source is allocated a share of the word budget in proportion to its weight, capped at
`max_epochs` repetitions; any excess is redistributed to the other sources. Each full epoch includes
all of a source's documents. For the fractional epoch, documents are ordered by a seeded hash and
sampled up to the threshold where the cumulative word count is closest to the target. A source
therefore misses its target by at most half a document.

A null source is treated as a regular source, and null text has zero words. Sources with no words or
no positive weight are not sampled. Rows are not deduplicated; rows with the same id, including
null, have the same hash and so are sampled equally often. Empty input gives an empty plan.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermart.llm.tasks import Columns, map_pieces, store, text_bytes
from ordermart.llm.words import Words
from ordermart.operators.ordering import number_rows
from ordermart.operators.sizing import broadcast_if_small

# Bits of the 63-bit sampling hash still unresolved at each step of the threshold search.
_OPEN_BITS = (63, 53, 43, 0)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count), materialized for reuse in later passes."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], batch["source"], Words(batch["text"]).counts

    texts = docs.select("doc_id", "source", text_bytes())
    return store(
        map_pieces(texts, count_words, "doc_id long, source string, size long")
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, "place", [asc_nulls_last("source")], first=0)
    weight = lit([float(weight) for weight in cycle])[col("place") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan targeting `budget` times the total word count in `sizes`.

    The plan has one row per source, with `source_size`, `target`, the number of full `epochs`, and
    the `seed` and hash threshold `last_lot` that select documents for the fractional epoch. If the
    budget exceeds total capacity, every source stops at its cap. If a source has multiple weights,
    the maximum is used.
    """
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(
        _join_on_source(totals, max_weights.filter("weight > 0"), "left").fillna(
            {"weight": 0}
        )
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _allocate_budget(sources, budget, max_epochs).withColumn("epochs", epochs)
    thresholds = _sampling_thresholds(
        sizes.select("source", "size", _sampling_hash(lit(seed)).alias("lot")), targets
    )
    return store(
        _join_on_source(targets, thresholds, "left").withColumn("seed", lit(seed))
    )


def with_sampled_word_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target`, `copies` and `taken` (sampled word count) to `sizes`."""
    joined = _join_on_source(sizes.select("doc_id", "source", "size"), plan)
    sampled_words = (_copy_count() * col("size")).alias("taken")
    copies = _copy_count().alias("copies")
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, copies, "source"
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as the plan specifies, preserving all columns."""
    joined = _join_on_source(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    repeated = joined.select(
        "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
    )
    return repeated.select("row.*")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target` by iteratively capping sources at capacity and redistributing the excess."""
    capacity = col("source_size") * float(max_epochs)
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= capacity
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, capacity))
        allocation = col("weight") * remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _sampling_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the inclusive sampling hash threshold for each source with a fractional epoch.

    Each step sums word counts over 1,024 hash ranges (individual hashes in the last step) and
    narrows to the range containing the threshold, so no task sorts all of a source's documents.
    """
    thresholds = targets.selectExpr(
        "source", "0L AS range", "target - epochs * source_size AS wanted"
    )
    window = Window.partitionBy("source").orderBy("range")
    for shift, next_shift in zip(_OPEN_BITS, _OPEN_BITS[1:]):
        thresholds = store(
            _join_on_source(hashed_docs, thresholds)
            .filter(shiftright("lot", shift) == col("range"))
            .groupBy("source", "wanted", shiftright("lot", next_shift).alias("range"))
            .agg(F.sum("size").alias("words"))
            .withColumn(
                "wanted", col("wanted") - (F.sum("words").over(window) - col("words"))
            )
            .filter("wanted > 0 AND wanted <= words")
        )
    return thresholds.selectExpr(
        "source", "if(2 * wanted >= words, range, range - 1) AS last_lot"
    )


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, col("doc_id").cast("long")), 1)


def _copy_count() -> Column:
    return col("epochs") + when(
        _sampling_hash(col("seed")) <= col("last_lot"), 1
    ).otherwise(0)


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    right = broadcast_if_small(per_source.withColumnRenamed("source", "their_source"))
    return df.join(right, expr("source <=> their_source"), how).drop("their_source")
