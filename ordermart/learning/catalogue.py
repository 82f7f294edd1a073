"""Predict a product's type from its name and description."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    lit,
    lower,
    max_by,
    split,
    struct,
    when,
)

from ordermart.operators.codes import decode
from ordermart.operators.joins import lookup
from ordermart.sources.tables import SourceTables

# Smoothing pseudocount added to each word's product count to downweight words seen once or twice.
DOUBT = 2
# Weight of the majority-class vote, which decides only when no word is informative.
FALLBACK_WEIGHT = 0.001


def classify_product_type(spark: SparkSession, source: str) -> DataFrame:
    """Predict a type for every product, training on the products with a valid type code.

    Each word votes for the most common type among the other products containing it, weighted by the
    cube of that type's share, so a few discriminative words outweigh many common ones. The model
    consists only of counts, so subtracting a product's own label gives an exact leave-one-out
    prediction.
    """
    tables = SourceTables(spark, source)
    # The leading space gives every product an empty token, which casts the fallback vote.
    text = lower(concat_ws(" ", lit(""), "product_name", "product_description"))
    words = decode(tables["products"], tables["ref_codes"], "product_type").select(
        "product_id",
        col("product_type_code").alias("known_type"),
        explode(array_distinct(split(text, r"[^\p{L}\p{M}\p{N}]+"))).alias("word"),
    )
    # Keep the top two types per word: with one label left out, only the second can pass the first.
    model = (
        words.dropna(subset="known_type")
        .groupBy("word", col("known_type").alias("type"))
        .count()
        .groupBy("word")
        .agg(
            expr(
                "slice(sort_array(collect_list(struct(count, type)), false), 1, 2) AS leaders"
            ),
            expr("sum(count) AS labelled"),
        )
    )

    def exclude_own_label(index: int) -> Column:
        entry = get("leaders", index)
        adjusted_count = entry["count"] - entry["type"].eqNullSafe(
            col("known_type")
        ).cast("int")
        return entry.withField("count", adjusted_count)

    top_entry = greatest(exclude_own_label(0), exclude_own_label(1))
    share = top_entry["count"] / expr(
        f"labelled - int(known_type IS NOT NULL) + {DOUBT}"
    )
    weight = when(col("word") == "", FALLBACK_WEIGHT).otherwise(1)
    # Decimal sums are independent of row order, so ties break deterministically.
    votes = F.sum((weight * F.pow(share, 3)).cast("decimal(18,15)")).alias("votes")
    return (
        lookup(words, model, "word")
        .groupBy("product_id", "known_type", top_entry["type"].alias("type"))
        .agg(votes)
        .groupBy("product_id", "known_type")
        .agg(max_by("type", struct("votes", "type")).alias("predicted_type"))
    )
