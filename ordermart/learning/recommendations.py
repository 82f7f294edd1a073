"""Recommend products from the product groups that a customer already buys from.

Groups are communities of co-purchased products. A candidate's score is the customer's affinity for
its group times its popularity within that group. All purchases are used, and the result is the
exact top N by score. Cost is linear rather than quadratic in the number of purchases, however much
one customer buys.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, sqrt

from ordermart.functions.dates import timestamp_literal
from ordermart.operators.baskets import Baskets
from ordermart.operators.communities import detect_communities
from ordermart.operators.joins import lookup, union_all
from ordermart.operators.ordering import number_rows
from ordermart.operators.repeats import repeat_rows
from ordermart.operators.sizing import has_hot_key, partition_sizing
from ordermart.reports.measures import get_line_sales
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables, Tables


def recommend_products(
    spark: SparkSession, source: str, before: str = "2016-10-01", places: int = 10
) -> DataFrame:
    """Recommend a ranked list of products that each customer had not bought before a cutoff date.

    Products from groups the customer has bought from rank first. Short lists are padded with
    best-sellers.
    """
    tables = SourceTables(spark, source)
    with partition_sizing(tables["order_items"]):
        return materialize(_build_recommendations(tables, before, places))


def _build_recommendations(tables: Tables, before: str, places: int) -> DataFrame:
    lines = materialize(
        get_line_sales(tables)
        .filter(col("date_order_placed") < timestamp_literal(before))
        .select("order_id", "customer_id", "product_id")
        .dropna()
    )
    purchases = materialize(lines.groupBy("customer_id", "product_id").count())
    hot = has_hot_key(purchases, "customer_id")
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    groups = detect_communities(Baskets.of(lines, "order_id", "product_id"))
    product_groups = buyer_counts.join(
        groups.withColumnRenamed("item", "product_id"), "product_id"
    )

    best_sellers = _top_products_per_group(
        purchases, buyer_counts.withColumn("label", lit(0)), places, hot
    )
    inputs = [
        _top_products_per_group(purchases, product_groups, places, hot),
        best_sellers.drop("score"),
        purchases.selectExpr("customer_id", "product_id", "true AS is_bought"),
    ]
    # Unless a customer is a hot key, repartition so aggregation and ranking share one shuffle.
    combined = (
        union_all(inputs) if hot else union_all(inputs).repartition("customer_id")
    )
    candidates = (
        combined.groupBy("customer_id", "product_id")
        .agg(*(F.max(name).alias(name) for name in ("score", "buyers", "is_bought")))
        .filter("is_bought IS NULL")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), desc("buyers"), "product_id"
    )
    return candidates.select(
        "customer_id", row_number().over(rank_window).alias("list_rank"), "product_id"
    ).filter(col("list_rank") <= places)


def _top_products_per_group(
    purchases: DataFrame, products: DataFrame, places: int, hot: bool
) -> DataFrame:
    """Score enough top products in each of a customer's groups to leave `places` unpurchased."""
    ranked = number_rows(products, "place", ["label", desc("buyers"), "product_id"])
    group_stats = ranked.groupBy("label").agg(
        F.min("place").alias("top"), F.sum("buyers").alias("group_buyers")
    )
    # Decimal sums are independent of row order, so the rankings are deterministic.
    affinity = F.sum(sqrt("count").cast("decimal(18,6)")).alias("interest")
    affinities = (
        lookup(purchases, ranked, "product_id", "inner")
        .groupBy("customer_id", "label")
        .agg((count("*") + places).alias("needed"), affinity)
    )
    expanded = repeat_rows(
        lookup(affinities, group_stats, "label", "inner"), "needed", hot
    )
    candidate_ranks = expanded.withColumn("place", expr("top + copy_no - 1"))
    return lookup(candidate_ranks, ranked, ["place", "label"], "inner").selectExpr(
        "customer_id",
        "product_id",
        "buyers",
        "interest * sqrt(buyers / group_buyers) AS score",
    )
