"""Exact market basket analysis that scales to baskets of any size.

Pair generation is quadratic in basket size. Each item's few largest bulk baskets are therefore
deferred: they are excluded from pair generation and accounted for with lookups instead.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ordermart.operators.joins import lookup, union_all, with_group_aggregates
from ordermart.operators.repeats import repeat_rows
from ordermart.operators.sizing import (
    broadcast_if_small,
    has_hot_key,
    hot_key_rows,
    estimate_partitions,
)
from ordermart.session import override_settings
from ordermart.sources.storage import materialize, release

BULK_BASKET = 128
HELD_BACK_FOR_NEIGHBOURS = 8
ITERATIONS_PER_PLAN = 5
# The scores of this many items take about 8 MB.
BROADCAST_ITEMS = 250_000
# Each task holds the contributions of this many source items and as many destination items.
STRIPE_ITEMS = 1_000_000

# Maps each `item` and its outgoing contribution (`paid`) to partial `gain` and `weight` values.
_ContributionFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Baskets:
    """Materialized basket `lines`: distinct (`basket`, `item`) pairs with the basket's `size`.

    Baskets with more than `bulk` items are bulk baskets. The threshold does not affect results.
    """

    lines: DataFrame
    largest: int
    bulk: int

    @classmethod
    def of(
        cls, df: DataFrame, basket_col: str, item_col: str, bulk: int = BULK_BASKET
    ) -> "Baskets":
        """Build baskets from a DataFrame, dropping rows with a null basket or item."""
        lines = (
            df.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")
            .dropna()
            .distinct()
        )
        is_skewed = has_hot_key(df, basket_col)
        sized_lines = materialize(
            with_group_aggregates(lines, "basket", {"size": F.count("*")}, is_skewed)
        )
        return cls(sized_lines, sized_lines.agg(F.max("size")).first()[0] or 0, bulk)

    @property
    def has_bulk(self) -> bool:
        return self.largest > self.bulk

    @property
    def bulk_lines(self) -> DataFrame:
        return self.lines.filter(col("size") > self.bulk)


def frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the pairs and triples found in at least `min_support` baskets, with their `support`.

    `items` is the itemset as an array, and `item_supports` holds the support of each item.

    Each item defers at most `min_support - 1` baskets, so pair generation always finds a frequent
    pair in the smallest basket its items share. Triples are built from frequent pairs that share
    their least frequent item, which avoids a combinatorial explosion on popular items. A candidate
    triple is counted only if its third pair is also frequent.
    """

    def count_frequent(occurrences: DataFrame, *group_cols: str) -> DataFrame:
        supports = occurrences.groupBy(*group_cols).agg(F.count("*").alias("support"))
        return supports.filter(col("support") >= min_support)

    frequent_items = count_frequent(baskets.lines, "item")
    eligible_lines = lookup(baskets.lines, frequent_items, "item", "left_semi")
    if baskets.has_bulk:
        deferred = _deferred_baskets(baskets, min_support - 1)
        eligible_lines = _exclude_deferred_lines(eligible_lines, deferred)
    cooccurrences = _cooccurring_pairs(eligible_lines, eligible_lines, baskets).filter(
        "a < b"
    )
    if baskets.has_bulk:
        candidates = cooccurrences.select("a", "b").distinct()
        cooccurrences = cooccurrences.unionByName(
            _pairs_in_deferred_baskets(candidates, deferred, baskets)
        )

    pairs = count_frequent(cooccurrences, "a", "b")
    for side in "ab":
        pairs = lookup(pairs, frequent_items.toDF(side, f"of_{side}"), side, "inner")
    pairs = materialize(pairs)

    prefixes = materialize(
        cooccurrences.join(pairs, ["a", "b"]).selectExpr(
            "basket",
            "if(of_a <= of_b, a, b) AS a",
            "least(of_a, of_b) AS of_a",
            "if(of_a <= of_b, b, a) AS b",
            "greatest(of_a, of_b) AS of_b",
        )
    )
    extensions = prefixes.selectExpr("basket", "a", "b AS c", "of_b AS of_c")
    candidate_triples = prefixes.join(extensions, ["basket", "a"]).filter("b < c")
    third_pairs = broadcast_if_small(pairs.selectExpr("a AS b", "b AS c"))
    pruned_triples = lookup(candidate_triples, third_pairs, ["b", "c"], "left_semi")
    triples = count_frequent(pruned_triples, "a", "b", "c", "of_a", "of_b", "of_c")
    itemsets = [
        pairs.selectExpr("array(a, b)", "array(of_a, of_b)", "support"),
        triples.selectExpr("array(a, b, c)", "array(of_a, of_b, of_c)", "support"),
    ]
    return union_all(df.toDF("items", "item_supports", "support") for df in itemsets)


def neighbour_counts(baskets: Baskets) -> DataFrame:
    """Count the distinct co-occurring items for each `item` that has any.

    The items that a deferred basket adds beyond the larger ones before it are counted once, and
    that count is reused for all items that defer the same baskets.
    """
    lines = baskets.lines
    if not baskets.has_bulk:
        neighbours = (
            _cooccurring_pairs(lines, lines, baskets)
            .filter("a < b")
            .select("a", "b")
            .distinct()
        )
        endpoints = neighbours.selectExpr("stack(2, a, b) AS item")
        return endpoints.groupBy("item").agg(F.count("*").alias("neighbours"))

    def count_new_neighbours(candidates: DataFrame, group_col: str) -> DataFrame:
        """Count the neighbours `b` in each group that are in none of the `counted` baskets."""
        probes = candidates.selectExpr(group_col, "b", "explode(counted) AS basket")
        basket_items = baskets.bulk_lines.selectExpr("basket", "item AS b")
        already_counted = probes.join(basket_items, ["basket", "b"], "left_semi")
        new_neighbours = candidates.join(already_counted, [group_col, "b"], "left_anti")
        return new_neighbours.groupBy(group_col).agg(F.count("*").alias("neighbours"))

    deferred = _deferred_baskets(baskets, HELD_BACK_FOR_NEIGHBOURS)
    prefixes = deferred.selectExpr(
        "item",
        "explode(transform(held_back, (basket, i) -> slice(held_back, 1, i + 1))) AS step",
    )
    distinct_prefixes = prefixes.select("step").distinct()
    last_baskets = distinct_prefixes.selectExpr(
        "step",
        "element_at(step, -1) AS basket",
        "slice(step, 1, size(step) - 1) AS counted",
    )
    increments = count_new_neighbours(
        _join_basket_items(last_baskets, baskets.bulk_lines, baskets.bulk), "step"
    )

    pairs = _cooccurring_pairs(
        _exclude_deferred_lines(lines, deferred), lines, baskets
    ).filter("a <> b")
    neighbours = lookup(pairs.selectExpr("a AS item", "b").distinct(), deferred, "item")
    partial_counts = [
        lookup(prefixes, increments, "step", "inner").drop("step"),
        count_new_neighbours(
            neighbours.withColumnRenamed("held_back", "counted"), "item"
        ),
        # Subtract the item itself, which was counted as part of its deferred baskets.
        deferred.selectExpr("item", "-1L AS neighbours"),
    ]
    return (
        union_all(partial_counts)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def page_rank(baskets: Baskets, damping: float, iterations: int) -> DataFrame:
    """Compute the PageRank `score` of each `item`, weighting edges by shared basket count.

    In each iteration, an item contributes its score per unit of weight along each of its edges.
    With few items the contributions are broadcast; with many they are shuffled to cached edges.
    """
    lines = baskets.lines.filter("size > 1")
    items = lines.groupBy("item").agg(expr("sum(size - 1) AS weight"))
    item_count = max(items.count(), 1)
    score = ((1 - damping) / item_count + damping * F.sum("gain")).alias("score")

    def run_iterations(propagate: _ContributionFn, per_plan: int) -> DataFrame:
        scores = checkpoint = items.withColumn("score", lit(1 / item_count))
        for iteration in range(1, iterations + 1):
            contributions = scores.selectExpr("item", "score / weight AS paid")
            scores = (
                propagate(contributions)
                .groupBy("item")
                .agg(F.sum("weight").alias("weight"), score)
            )
            if iteration % per_plan == 0:
                scores = materialize(scores)
                release(checkpoint)
                checkpoint = scores
        return scores.select("item", "score")

    if item_count <= BROADCAST_ITEMS and baskets.largest <= hot_key_rows(
        lines.sparkSession
    ):
        return run_iterations(_contributions_by_broadcast(lines), ITERATIONS_PER_PLAN)
    with _contributions_by_grid(baskets, item_count) as propagate:
        return run_iterations(propagate, per_plan=1)


def _contributions_by_broadcast(lines: DataFrame) -> _ContributionFn:
    """Return a function that gives each item its baskets' total contributions, minus its own.

    Broadcasting the contributions lets all iterations in a plan reuse one shuffle of the lines.
    """
    lines_by_basket = lines.repartition(estimate_partitions(lines), "basket")

    def propagate(contributions: DataFrame) -> DataFrame:
        return lookup(
            lines_by_basket, broadcast(contributions), "item", "inner"
        ).selectExpr(
            "item",
            "size - 1 AS weight",
            "sum(paid) OVER (PARTITION BY basket) - paid AS gain",
        )

    return propagate


@contextmanager
def _contributions_by_grid(
    baskets: Baskets, item_count: int
) -> Iterator[_ContributionFn]:
    """Yield a function that propagates contributions over cached, 2D-partitioned edges.

    Edges are partitioned once into a grid of source stripes by destination stripes. An iteration
    replicates each contribution across its grid row and sums over each grid column, so it shuffles
    two values per item and stripe regardless of the line count. Bulk baskets produce no edges:
    each of their items receives the basket's total contribution minus its own.
    """
    spark = baskets.lines.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_stripes = math.ceil(max(math.sqrt(parallelism), item_count / STRIPE_ITEMS))
    grid_row, grid_col = (
        f"pmod(xxhash64({item_col}), {num_stripes})" for item_col in ("payer", "item")
    )

    def repartition_by_cell(df: DataFrame) -> DataFrame:
        # Use more partitions than cells so that most cells get their own task.
        return df.repartition(2 * num_stripes**2, "cell")

    regular_lines = baskets.lines.filter(col("size").between(2, baskets.bulk)).select(
        "basket", "item"
    )
    pairs = (
        regular_lines.toDF("basket", "payer")
        .join(regular_lines, "basket")
        .filter("payer <> item")
    )
    edges = repartition_by_cell(
        pairs.selectExpr(
            f"{grid_row} * {num_stripes} + {grid_col} AS cell", "payer", "item"
        )
    )

    def propagate(contributions: DataFrame) -> DataFrame:
        cells = f"explode(sequence({grid_row} * {num_stripes}, ({grid_row} + 1) * {num_stripes} - 1)) AS cell"
        replicated = repartition_by_cell(
            contributions.toDF("payer", "paid").selectExpr("*", cells)
        )
        edge_contributions = edges.join(
            replicated.hint("shuffle_hash"), ["cell", "payer"]
        )
        partials = [
            edge_contributions.selectExpr("item", "1L AS weight", "paid AS gain")
        ]
        if baskets.has_bulk:
            bulk_contributions = lookup(
                baskets.bulk_lines, contributions, "item", "inner"
            )
            is_skewed = baskets.largest > hot_key_rows(spark)
            with_totals = with_group_aggregates(
                bulk_contributions, "basket", {"pool": F.sum("paid")}, is_skewed
            )
            partials.append(
                with_totals.selectExpr(
                    "item", "size - 1 AS weight", "pool - paid AS gain"
                )
            )
        return union_all(partials)

    # Without this setting, Spark would reshuffle the edges by both join keys.
    with override_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        try:
            edges.persist().count()
            yield propagate
        finally:
            edges.unpersist()


def _deferred_baskets(baskets: Baskets, count: int) -> DataFrame:
    """Collect each item's `count` largest bulk baskets into `held_back`, largest first."""
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    return materialize(
        baskets.bulk_lines.withColumn("place", row_number().over(largest_first))
        .filter(col("place") <= count)
        .groupBy("item")
        .agg(
            expr("sort_array(collect_list(struct(place, basket))).basket AS held_back")
        )
    )


def _exclude_deferred_lines(lines: DataFrame, deferred: DataFrame) -> DataFrame:
    """Drop the lines whose basket is deferred for their item."""
    not_deferred = "held_back IS NULL OR NOT array_contains(held_back, basket)"
    return lookup(lines, deferred, "item").filter(not_deferred).drop("held_back")


def _cooccurring_pairs(
    left: DataFrame, right: DataFrame, baskets: Baskets
) -> DataFrame:
    """Return (`basket`, `a`, `b`) for every pair of lines in the same basket."""
    is_bulk = col("size") > baskets.bulk
    left_items = left.filter(~is_bulk).selectExpr("basket", "item AS a")
    regular_pairs = left_items.join(
        right.filter(~is_bulk).selectExpr("basket", "item AS b"), "basket"
    )
    if not baskets.has_bulk:
        return regular_pairs
    left_items = left.filter(is_bulk).selectExpr("basket", "item AS a")
    return regular_pairs.unionByName(
        _join_basket_items(left_items, right.filter(is_bulk), baskets.bulk)
    )


def _join_basket_items(df: DataFrame, lines: DataFrame, block_rows: int) -> DataFrame:
    """Join each row to every item `b` in its basket, salting to spread baskets across tasks."""
    salt_counts = df.groupBy("basket").agg(
        expr(f"ceil(count(*) / {block_rows}) AS blocks")
    )
    salt = pmod(xxhash64(*df.columns), "blocks") + 1
    salted = lookup(df, salt_counts, "basket", "inner").withColumn("copy_no", salt)
    basket_items = lookup(
        lines.selectExpr("basket", "item AS b"), salt_counts, "basket", "inner"
    )
    replicated = repeat_rows(basket_items, "blocks", hot=True).hint("merge")
    return salted.join(replicated, ["basket", "copy_no"]).drop("blocks", "copy_no")


def _pairs_in_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, baskets: Baskets
) -> DataFrame:
    """Find occurrences of candidate pairs in the baskets deferred for either item."""
    directed_pairs = candidates.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (item, other)"
    )
    probes = lookup(directed_pairs, deferred, "item", "inner").selectExpr(
        "a", "b", "explode(held_back) AS basket", "other AS item"
    )
    matches = probes.join(baskets.bulk_lines, ["basket", "item"], "left_semi")
    return matches.select("basket", "a", "b").distinct()
