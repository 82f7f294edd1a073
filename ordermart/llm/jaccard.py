"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

Shingle frequencies are counted over the whole corpus, identical sets are deduplicated, and the
remaining sets are indexed by token-combination prefix signatures. Candidate pairs that share a
signature and pass the length and positional filters are verified against their full sets. A large
cluster of near duplicates yields quadratically many candidates, so the sets for each signature are
first compared with a single pivot. A second pass generates only the pairs that are still in
different components, which preserves connectivity.

Text is tokenized on ASCII whitespace, only A-Z is case-folded, and shingles are compared by 64-bit
hash. A text shorter than the shingle width yields one shingle. A text that is null or has no words
matches nothing. Rows are deduplicated by id, keeping the maximum text, and rows with a null id are
excluded. Other columns are ignored, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    shiftleft,
    size,
    struct,
    when,
)

from ordermart.llm.corpus import deduplicate_by_id
from ordermart.llm.links import connected_components
from ordermart.llm.shingles import shared_shingles
from ordermart.llm.signatures import CLASS_LIMITS, SIGNATURE_SCHEMA, prefix_signatures
from ordermart.llm.tasks import map_pieces, store, text_bytes
from ordermart.operators.joins import lookup
from ordermart.operators.sizing import broadcast_if_small
from ordermart.sources.storage import release

_TOKENS_PER_PIECE = 200_000


def similar_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its cluster's minimum id).

    Two documents are connected if their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent` / 100. `class_limits` tunes the index and does not change the result.
    """
    texts = _prepare_texts(docs)
    sets = store(shared_shingles(texts, width, percent))
    duplicate_edges, index = _deduplicate_and_index(sets, percent, class_limits)

    def build_edges(pairs: DataFrame) -> DataFrame:
        return _verified(pairs, sets, percent).drop("similarity")

    initial_groups = connected_components(
        build_edges(_pairs_with_pivots(index, percent))
    )
    cross_edges = build_edges(_pairs_across_groups(index, initial_groups, percent))
    groups = connected_components(
        initial_groups.unionByName(cross_edges).unionByName(duplicate_edges)
    )
    release(duplicate_edges, index)
    doc_sizes = texts.select("doc_id").join(
        sets.select("doc_id", "size"), "doc_id", "left"
    )
    return _with_groups(doc_sizes, groups).selectExpr(
        "doc_id", "coalesce(size, 0) AS n_shingles", "group AS component_id"
    )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> DataFrame:
    """Return similar pairs as `doc_id`, a smaller `other_doc_id`, and their Jaccard `similarity`.

    Documents with identical sets are represented by the one with the minimum id. Each duplicate has
    a single row pairing it with that representative at similarity 1. All matching pairs of
    representatives are returned, so the cost is quadratic in the size of a near-duplicate cluster;
    `similar_groups` avoids that.
    """
    sets = store(shared_shingles(_prepare_texts(docs), width, percent))
    duplicate_edges, index = _deduplicate_and_index(sets, percent, class_limits)
    other_is_smaller = expr("array(other_size, other_doc_id) < array(size, doc_id)")
    pairs = _candidate_pairs(
        index, index.filter(_in_index_prefix(percent)), percent, other_is_smaller
    )
    edges = _verified(pairs, sets, percent).unionByName(
        duplicate_edges.withColumn("similarity", lit(1.0))
    )
    return edges.toDF("doc_id", "other_doc_id", "similarity")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep rows of `docs` whose id is null or the minimum in their cluster, with all columns."""
    groups = similar_groups(docs, width, percent)
    duplicates = store(groups.filter("doc_id > component_id").select("doc_id"))
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, "doc_id", "text").select("doc_id", text_bytes())


def _filter_linkable_sets(sets: DataFrame) -> DataFrame:
    return sets.filter(size("shared") > 0)


def _deduplicate_and_index(
    sets: DataFrame, percent: int, class_limits: tuple[int, ...]
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the exact-duplicate edges and the signature index of distinct sets."""
    linkable_sets = _filter_linkable_sets(sets)
    duplicate_edges = store(_link_exact_duplicates(linkable_sets))
    distinct_sets = linkable_sets.join(
        broadcast_if_small(duplicate_edges), expr("doc_id = node"), "left_anti"
    )
    signature_fn = partial(
        prefix_signatures, percent=percent, class_limits=class_limits
    )
    index = map_pieces(
        distinct_sets,
        signature_fn,
        SIGNATURE_SCHEMA,
        by="shared",
        size=_TOKENS_PER_PIECE,
    )
    return duplicate_edges, store(index)


def _link_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Link each duplicate to the minimum id with an identical set, comparing by a 128-bit hash."""
    fully_shared = sets.filter(size("shared") == col("size"))
    hashes = fully_shared.selectExpr(
        "doc_id AS node", "xxhash64(shared) AS a", "xxhash64(1, shared) AS b"
    )
    min_ids = hashes.groupBy("a", "b").agg(F.min("node").alias("lower"))
    return (
        lookup(hashes, min_ids, ["a", "b"], "inner")
        .filter("lower < node")
        .select("node", "lower")
    )


def _pairs_with_pivots(index: DataFrame, percent: int) -> DataFrame:
    """Pair the sets that share a signature with that signature's pivot.

    The pivot is the set in which the signature occurs earliest, as it is likely to be the original.
    """
    pivot_rank = shiftleft(col("size") - col("reach"), 32) + F.hash("doc_id")
    pivots = (
        index.groupBy("signature")
        .agg(
            count("*").alias("n"),
            *(min_by(c, pivot_rank).alias(c) for c in index.columns[1:]),
        )
        .filter("n > 1")
    )
    return _candidate_pairs(
        index, pivots.drop("n"), percent, expr("doc_id <> other_doc_id")
    )


def _pairs_across_groups(
    index: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """For each signature, pair sets outside its largest group with sets from any other group."""
    in_prefix = _in_index_prefix(percent)
    members = _with_groups(index, groups)
    signature_stats = members.groupBy("signature").agg(
        expr("min(group) < max(group) AS mixed"),
        F.min(when(in_prefix, col("size"))).alias("other_size"),
    )
    mixed_signatures = broadcast_if_small(
        store(signature_stats.filter("mixed").dropna())
    )
    can_match_smallest = _meets_jaccard_threshold(col("reach"), percent)
    members = store(
        lookup(
            members,
            mixed_signatures,
            "signature",
            "left_semi",
            where=can_match_smallest,
        )
    )
    largest_groups = (
        members.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(max_by("group", struct("count", "group")).alias("largest"))
    )
    non_largest = lookup(members, largest_groups, "signature", "inner").filter(
        "group <> largest"
    )
    dedup_filter = expr("group = other_largest OR group < other_group")
    pairs = _candidate_pairs(
        members, non_largest.filter(in_prefix), percent, dedup_filter
    )
    return pairs.union(
        _candidate_pairs(
            members.filter(in_prefix),
            non_largest.filter(~in_prefix),
            percent,
            dedup_filter,
        )
    )


def _in_index_prefix(percent: int) -> Column:
    """Check whether a signature can be the first one shared with a set of equal or greater size.

    Its `reach` (maximum possible overlap) must meet the threshold against a set of the same size.
    Texts that only share a template have no such signature and are never compared with each other.
    """
    return (100 + percent) * col("reach") >= 2 * percent * col("size")


def _candidate_pairs(
    index: DataFrame, other_index: DataFrame, percent: int, condition: Column
) -> DataFrame:
    """Return pairs that share a signature, satisfy `condition` and pass the positional filter."""
    other_index = other_index.toDF(
        "signature", *(f"other_{name}" for name in other_index.columns[1:])
    )
    positional_filter = _meets_jaccard_threshold(least("reach", "other_reach"), percent)
    pairs = lookup(
        index, other_index, "signature", "inner", where=condition & positional_filter
    )
    id_cols = "doc_id", "other_doc_id"
    return pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("lower")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold, with their similarity.

    Shingles that occur in a single document count only towards the set sizes.
    """
    left_sets = _filter_linkable_sets(sets).selectExpr(
        "doc_id AS node", "size", "shared"
    )
    right_sets = left_sets.toDF("lower", "other_size", "other_shared")
    joined = pairs.distinct().join(left_sets, "node").join(right_sets, "lower")
    overlap = size(array_intersect("shared", "other_shared")).cast("long")
    similarity = (overlap / (col("size") + col("other_size") - overlap)).alias(
        "similarity"
    )
    return joined.filter(_meets_jaccard_threshold(overlap, percent)).select(
        "node", "lower", similarity
    )


def _meets_jaccard_threshold(overlap: Column, percent: int) -> Column:
    return (100 + percent) * overlap >= percent * (col("size") + col("other_size"))


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(groups), expr("doc_id = node"), "left")
    return joined.select(*df.columns, coalesce("lower", "doc_id").alias("group"))
