"""Exact top-k maximum inner product search, with one KD-tree per shard.

The corpus is hash-partitioned into shards of bounded size. Each shard is split recursively at the
median of its widest dimension until the leaves are small. Every node stores the tight bounding box
of its points, which gives an upper bound on a query's score within that node. Queries are sent to
the shards in blocks and run a best-first search that stops when no node can reach their k-th best
score. Shards are searched in rounds of increasing size, and each query's current k-th best score
is its pruning threshold for the next round.

Ties are broken by the smaller id. Rows are dropped if the id is null or the vector is null or has a
null or non-finite element. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
the greatest vector. Other columns are ignored. If either input is empty, so is the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ordermart.llm.arrays import lengths_to_offsets, run_offsets
from ordermart.llm.corpus import deduplicate_by_id
from ordermart.llm.tasks import Columns, map_groups, map_partitions, store
from ordermart.llm.vectors import is_finite, to_matrix

SHARD_ROWS = 8_192
LEAF_ROWS = 256
QUERY_BLOCK_ROWS = 1_024

_WAVE_GROWTH = 8
_LONG = np.iinfo(np.int64)
_TREE_SCHEMA = "shard long, ids array<long>, leaves array<long>, points binary, low binary, high binary"


@dataclass(frozen=True)
class KDTree:
    """Node i has children 2i + 1 and 2i + 2; leaf j holds rows `leaves[j]:leaves[j+1]`."""

    ids: np.ndarray
    leaves: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each query's top k matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches its own id. If both inputs hold
    integers, scores are exact longs, clamped on overflow; otherwise they are doubles. `shard_rows`
    does not affect the result.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    corpus = _valid_vectors(corpus, dtype)
    queries = store(
        _valid_vectors(queries, dtype).withColumnRenamed("vec_id", "query_id")
    )
    n_vectors, dim = corpus.agg(
        count("*"), expr("greatest(max(size(embedding)), 1)")
    ).first()
    n_shards = 1 + n_vectors // shard_rows
    n_blocks = 1 + queries.count() // QUERY_BLOCK_ROWS

    def index_shard(shard: pa.Table) -> Columns:
        tree = build_tree(
            shard["vec_id"].to_numpy(), to_matrix(shard["embedding"], dim)
        )
        buffers = (matrix.tobytes() for matrix in (tree.points, tree.low, tree.high))
        return [
            [value]
            for value in (shard["shard"][0].as_py(), tree.ids, tree.leaves, *buffers)
        ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                _search_block(probe, k, dim) for probe in batch.to_struct_array()
            )

    shards = corpus.withColumn("shard", _hash_bucket("vec_id", n_shards))
    trees = store(map_groups(shards, "shard", index_shard, _TREE_SCHEMA))
    hit_schema = f"query_id long, vec_id long, score {dtype}"
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_hits = queries.sparkSession.createDataFrame(
        [], f"{hit_schema}, rank int"
    ).limit(0)
    n_searched = 0
    while n_searched < n_shards:
        steps = range(n_searched, min(n_shards, max(1, n_searched * _WAVE_GROWTH)))
        probes = (
            queries.join(top_hits.filter(col("rank") == k), "query_id", "left")
            .groupBy(_hash_bucket("query_id", n_blocks).alias("block"))
            .agg(
                expr(
                    "collect_list(struct(query_id, embedding, score, vec_id)) AS asked"
                )
            )
            .withColumn("step", explode(sequence(lit(steps[0]), lit(steps[-1]))))
            .selectExpr(f"(block + step) % {n_shards} AS shard", "asked")
        )
        hits = map_partitions(probes.join(trees, "shard"), search_partition, hit_schema)
        ranked = hits.unionByName(top_hits.drop("rank")).withColumn("rank", rank)
        top_hits = store(ranked.filter(col("rank") <= k))
        n_searched = steps.stop
    return top_hits.select("query_id", "rank", "vec_id", "score")


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> KDTree:
    level, low, high = [np.arange(len(ids))], [], []
    while True:
        low += [points[rows].min(axis=0) for rows in level]
        high += [points[rows].max(axis=0) for rows in level]
        if len(level[0]) <= max(leaf_rows, 2):
            break
        split_axes = np.subtract(high, low, dtype=float)[-len(level) :].argmax(axis=1)
        sorted_rows = (
            rows[np.argsort(points[rows, axis])]
            for rows, axis in zip(level, split_axes)
        )
        level = [half for rows in sorted_rows for half in np.array_split(rows, 2)]
    order = np.concatenate(level)
    leaf_offsets = lengths_to_offsets([len(rows) for rows in level])
    return KDTree(
        ids[order], leaf_offsets, points[order], np.array(low), np.array(high)
    )


def search_tree(
    tree: KDTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> int:
    """Update each query's top-k `scores` and `ids` in place and return the number of leaf visits.

    Each row of `frontier` is one query's priority queue, holding the upper bounds of pending nodes.
    """
    first_leaf, leaf_visits = len(tree.low) // 2, 0
    positive = queries.clip(min=0)
    negative = queries.clip(max=0)
    frontier = np.full((len(queries), len(tree.low)), -np.inf, queries.dtype)
    frontier[:, 0] = np.inf
    while True:
        nodes = frontier.argmax(axis=1)
        bounds = frontier.max(axis=1)
        active = np.flatnonzero((bounds >= scores[:, -1]) & (bounds > -np.inf))
        if not len(active):
            return leaf_visits
        frontier[active, nodes[active]] = -np.inf
        at_inner = active[nodes[active] < first_leaf]
        at_leaf = active[nodes[active] >= first_leaf]
        for child in (2 * nodes[at_inner] + 1, 2 * nodes[at_inner] + 2):
            axis_bounds = (
                positive[at_inner] * tree.high[child]
                + negative[at_inner] * tree.low[child]
            )
            frontier[at_inner, child] = axis_bounds.sum(axis=1)
        hits = []
        for node in np.unique(nodes[at_leaf]):
            at_node = at_leaf[nodes[at_leaf] == node]
            start, end = tree.leaves[node - first_leaf :][:2]
            products = queries[at_node] @ tree.points[start:end].T
            not_self = query_ids[at_node, None] != tree.ids[start:end]
            query, point = np.nonzero((products >= scores[at_node, -1:]) & not_self)
            hits.append(
                (at_node[query], products[query, point], tree.ids[start + point])
            )
        if hits:
            _update_top_k(scores, ids, *map(np.concatenate, zip(*hits)))
        leaf_visits += len(at_leaf)


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    hit_scores: np.ndarray,
    hit_ids: np.ndarray,
) -> None:
    affected = np.unique(query_idx)
    k = scores.shape[1]
    query_idx = np.append(query_idx, np.repeat(affected, k))
    hit_scores = np.append(hit_scores, scores[affected])
    hit_ids = np.append(hit_ids, ids[affected])
    order = np.lexsort((hit_ids, -hit_scores, query_idx))
    top_idx = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
    scores[affected], ids[affected] = hit_scores[top_idx], hit_ids[top_idx]


def _search_block(probe: pa.StructScalar, k: int, dim: int) -> Columns:
    """Return up to k vectors per query from one shard that outrank its current k-th best hit."""
    query_block = probe["asked"].values
    query_ids = query_block.field("query_id").to_numpy()
    queries = to_matrix(query_block.field("embedding"), dim)
    matrices = [
        np.frombuffer(probe[name].as_py(), queries.dtype).reshape(-1, dim)
        for name in ("points", "low", "high")
    ]
    # float64 multiplication is fastest, but is only exact for integers up to 53 bits.
    score_bound = (
        np.abs(queries, dtype=float).max()
        * np.abs(matrices[0], dtype=float).max()
        * dim
    )
    is_integral = queries.dtype.kind == "i"
    compute_dtype = (
        np.longdouble if is_integral and score_bound >= 2**53 else np.float64
    )
    arrays = (probe[name].values.to_numpy() for name in ("ids", "leaves"))
    tree = KDTree(*arrays, *(matrix.astype(compute_dtype) for matrix in matrices))

    kth_score = (
        query_block.field("score")
        .fill_null(0)
        .to_numpy()
        .astype(compute_dtype)[:, None]
    )
    kth_score[query_block.field("score").is_null().to_numpy(zero_copy_only=False)] = (
        -np.inf
    )
    kth_id = query_block.field("vec_id").fill_null(0).to_numpy()[:, None]
    scores = np.repeat(kth_score, k, axis=1)
    ids = np.repeat(kth_id, k, axis=1)
    search_tree(tree, query_ids, queries.astype(compute_dtype), scores, ids)
    is_new = (scores != kth_score) | (ids != kth_id)
    new_scores = (
        scores[is_new].clip(_LONG.min, _LONG.max) if is_integral else scores[is_new]
    )
    return (
        query_ids[np.nonzero(is_new)[0]],
        ids[is_new],
        new_scores.astype(queries.dtype),
    )


def _valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    valid = deduplicate_by_id(vectors, "vec_id", "embedding").filter(
        is_finite("embedding")
    )
    return valid.select("vec_id", col("embedding").cast(f"array<{element_type}>"))


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))
