"""Cluster near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

A cosine similarity threshold on unit vectors is equivalent to a Euclidean distance threshold,
epsilon. Vectors are sorted by label and by their cell in an epsilon-wide grid over the leading
principal axes. The sorted sequence is then self-joined recursively: a pair of intervals is split
only if their label ranges overlap and their bounding boxes are within epsilon. Spark joins prune
down to blocks of bounded size, and tasks continue the recursion within each block pair. The join is
exact. Tasks emit neighbor counts and star graphs rather than every matching pair.

Vectors that are null, zero, unlabeled or contain a null or non-finite element never match, nor do
vectors of different dimensions. Rows are deduplicated by id, keeping the greatest vector, and rows
with a null id are dropped. Other columns are ignored. Empty input gives an empty result.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from ordermart.llm.arrays import to_lists
from ordermart.llm.corpus import deduplicate_by_id
from ordermart.llm.links import connected_components, local_components
from ordermart.llm.tasks import Columns, map_groups, map_partitions, map_pieces, store
from ordermart.llm.vectors import is_finite, to_matrix
from ordermart.operators.joins import lookup
from ordermart.operators.ordering import number_rows

BLOCK_ROWS = 1_024
GRID_DIMENSIONS = 16

_SPLIT_BITS = 3


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each (`vec_id`, `embedding`, `label`) row.

    Vectors with the same label are linked if their cosine similarity is at least `least_cosine`.
    `component_id` is the minimum id in the connected component. `block_rows` bounds task memory
    and does not affect the result.
    """
    deduplicated = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    valid = deduplicated.filter(
        is_finite("embedding") & exists("embedding", lambda x: x != 0)
    ).dropna()
    hashed = valid.selectExpr(
        "vec_id",
        "cast(embedding AS array<double>) AS embedding",
        "xxhash64(label, size(embedding)) AS kind",
        "xxhash64(label, embedding) AS a",
        "xxhash64(embedding, label) AS b",
    )
    points = store(
        hashed.groupBy("kind", "a", "b").agg(
            F.min("vec_id").alias("node"),
            count("*").alias("weight"),
            first("embedding").alias("embedding"),
        )
    )
    matches = store(_self_join(points, least_cosine, block_rows))
    components = connected_components(
        matches.filter("lower < node").select("node", "lower")
    )
    point_stats = (
        points.join(
            matches.groupBy("node").agg(F.sum("partners").alias("n")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "a", "b", "weight - 1 + ifnull(n, 0) AS n", "ifnull(lower, node) AS lowest"
        )
    )
    vector_stats = lookup(
        hashed.select("vec_id", "a", "b"), point_stats, ["a", "b"], "inner"
    )
    return (
        deduplicated.select("vec_id")
        .join(vector_stats, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "ifnull(n, 0) AS n_links",
            "ifnull(lowest, vec_id) AS component_id",
        )
    )


def _self_join(points: DataFrame, least_cosine: float, block_rows: int) -> DataFrame:
    """Return each matched node's neighbor count and local component id, per block pair."""
    n_points, dim = points.agg(
        count("*"), expr("ifnull(max(size(embedding)), 1)")
    ).first()
    axes = _principal_axes(points, dim)
    # Add a tolerance so that rounding errors cannot prune a matching pair.
    epsilon = math.sqrt(2 - 2 * least_cosine) + 1e-6
    blocks = store(_blocks_in_grid_order(points, axes, epsilon, block_rows))
    pairs = _candidate_block_pairs(
        blocks, -(-n_points // block_rows), axes.shape[1], epsilon
    )
    for side in ("ours", "theirs"):
        payload = struct("block", "node", "weight", "kind", "vectors").alias(
            f"{side}_rows"
        )
        pairs = pairs.join(blocks.select(col("block").alias(side), payload), side)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for pair in zip(batch["ours_rows"], batch["theirs_rows"]):
                left, right = (_Block(record, axes) for record in pair)
                yield _join_blocks(
                    left, right, least_cosine, epsilon, -(-block_rows // 8)
                )

    return map_partitions(pairs, join_partition, "node long, partners long, lower long")


def _rescale_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Scale each vector by a power of two, keeping squares in range and cosines exact."""
    matrix = to_matrix(vectors, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(points: DataFrame, dim: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as matrix columns."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.insert(
                _l2_normalize(_rescale_vectors(batch["embedding"], dim)), 0, 1, axis=1
            )
            gram += augmented.T @ augmented
        yield np.flatnonzero(gram), gram[gram != 0]

    partials = map_partitions(
        points.select("embedding"), compute_moments, "cell long, value double"
    )
    totals = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :GRID_DIMENSIONS].copy()


def _blocks_in_grid_order(
    points: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort points in grid order and return one row per block, with its points and bounding box."""

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        cells = (
            _l2_normalize(_rescale_vectors(batch["embedding"], len(axes)))
            @ axes
            // epsilon
        ).astype(np.int32)
        return *batch.columns, to_lists(
            np.arange(len(cells) + 1) * axes.shape[1], cells.ravel()
        )

    def pack_block(table: pa.Table) -> Columns:
        table = table.sort_by("place")
        vectors = _rescale_vectors(table["embedding"], len(axes))
        projected = _l2_normalize(vectors) @ axes
        arrays = [table[name].to_numpy() for name in ("node", "weight", "kind")]
        box = projected.min(axis=0), projected.max(axis=0)
        return [
            [value]
            for value in (table["block"][0].as_py(), *arrays, vectors.tobytes(), *box)
        ]

    selected = points.select("node", "weight", "kind", "embedding")
    with_cells = map_pieces(
        selected,
        assign_cells,
        f"{selected.schema.toDDL()}, cell array<int>",
        by="embedding",
    )
    ordered = number_rows(with_cells, "place", ["kind", "cell", "node"], first=0)
    schema = (
        "block long, node array<long>, weight array<long>, kind array<long>, vectors binary, "
        "low array<double>, high array<double>"
    )
    with_blocks = ordered.withColumn("block", expr(f"place DIV {block_rows}"))
    return map_groups(with_blocks, "block", pack_block, schema)


def _candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return candidate block pairs (`ours` <= `theirs`) by 8-way interval splitting and pruning."""
    gap_template = (
        "pow(greatest(a.low[{0}] - b.high[{0}], b.low[{0}] - a.high[{0}], 0), 2)"
    )
    within_epsilon = (
        " + ".join(map(gap_template.format, range(n_axes))) + f" <= {epsilon**2}D"
    )
    pairs = blocks.filter("block = 0").selectExpr("block AS ours", "block AS theirs")
    for shift in reversed(range(0, (n_blocks - 1).bit_length(), _SPLIT_BITS)):
        boxes = blocks.groupBy(shiftright("block", shift).alias("number")).agg(
            struct(
                F.min(array_min("kind")).alias("first"),
                F.max(array_max("kind")).alias("last"),
                array(*(F.min(col("low")[i]) for i in range(n_axes))).alias("low"),
                array(*(F.max(col("high")[i]) for i in range(n_axes))).alias("high"),
            ).alias("box")
        )
        for side, box_alias in (("ours", "a"), ("theirs", "b")):
            first_child = shiftleft(side, _SPLIT_BITS)
            children = explode(
                sequence(first_child, first_child + (2**_SPLIT_BITS - 1))
            )
            side_boxes = boxes.selectExpr(f"number AS {side}", f"box AS {box_alias}")
            pairs = pairs.withColumn(side, children).join(side_boxes, side)
        pairs = pairs.filter(
            f"ours <= theirs AND a.last >= b.first AND {within_epsilon}"
        ).drop("a", "b")
    return pairs


class _Block:
    def __init__(self, record: pa.StructScalar, axes: np.ndarray):
        self.number = record["block"].as_py()
        self.nodes, self.weights, self.kinds = (
            record[name].values.to_numpy() for name in ("node", "weight", "kind")
        )
        self.vectors = np.frombuffer(record["vectors"].as_py()).reshape(-1, len(axes))
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.projected = _l2_normalize(self.vectors) @ axes


def _candidate_interval_pairs(
    left: _Block, a: slice, right: _Block, b: slice, epsilon: float, leaf_rows: int
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals and yield leaf pairs, pruning those that cannot match."""
    below_diagonal = left.number == right.number and a.start >= b.stop
    if below_diagonal or left.kinds[a.stop - 1] < right.kinds[b.start]:
        return
    points_a = left.projected[a]
    points_b = right.projected[b]
    gaps = np.maximum(
        points_a.min(axis=0) - points_b.max(axis=0),
        points_b.min(axis=0) - points_a.max(axis=0),
    )
    if np.linalg.norm(gaps.clip(0)) > epsilon:
        return
    if max(len(points_a), len(points_b)) <= leaf_rows:
        yield a, b
        return
    for child_a, child_b in product(
        _split_interval(a, leaf_rows), _split_interval(b, leaf_rows)
    ):
        yield from _candidate_interval_pairs(
            left, child_a, right, child_b, epsilon, leaf_rows
        )


def _split_interval(rows: slice, leaf_rows: int) -> list[slice]:
    middle = (rows.start + rows.stop) // 2
    is_leaf = rows.stop - rows.start <= leaf_rows
    return [rows] if is_leaf else [slice(rows.start, middle), slice(middle, rows.stop)]


def _join_blocks(
    left: _Block, right: _Block, least_cosine: float, epsilon: float, leaf_rows: int
) -> Columns:
    edges = [np.zeros((0, 2), np.int64)]
    left_rows = slice(0, len(left.nodes))
    right_rows = slice(0, len(right.nodes))
    for a, b in _candidate_interval_pairs(
        left, left_rows, right, right_rows, epsilon, leaf_rows
    ):
        norm_products = np.sqrt(np.outer(left.squares[a], right.squares[b]))
        is_match = left.vectors[a] @ right.vectors[b].T / norm_products >= least_cosine
        is_match &= left.kinds[a, None] == right.kinds[b]
        edges.append(np.argwhere(is_match) + (a.start, b.start))
    left_idx, right_idx = np.concatenate(edges).T
    if left.number == right.number:
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    nodes, component_ids = local_components(
        left.nodes[left_idx], right.nodes[right_idx]
    )
    neighbor_counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        neighbor_counts,
        nodes.searchsorted(left.nodes)[left_idx],
        right.weights[right_idx],
    )
    np.add.at(
        neighbor_counts,
        nodes.searchsorted(right.nodes)[right_idx],
        left.weights[left_idx],
    )
    return nodes, neighbor_counts, component_ids
