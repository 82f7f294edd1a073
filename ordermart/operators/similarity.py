"""Fuzzy matching of strings that share a blocking key and are within edit distance 2.

Small blocks are compared pairwise. In hot blocks, only strings that share a signature become
candidate pairs. Every true match shares at least one signature:

- Short strings use their deletion neighborhood: all variants with up to two characters deleted.
  Strings that share a variant are nearly equal, so there are few false positives.
- Long strings have too many variants and are split into six segments instead. Two edits affect at
  most two segments, so the other four appear in a matching string at nearly the same offsets.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ordermart.operators.joins import lookup
from ordermart.operators.sizing import estimate_partitions

MAX_EDITS = 2
HOT_BLOCK_THRESHOLD = 64
SHORT_TEXT_LENGTH = 40

_NUM_SEGMENTS = 6


def find_similar_pairs(
    texts: DataFrame, hot_block_threshold: int = HOT_BLOCK_THRESHOLD
) -> DataFrame:
    """Return each similar pair in a block once, as `text_a`, `text_b` and `distance`.

    The input must be distinct on `block` and `text`.
    """
    block_sizes = texts.groupBy("block").count().filter("count > 1")
    with_block_size = lookup(texts, block_sizes, "block", "inner")
    repartitioned = with_block_size.repartition(
        estimate_partitions(texts), xxhash64("block", "text")
    )

    deletion_sql = f"if(length(text) <= {SHORT_TEXT_LENGTH + MAX_EDITS}, {_deletion_hashes_sql()}, array())"
    segment_sql = (
        f"if(length(text) > {SHORT_TEXT_LENGTH}, {_segment_hashes_sql()}, array())"
    )
    hashes_sql = f"if(count > {hot_block_threshold}, array_distinct({deletion_sql} || {segment_sql}), array(0L))"
    signatures = repartitioned.selectExpr(
        "block", "text", f"explode({hashes_sql}) AS hash"
    ).selectExpr("xxhash64(hash, block) AS signature", "block", "text")
    shorter, longer = (
        signatures.withColumnRenamed("text", f"text_{side}") for side in "ab"
    )

    distance_sql = f"levenshtein(text_a, text_b, {MAX_EDITS}) AS distance"
    # Force a sort-merge join: the optimizer ignores row growth from explode and might broadcast.
    return (
        shorter.join(longer.hint("merge"), ["signature", "block"])
        .filter("(length(text_a), text_a) < (length(text_b), text_b)")
        .selectExpr("block", "text_a", "text_b", distance_sql)
        .filter("distance > 0")
        .distinct()
    )


def _deletion_hashes_sql() -> str:
    """Build SQL that hashes `text` with characters i and j deleted; either may be past its end."""
    variant = (
        "left(text, i - 1) || substr(text, i + 1, j - i - 1) || substr(text, j + 1)"
    )
    variant_hashes = (
        f"transform(sequence(i + 1, length(text) + 2), j -> xxhash64({variant}))"
    )
    return f"flatten(transform(sequence(1, length(text) + 1), i -> {variant_hashes}))"


def _segment_hashes_sql() -> str:
    """Build SQL that hashes `text` with segments i and j removed.

    Segment boundaries are those of a candidate match that is `extra` characters shorter. The prefix
    before segment i is anchored at the start and the suffix after segment j at the end. The
    substring between them may be shifted by one position.
    """
    variants = product(
        combinations(range(_NUM_SEGMENTS), 2), range(MAX_EDITS + 1), (-1, 0, 1)
    )
    variant_structs = ", ".join(
        f"struct({i} AS i, {j} AS j, {extra} AS extra, {shift} AS shift)"
        for (i, j), extra, shift in variants
    )
    length = "(length(text) - way.extra)"

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * {length} div {_NUM_SEGMENTS})"

    middle_start = offset_sql("way.i + 1")
    prefix = f"left(text, {offset_sql('way.i')})"
    middle = f"substr(text, {middle_start} + way.shift + 1, {offset_sql('way.j')} - {middle_start})"
    suffix = f"right(text, {length} - {offset_sql('way.j + 1')})"
    signature = f"xxhash64({length}, way.i, way.j, {prefix}, {middle}, {suffix})"
    return f"transform(array({variant_structs}), way -> {signature})"
