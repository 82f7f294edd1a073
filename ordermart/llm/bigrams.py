"""Unigram and bigram counts for a corpus.

Tokens are ASCII-lowercased words plus one end-of-text marker per text, which also serves as the
context of the first word. Each word is identified by a negative 63-bit hash. To reduce shuffle
size, the most frequent words are encoded by rank instead; a word's `code` is its rank or its hash.
Words are partitioned into shards and bigrams into buckets. Both pack many entries into each row,
and the number of shards and buckets scales with the corpus size.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    from_blob,
    from_blobs,
    compress_ints,
    run_offsets,
    mix64,
    decompress_ints,
)
from ordermart.llm.tasks import (
    PIECE_BYTES,
    Columns,
    partition_blobs_by_hash,
    map_groups,
    map_pieces,
    map_rows,
    store,
)
from ordermart.llm.words import Words
from ordermart.sources.storage import release

BLOCK_BYTES = 4 * PIECE_BYTES
BUCKET_TOKENS = 1_000_000
SHARD_TOKENS = 4 * BUCKET_TOKENS

_END = _SIGN = np.iinfo(np.int64).min


def token_hashes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes of all texts and the token count of each text."""
    words = Words(texts, lower=True)
    hashes = words.hashes().view(np.int64) | _SIGN
    return np.insert(hashes, words.offsets[1:], _END), words.counts + 1


def to_codes(hashes: np.ndarray, frequent_words: pd.Index) -> np.ndarray:
    ranks = frequent_words.get_indexer(hashes)
    return np.where(ranks >= 0, ranks, hashes)


def pair_keys(codes: np.ndarray) -> np.ndarray:
    """Return a key per bigram: both ranks bit-packed, or a negative hash if either word is rare."""
    contexts = np.roll(codes, 1)
    keys = contexts << 32 | codes
    rare_indices = np.flatnonzero((contexts | codes) < 0)
    hashes = mix64(mix64(contexts[rare_indices]).view(np.int64) + codes[rare_indices])
    keys[rare_indices] = hashes.view(np.int64) | _SIGN
    return keys


def get_bucket_count(spark: SparkSession, n_tokens: int) -> int:
    return max(spark.sparkContext.defaultParallelism, n_tokens // BUCKET_TOKENS)


def get_shard_count(spark: SparkSession, n_tokens: int) -> int:
    return max(spark.sparkContext.defaultParallelism, n_tokens // SHARD_TOKENS)


def partition_words(words: np.ndarray, n_shards: int, *columns: np.ndarray) -> Columns:
    """Range-partition word hashes and their columns into shards, preserving sort order."""
    return partition_blobs_by_hash(
        words.view(np.uint64) << 1, n_shards, words, *columns
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count unigrams and persist the result as one row per `shard`.

    Each row has `n_words`, `n_tokens`, the sorted `words` and their compressed `counts`.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words, counts = np.unique(token_hashes(batch["text"])[0], return_counts=True)
        return [counts.sum()], [words.tobytes()], [compress_ints(counts)]

    def aggregate_shard(shard: pa.Table) -> Columns:
        words = from_blobs(shard["words"])[1]
        indices, counts = _sum_by_key(words, from_blobs(shard["counts"])[1])
        totals = [shard["shard"][0].as_py()], [len(indices)], [counts.sum()]
        return *totals, [words[indices].tobytes()], [compress_ints(counts)]

    fields = "words binary, counts binary"
    partials = store(
        map_pieces(texts, count_batch, f"n_tokens long, {fields}", size=BLOCK_BYTES)
    )
    n_shards = get_shard_count(
        texts.sparkSession, partials.agg(F.sum("n_tokens")).first()[0] or 0
    )
    partitioned = map_rows(
        partials.select("words", "counts"),
        lambda words, counts: partition_words(
            from_blob(words), n_shards, decompress_ints(counts)
        ),
        f"shard long, {fields}",
    )
    schema = f"shard long, n_words long, n_tokens long, {fields}"
    word_counts = store(map_groups(partitioned, "shard", aggregate_shard, schema))
    release(partials)
    return word_counts


def count_pairs(
    texts: DataFrame, frequent_words: pd.Index, n_buckets: int
) -> DataFrame:
    """Count bigrams and return one row per `bucket`.

    Most bigrams occur once, and only their keys are stored, in `singles`. The rest are stored in
    `keys`, `counts`, `contexts` (first word) and `dishes` (second word). The last two are indices
    into the bucket's sorted `words`.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        codes = to_codes(token_hashes(batch["text"])[0], frequent_words)
        keys = pair_keys(codes)
        pairs, counts = np.unique(keys, return_counts=True)
        # Only hashed keys need their codes in the shuffle. They are negative, so they sort first.
        hashed_indices = np.flatnonzero(keys < 0)
        positions = hashed_indices[
            np.unique(keys[hashed_indices], return_index=True)[1]
        ]
        pair_codes = np.zeros((2, len(pairs)), np.int64)
        pair_codes[:, : len(positions)] = codes[positions - 1], codes[positions]
        return partition_blobs_by_hash(
            mix64(pairs), n_buckets, pairs, counts.astype(np.int32), *pair_codes
        )

    def aggregate_bucket(bucket: pa.Table) -> Columns:
        pairs, contexts, targets = (
            from_blobs(bucket[c])[1] for c in ("pair", "context", "dish")
        )
        indices, counts = _sum_by_key(pairs, from_blobs(bucket["count"], np.int32)[1])
        singletons = pairs[indices[counts == 1]]
        repeated = indices[counts > 1]
        keys = pairs[repeated]
        pair_codes = (contexts[repeated], targets[repeated])
        codes = np.where(keys < 0, pair_codes, np.divmod(keys, 2**32)).ravel()
        codes[codes >= 0] = frequent_words.to_numpy()[codes[codes >= 0]]
        word_indices, words = pd.factorize(codes, sort=True)
        deltas = np.diff(singletons, prepend=0), np.diff(keys, prepend=0)
        compressed = (
            [compress_ints(column)]
            for column in (*deltas, counts[counts > 1], *np.split(word_indices, 2))
        )
        return [bucket["bucket"][0].as_py()], [words.tobytes()], *compressed

    partial_schema = (
        "bucket long, pair binary, count binary, context binary, dish binary"
    )
    partitioned = map_pieces(texts, count_batch, partial_schema, size=BLOCK_BYTES)
    schema = """bucket long, words binary, singles binary,
        keys binary, counts binary, contexts binary, dishes binary"""
    return map_groups(partitioned, "bucket", aggregate_bucket, schema)


def unpack_keys(keys: pa.BinaryScalar) -> np.ndarray:
    """Decode the compressed, delta-encoded bigram keys in a bucket's `singles` or `keys`."""
    return np.cumsum(decompress_ints(keys))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into `keys` and the total count for each distinct key, sorted by key."""
    order = np.argsort(keys)
    run_starts = run_offsets(keys[order])[:-1]
    return order[run_starts], np.add.reduceat(counts[order], run_starts, dtype=np.int64)
