"""Score documents with a language model that is too large to fit on a single machine.

Documents are stored as blocks of tokens. Each block deduplicates its bigrams and rare words before
looking them up, so a frequent bigram does not become a hot key. The lookup results are cogrouped
with the block to compute each token's predictive probability, averaged over the model's samples.

Every input row produces one output row, including duplicates and rows with a null id. A null or
empty text has a single end-of-text token. A model trained on no documents has only one outcome, the
unknown word, and scores everything 0. Other columns are ignored.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64

from ordermart.llm.arrays import (
    from_blob,
    from_blobs,
    from_lists,
    lengths_to_offsets,
    compress_ints,
    mix64,
    segment_sums,
    to_blobs,
    decompress_ints,
)
from ordermart.llm.bigrams import (
    BLOCK_BYTES,
    get_bucket_count,
    pair_keys,
    to_codes,
    token_hashes,
)
from ordermart.llm.pitman_yor import (
    LanguageModel,
    unpack_pair_weights,
    unpack_word_values,
    explode_vocabulary,
)
from ordermart.llm.tasks import (
    Columns,
    partition_by_hash,
    partition_blobs_by_hash,
    map_cogroups,
    map_partitions,
    map_pieces,
    map_rows,
    store,
    text_bytes,
    group_batch_limit,
)
from ordermart.operators.joins import union_all
from ordermart.sources.storage import release

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1

_LOOKUP_SCHEMA = "bucket long, keys binary, values binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame, model: LanguageModel, n_passes: int = 2
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per document.

    `score` is the log10 probability of the text under the model, and `base_score` is its log10
    probability under a smoothed unigram baseline. Blocks are scored in `n_passes` passes. More
    passes reduce peak shuffle space, but each one rescans the model.
    """
    spark, unknown = docs.sparkSession, model.unknown
    smoothed_total = model.n_tokens + SMOOTHING * (model.n_words + 1)
    blocks = store(_build_blocks(docs, model.common))
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    n_buckets = get_bucket_count(spark, max(n_tokens, model.n_tokens))
    common_values = spark.sparkContext.broadcast(_common_values(model))

    def score_block(block: pa.Table, results: pa.Table) -> Columns:
        tokens = decompress_ints(block["tokens"][0])
        rare_codes = from_blob(block["rare"][0])
        word_results = results.filter(results["of_words"])
        rare_values = _restore_key_order(
            rare_codes, word_results, n_buckets, len(unknown)
        )
        values = np.concatenate([common_values.value, rare_values]).T
        word_idx = (tokens >> 1) + (tokens & 1) * len(common_values.value)

        pairs, pair_idx = np.unique(
            pair_keys(_codes(tokens, rare_codes)), return_inverse=True
        )
        pair_results = results.filter(pc.invert(results["of_words"]))
        pair_weights = _restore_key_order(pairs, pair_results, n_buckets, 1).ravel()[
            pair_idx
        ]
        lengths = from_lists(block["lengths"])[1]
        counts = values[0][word_idx]
        token_metrics = (
            counts > 0,
            np.log10((counts + SMOOTHING) / smoothed_total),
            np.log10(_predictive_probabilities(pair_weights, word_idx, values)),
        )
        ids = block["doc_ids"][0].values
        return (
            ids,
            lengths,
            *(
                segment_sums(metric, lengths_to_offsets(lengths))
                for metric in token_metrics
            ),
        )

    def score_pass(pass_idx: int) -> DataFrame:
        pass_blocks = blocks.where(pmod(xxhash64("block"), lit(n_passes)) == pass_idx)
        pair_results = store(_look_up_pairs(pass_blocks, model.pairs, n_buckets))
        word_results = _look_up_words(pass_blocks, model, n_buckets).withColumn(
            "of_words", lit(True)
        )
        results = pair_results.withColumn("of_words", lit(False)).union(word_results)
        scores = store(
            map_cogroups(pass_blocks, results, "block", score_block, _SCORE_SCHEMA)
        )
        release(pair_results)
        return scores

    with group_batch_limit(spark):
        scored = union_all(map(score_pass, range(n_passes)))
    release(blocks)
    common_values.destroy()
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _common_values(model: LanguageModel) -> np.ndarray:
    common = (
        explode_vocabulary(model.vocabulary.where("is_common"))
        .toArrow()
        .sort_by("code")
    )
    return from_lists(common["values"])[1].reshape(-1, len(model.unknown))


def _predictive_probabilities(
    pair_weights: np.ndarray, word_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    context_idx, (backoffs, parents) = np.roll(word_idx, 1), np.split(values[2:], 2)
    backoff_sum = sum(
        backoff[context_idx] * parent[word_idx]
        for backoff, parent in zip(backoffs, parents)
    )
    return pair_weights * values[1][context_idx] + backoff_sum / len(parents)


def _build_blocks(docs: DataFrame, common: pd.Index) -> DataFrame:
    def build_block(batch: pa.RecordBatch) -> Columns:
        hashes, lengths = token_hashes(batch["text"])
        codes = to_codes(hashes, common)
        rare_idx, rare_codes = pd.factorize(codes[codes < 0])
        tokens = codes << 1
        tokens[codes < 0] = rare_idx << 1 | 1
        packed = [compress_ints(tokens)], [rare_codes.tobytes()]
        return [batch["doc_id"].to_pylist()], [lengths], [len(codes)], *packed

    schema = "doc_ids array<long>, lengths array<long>, n_tokens long, tokens binary, rare binary"
    texts = docs.select("doc_id", text_bytes())
    blocks = map_pieces(texts, build_block, schema, size=BLOCK_BYTES)
    return blocks.withColumn("block", monotonically_increasing_id())


def _codes(tokens: np.ndarray, rare_codes: np.ndarray) -> np.ndarray:
    """Decode a block's tokens into word codes.

    A token encodes a frequency rank or, if its lowest bit is set, an index into `rare_codes`.
    """
    codes = tokens >> 1
    rare_positions = np.flatnonzero(tokens & 1)
    codes[rare_positions] = rare_codes[codes[rare_positions]]
    return codes


def _look_up_pairs(blocks: DataFrame, pairs: DataFrame, n_buckets: int) -> DataFrame:
    """Look up the weights (discounted counts) of each block's distinct bigrams."""

    def get_distinct_keys(
        tokens: pa.BinaryScalar, rare_codes: pa.BinaryScalar
    ) -> np.ndarray:
        keys = pair_keys(_codes(decompress_ints(tokens), from_blob(rare_codes)))
        return np.unique(keys, return_counts=True)[0]

    def partition_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for keys, weights in unpack_pair_weights(batch):
                yield partition_blobs_by_hash(mix64(keys), n_buckets, keys, weights)

    lookup = map_partitions(pairs, partition_weights, _LOOKUP_SCHEMA)
    return _look_up(
        blocks.select("block", "tokens", "rare"),
        get_distinct_keys,
        lookup,
        n_buckets,
        [0.0],
    )


def _look_up_words(
    blocks: DataFrame, model: LanguageModel, n_buckets: int
) -> DataFrame:
    """Look up the vocabulary values of each block's rare words."""

    def partition_values(*row: pa.BinaryScalar) -> Columns:
        codes, values = unpack_word_values(*row)
        return partition_blobs_by_hash(mix64(codes), n_buckets, codes, values)

    rare_words = model.vocabulary.where("NOT is_common").select("codes", "values")
    lookup = map_rows(rare_words, partition_values, _LOOKUP_SCHEMA)
    return _look_up(
        blocks.select("block", "rare"), from_blob, lookup, n_buckets, model.unknown
    )


def _look_up(
    blocks: DataFrame,
    get_keys: Callable[..., np.ndarray],
    lookup: DataFrame,
    n_buckets: int,
    default: np.ndarray | list[float],
) -> DataFrame:
    """Return the `values` of the requested keys per `block` and `bucket`, in request order."""

    def build_requests(block: pa.Int64Scalar, *columns: pa.Scalar) -> Columns:
        keys = get_keys(*columns)
        bucket_ids, blobs = partition_blobs_by_hash(mix64(keys), n_buckets, keys)
        return np.full(len(bucket_ids), block.as_py()), bucket_ids, blobs

    def join_bucket(requested: pa.Table, entries: pa.Table) -> Columns:
        offsets, keys = from_blobs(requested["keys"])
        indices = pd.Index(from_blobs(entries["keys"])[1]).get_indexer(keys)
        values_with_default = np.append(
            from_blobs(entries["values"], np.float64)[1], default
        )
        values = values_with_default.reshape(-1, len(default)).take(indices, axis=0)
        return (
            requested["block"].to_numpy(),
            requested["bucket"].to_numpy(),
            to_blobs(offsets, values),
        )

    requests = map_rows(blocks, build_requests, "block long, bucket long, keys binary")
    schema = "block long, bucket long, values binary"
    return map_cogroups(requests, lookup, "bucket", join_bucket, schema)


def _restore_key_order(
    keys: np.ndarray, results: pa.Table, n_buckets: int, width: int
) -> np.ndarray:
    """Return a block's lookup results as a matrix with one row per key, in the order of `keys`.

    The order is recovered by repeating the hash partitioning used to build the requests.
    """
    _, bucketed_idx = partition_by_hash(mix64(keys), n_buckets, np.arange(len(keys)))
    values = np.empty((len(keys), width))
    bucketed_values = from_blobs(results.sort_by("bucket")["values"], np.float64)[1]
    values[bucketed_idx.values.to_numpy()] = bucketed_values.reshape(-1, width)
    return values
