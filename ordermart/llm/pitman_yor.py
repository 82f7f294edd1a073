"""Train a hierarchical Pitman-Yor bigram model (Teh, 2006) with Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it, and each distinct following word is a dish. Every table contributes one
customer to a parent restaurant shared by all contexts. The parent's tables draw from a uniform base
distribution over the known words plus one unknown word.

The seating arrangement is stored as a table count per dish. These counts are conditionally
independent given a gamma weight per restaurant and the parent's word distribution. A sweep
therefore resamples them all in parallel, regardless of restaurant size, and then resamples the
parent's table counts and the weights. A bigram that occurs once always has one table, so sweeps
skip it. The model consists of two DataFrames that grow with the corpus; no word or bigram is pruned.

Each bigram bucket sends its seating statistics, aggregated by word, to the shards holding those
words and receives their updated weights. Spark thus shuffles one row per (bucket, shard) rather
than one per bigram or word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from ordermart.llm.arrays import (
    from_blob,
    from_blobs,
    compress_ints,
    to_blobs,
    to_lists,
    decompress_ints,
)
from ordermart.llm.bigrams import (
    get_bucket_count,
    count_pairs,
    count_words,
    partition_words,
    get_shard_count,
    to_codes,
    unpack_keys,
)
from ordermart.llm.seating import TableSampler, draw_gamma, draw_keys
from ordermart.llm.tasks import (
    Columns,
    map_cogroups,
    map_rows,
    store,
    text_bytes,
    group_batch_limit,
)
from ordermart.operators.joins import union_all
from ordermart.sources.storage import release

COMMON_WORDS = 250_000

_DRAWS_AT_ONCE = 10_000
_REPORTS = "bucket long, shard long, words binary, sharing binary, unsent binary"


@dataclass(frozen=True)
class Prior:
    """Context and parent hyperparameters. Discounts are between 0 and 1; strengths are positive."""

    discount: float = 0.9
    strength: float = 50.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted hierarchical Pitman-Yor bigram model.

    In sample s, P(w | v) = `own`(v, w) * `scale`(v) + `backoff`(v)[s] * `parent`(w)[s].

    `pairs` holds packed bigram `keys` and their weights, `own`: the discounted counts averaged over
    the samples. Read it with `unpack_pair_weights`. `vocabulary` holds packed word `codes` and their
    `values`: count, scale, all backoff weights and all parent probabilities. `unknown` holds the
    values for out-of-vocabulary words.
    """

    vocabulary: DataFrame
    pairs: DataFrame
    unknown: np.ndarray
    common: pd.Index
    n_tokens: int
    n_words: int

    @property
    def words(self) -> DataFrame:
        """The vocabulary with one row per word: `code` and `values`."""
        return explode_vocabulary(self.vocabulary)


def fit_language_model(
    docs: DataFrame,
    prior: Prior = Prior(),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    common_words: int = COMMON_WORDS,
) -> LanguageModel:
    """Fit the model on the `text` of every row, including duplicates. Null text counts as empty.

    Up to `common_words` words are broadcast and the rest are joined; this does not affect the model.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes())
    words = count_words(texts)
    n_words, n_tokens = words.agg(F.sum("n_words"), F.sum("n_tokens")).fillna(0).first()
    common = _most_frequent_words(words, common_words)
    with group_batch_limit(spark):
        pairs = store(count_pairs(texts, common, get_bucket_count(spark, n_tokens)))
        state = _SamplerState(
            words, pairs, n_words, get_shard_count(spark, n_tokens), prior, seed
        )
        for sweep in range(burn_in + samples):
            state.sweep(keep=sweep >= burn_in)
        vocabulary = store(state.vocabulary(common))
        pair_weights = store(state.weighed_pairs())
    release(words, pairs, *state.kept_pairs, *state.kept_words)
    return LanguageModel(
        vocabulary=vocabulary,
        pairs=pair_weights,
        unknown=np.array([0, 0, *[1] * samples, *np.divide(*zip(*state.kept_parents))]),
        common=common,
        n_tokens=n_tokens,
        n_words=n_words,
    )


def unpack_pair_weights(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bigram keys and weights for each row in a batch of a model's `pairs`.

    If a row stores a single weight, it applies to all of the row's keys.
    """
    for packed_keys, packed_weights in zip(batch["keys"], batch["own"]):
        keys = unpack_keys(packed_keys)
        yield keys, np.broadcast_to(from_blob(packed_weights, np.float64), len(keys))


def unpack_word_values(
    codes: pa.BinaryScalar, values: pa.BinaryScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a `vocabulary` row into word codes and a value matrix with one row per word."""
    words = from_blob(codes)
    return words, decompress_ints(values).view(np.float64).reshape(len(words), -1)


def explode_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Explode packed `vocabulary` rows into one row per word, with `code` and `values`."""

    def explode_row(*row: pa.BinaryScalar) -> Columns:
        codes, values = unpack_word_values(*row)
        return codes, to_lists(
            values.shape[1] * np.arange(len(codes) + 1), values.ravel()
        )

    return map_rows(
        vocabulary.select("codes", "values"),
        explode_row,
        "code long, values array<double>",
    )


def _most_frequent_words(shards: DataFrame, limit: int) -> pd.Index:
    word_counts = map_rows(
        shards.select("words", "counts"),
        lambda words, counts: (from_blob(words), decompress_ints(counts)),
        "word long, count long",
    )
    top_words = word_counts.orderBy(desc("count"), "word").limit(limit).toArrow()
    return pd.Index(top_words["word"].to_numpy())


class _SamplerState:
    """Gibbs sampler state: current per-word seating, parent totals and retained samples."""

    def __init__(
        self,
        words: DataFrame,
        pairs: DataFrame,
        n_words: int,
        n_shards: int,
        prior: Prior,
        seed: int,
    ):
        self.words = words.select("shard", "words", "counts")
        self.pairs = pairs
        self.prior = prior
        self.base = 1 / (n_words + 1)
        self.shards = n_shards
        self.random = np.random.default_rng(seed)
        self.kept_pairs: list[DataFrame] = []
        self.kept_words: list[DataFrame] = []
        self.kept_parents: list[tuple[float, float]] = []
        self.parent_tables = n_words
        self.parent_weight = 1.0

        def init_stats(
            bucket: pa.Int64Scalar, packed_words: pa.BinaryScalar
        ) -> Columns:
            """Return the initial seating statistics, with one table per customer."""
            words = from_blob(packed_words)
            return _seating_stats(
                bucket, words, n_shards, np.zeros((2, len(words)), np.int64)
            )

        self._seat_parent(
            map_rows(pairs.select("bucket", "words"), init_stats, _REPORTS), False
        )

    def sweep(self, keep: bool) -> None:
        """Run one Gibbs sweep, retaining the result as a sample if `keep` is true."""
        previous = self.seated_words
        context_seating = self._seat_contexts()
        if not any(previous is sample for sample in self.kept_words):
            release(previous)
        self._seat_parent(context_seating.drop("tables"), keep)
        if keep:
            self.kept_pairs.append(context_seating)
        else:
            release(context_seating)

    def weighed_pairs(self) -> DataFrame:
        discount = self.prior.discount
        n_samples = len(self.kept_pairs)

        def compute_weights(bucket: pa.Table, samples: pa.Table) -> Columns:
            tables = sum(map(decompress_ints, samples["tables"]))
            weights = (
                decompress_ints(bucket["counts"][0]) - discount * tables / n_samples
            )
            keys = [bucket[name][0].as_py() for name in ("singles", "keys")]
            return keys, [np.float64(1 - discount).tobytes(), weights.tobytes()]

        samples = union_all(self.kept_pairs).select("bucket", "tables").dropna()
        pairs = self.pairs.select("bucket", "singles", "keys", "counts")
        return map_cogroups(
            pairs, samples, "bucket", compute_weights, "keys binary, own binary"
        )

    def vocabulary(self, common: pd.Index) -> DataFrame:
        prior = self.prior
        parent_samples = self.kept_parents

        def compute_word_values(shard: pa.Table, samples: pa.Table) -> Columns:
            counts = decompress_ints(shard["counts"][0])
            samples = samples.sort_by("sample")
            columns = [counts, scale := 1 / (prior.strength + counts)]
            for tables in samples["tables"]:
                columns.append(
                    (prior.strength + prior.discount * decompress_ints(tables)) * scale
                )
            for masses, (base_mass, total) in zip(
                samples["masses"], parent_samples, strict=True
            ):
                columns.append(
                    (decompress_ints(masses).view(np.float64) + base_mass) / total
                )
            values = np.column_stack(columns)
            codes = to_codes(from_blob(shard["words"][0]), common)
            rows = [
                (is_common, codes[mask].tobytes(), compress_ints(values[mask].ravel()))
                for is_common, mask in ((True, codes >= 0), (False, codes < 0))
                if mask.any()
            ]
            return list(zip(*rows))

        sample_dfs = (
            df.withColumn("sample", lit(i)) for i, df in enumerate(self.kept_words)
        )
        samples = (
            union_all(sample_dfs).select("shard", "sample", "tables", "masses").dropna()
        )
        schema = "is_common boolean, codes binary, values binary"
        return map_cogroups(self.words, samples, "shard", compute_word_values, schema)

    def _seat_contexts(self) -> DataFrame:
        """Resample the context table counts and return each bucket's seating statistics.

        The first row of each bucket also holds the table counts of its bigrams in `tables`.
        """
        sampler = TableSampler(self.prior.discount)
        salt = self._salt()
        n_shards = self.shards
        scale = self.prior.discount / self.parent_weight

        def resample_bucket(bucket: pa.Table, updates: pa.Table) -> Columns:
            words = from_blob(bucket["words"][0])
            counts, *indices = (
                decompress_ints(bucket[c][0]) for c in ("counts", "contexts", "dishes")
            )
            weights = from_blobs(updates.sort_by("shard")["weights"], np.float64)[1]
            context_weights, dish_weights = weights.reshape(-1, 2).T

            def sample_tables(
                customers: np.ndarray, context: np.ndarray, dish: np.ndarray
            ) -> np.ndarray:
                table_weights = context_weights[context] * dish_weights[dish] * scale
                return sampler.draw(
                    customers,
                    table_weights,
                    draw_keys(salt, words[context], words[dish]),
                )

            tables = _sample_in_chunks(sample_tables, counts, *indices)
            shared_counts = [
                _scatter_add(idx, counts - tables, len(words)) for idx in indices
            ]
            stats = _seating_stats(bucket["bucket"][0], words, n_shards, shared_counts)
            return *stats, [
                None if row else compress_ints(tables) for row in range(len(stats[0]))
            ]

        pairs = self.pairs.drop("singles", "keys")
        updates = self.seated_words.select("bucket", "shard", "weights").dropna()
        return store(
            map_cogroups(
                pairs, updates, "bucket", resample_bucket, f"{_REPORTS}, tables binary"
            )
        )

    def _seat_parent(self, stats: DataFrame, keep: bool) -> None:
        """Resample the parent table counts and the word weights.

        Each shard emits one row of updated `weights` per row of `stats`, plus one row with its own
        seating state.
        """
        prior = self.prior
        discount = self.prior.parent_discount
        auxiliary_gamma = self.random.gamma(
            prior.parent_strength / discount + self.parent_tables
        )
        table_weight = discount * auxiliary_gamma * self.base
        sampler = TableSampler(discount)
        salt = self._salt()

        def sample_word_state(
            customers: np.ndarray, tables: np.ndarray, words: np.ndarray
        ) -> np.ndarray:
            """Sample each word's context weight, dish weight and parent table count."""
            keys = draw_keys(salt, words)
            parent_tables = sampler.draw(
                customers, np.full(len(keys), table_weight), keys
            )
            context_weights = draw_gamma(
                prior.strength / prior.discount + tables, keys ^ 1
            )
            # Unoccupied tables contribute their expected mass to the dish weight.
            dish_weights = (
                draw_gamma(customers - discount * parent_tables, keys ^ 2)
                + table_weight
            )
            return np.column_stack([context_weights, dish_weights, parent_tables])

        def resample_shard(shard: pa.Table, shard_stats: pa.Table) -> Columns:
            words = from_blob(shard["words"][0])
            counts = decompress_ints(shard["counts"][0])
            offsets, requested_words = from_blobs(shard_stats["words"])
            indices = words.searchsorted(requested_words)
            tables, customers = (
                counts
                - _scatter_add(indices, from_blobs(shard_stats[name])[1], len(words))
                for name in ("sharing", "unsent")
            )
            draws = _sample_in_chunks(sample_word_state, customers, tables, words)
            masses = customers - discount * draws[:, 2]
            state = (
                compress_ints(tables),
                compress_ints(masses),
                customers.sum(),
                draws[:, 1].sum(),
                draws[:, 2].sum(),
            )
            return (
                [shard["shard"][0].as_py()] * (len(shard_stats) + 1),
                [None, *shard_stats["bucket"].to_pylist()],
                [
                    None,
                    *to_blobs(offsets, draws[:, :2].take(indices, axis=0)).to_pylist(),
                ],
                *([value] + [None] * len(shard_stats) for value in state),
            )

        schema = """shard long, bucket long, weights binary,
            tables binary, masses binary, customers long, of_dishes double, parent_tables double"""
        self.seated_words = store(
            map_cogroups(self.words, stats, "shard", resample_shard, schema)
        )
        totals = self.seated_words.agg(
            *map(F.sum, ("customers", "of_dishes", "parent_tables"))
        )
        parent_customers, dish_weight_sum, self.parent_tables = (
            total or 0 for total in totals.first()
        )
        self.parent_weight = dish_weight_sum + table_weight
        if keep:
            base_mass = (
                prior.parent_strength + discount * self.parent_tables
            ) * self.base
            self.kept_parents.append(
                (base_mass, prior.parent_strength + parent_customers)
            )
            self.kept_words.append(self.seated_words)

    def _salt(self) -> int:
        return int(self.random.integers(2**62))


def _seating_stats(
    bucket: pa.Int64Scalar, words: np.ndarray, n_shards: int, shared_counts: Columns
) -> Columns:
    """Partition a bucket's per-word seating statistics by shard.

    Both statistics count customers who joined an existing table: `sharing` aggregates them by
    context word, and `unsent` by dish.
    """
    shard_ids, *blobs = partition_words(words, n_shards, *shared_counts)
    return np.full(len(shard_ids), bucket.as_py()), shard_ids, *blobs


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values)
    return totals


def _sample_in_chunks(
    sample_fn: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Sample a bounded number of dishes at a time, since memory use grows with customer count."""
    starts = range(0, max(len(columns[0]), 1), _DRAWS_AT_ONCE)
    return np.concatenate(
        [sample_fn(*(c[i : i + _DRAWS_AT_ONCE] for c in columns)) for i in starts]
    )
