import math
import random
from collections import Counter

import numpy as np
import pytest

from ordermart.llm import pitman_yor
from ordermart.llm.perplexity import score_documents
from ordermart.llm.pitman_yor import fit_language_model, unpack_pair_weights
from ordermart.llm.seating import TableSampler, draw_gamma, draw_keys
from ordermart.llm.tasks import store
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    split_words,
)
from tests.support import collect_sorted_rows

KEYS = np.arange(40_000)


def generate_markov_texts(seed, n_texts):
    """Generate texts from a Markov chain of 30 words, each with three possible successors."""
    rng = random.Random(seed)
    walks = (
        np.cumsum(rng.choices([1, 2, 7], k=rng.randint(5, 60))) for _ in range(n_texts)
    )
    return [" ".join(f"W{step % 30}" for step in walk) for walk in walks]


TRAINING_TEXTS = generate_markov_texts(1, 300) + EDGE_CASE_TEXTS
HELD_OUT_TEXTS = generate_markov_texts(2, 30)
TEXTS_TO_SCORE = [*HELD_OUT_TEXTS, *EDGE_CASE_TEXTS, "never seen w1 before"]


def fit_test_model(spark, **options):
    docs = documents(spark, TRAINING_TEXTS, "word", "count", "code")
    return fit_language_model(docs, burn_in=0, samples=2, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark)


@pytest.fixture(scope="module")
def scores(spark, model):
    scored_df = score_documents(
        documents(spark, TEXTS_TO_SCORE, "block", "score"), model
    )
    return collect_by_id(scored_df, "n_tokens", "n_known", "base_score", "score")


def test_table_counts_follow_chinese_restaurant_process():
    # Three customers can be partitioned into one, two or three tables in 1, 3 and 1 ways.
    discount, table_weight = 0.5, 0.8
    weights = [
        (1 - discount) * (2 - discount),
        3 * (1 - discount) * table_weight,
        table_weight**2,
    ]
    table_counts = TableSampler(discount).draw(
        np.full(len(KEYS), 3), np.full(len(KEYS), table_weight), KEYS
    )
    frequencies = np.bincount(table_counts)[1:] / len(KEYS)
    assert frequencies == pytest.approx(np.divide(weights, sum(weights)), abs=0.01)


@pytest.mark.parametrize("appeal", [1e-9, 3.0, 60.0, 2_000.0, 1e9])
def test_normal_approximation_matches_exact_distribution(appeal):
    sampler_args = np.full(4_000, 300), np.full(4_000, appeal), KEYS[:4_000]
    exact, approximate = (
        TableSampler(0.8, limit).draw(*sampler_args) for limit in (300, 256)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), abs=1)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.1)


@pytest.mark.parametrize("shape", [0.3, 1.0, 40.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = draw_gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


def test_token_counts_and_baseline_score_match_brute_force(scores):
    unigram_counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_words(ascii_lower(text)), None]
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    for doc_id, text in enumerate(TEXTS_TO_SCORE):
        token_counts = [
            unigram_counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert scores[doc_id][:3] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )


def test_held_out_perplexity_is_lower_than_unigram_baseline(scores):
    n_tokens, _, base_score, score = np.sum(
        [scores[doc_id] for doc_id in range(len(HELD_OUT_TEXTS))], axis=0
    )
    assert 10 ** (-score / n_tokens) < 4.5 < 25 < 10 ** (-base_score / n_tokens)


def test_probabilities_sum_to_one_for_every_context(model):
    word_params = collect_by_id(model.words, "values")
    context_weights = Counter()
    for keys, weights in unpack_pair_weights(
        *model.pairs.toArrow().combine_chunks().to_batches()
    ):
        for bigram_key, weight in zip(keys, weights):
            context_weights[bigram_key >> 32] += weight
    unigram_totals = np.sum(
        [values[4:] for values in [*word_params.values(), model.unknown]], axis=0
    )
    assert unigram_totals == pytest.approx([1, 1])
    for word_id, (_, scale, *backoffs, _, _) in word_params.items():
        assert context_weights[word_id] * scale + np.mean(backoffs) == pytest.approx(1)


def test_scores_do_not_depend_on_which_words_are_broadcast(spark, scores):
    scored_df = score_documents(
        documents(spark, TEXTS_TO_SCORE).repartition(3),
        fit_test_model(spark, common_words=9),
    )
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert actual == {doc_id: pytest.approx(row) for doc_id, row in scores.items()}


def test_handles_empty_input_and_duplicate_or_null_ids(spark, model):
    empty_df = documents(spark, [])
    assert score_documents(empty_df, model).count() == 0
    edge_case_df = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, None)], DOCUMENT_SCHEMA
    )
    scored_df = score_documents(
        edge_case_df, fit_language_model(empty_df, burn_in=0, samples=1)
    )
    assert collect_sorted_rows(scored_df, "doc_id", "n_tokens", "score") == [
        (None, 1, 0),
        (1, 3, 0),
        (1, 3, 0),
    ]


def test_training_packs_bigrams_and_words_into_few_rows_without_loss(
    spark, monkeypatch
):
    # Synthetic corpus: all 3,600 bigrams of 60 words, twice, plus 1,000 words that occur once.
    bigram_text = " ".join(f"w{a} w{b}" for a in range(60) for b in range(60))
    texts = [bigram_text, bigram_text, " ".join(f"once{n}" for n in range(1_000))]
    row_counts = []

    def spy_store(df):
        stored_df = store(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(pitman_yor, "store", spy_store)
    model = fit_language_model(documents(spark, texts), burn_in=0, samples=1)
    assert 0 < max(row_counts) < 60
    batches = model.pairs.toArrow().to_batches()
    assert (
        sum(len(keys) for batch in batches for keys, _ in unpack_pair_weights(batch))
        == 3_602 + 1_001
    )
    assert model.words.count() == 60 + 1_000 + 1


@pytest.mark.parametrize("salt", [7, 2**62 - 1])
def test_draw_keys_match_spark_xxhash64(spark, salt):
    pairs_df = spark.range(-50, 50).selectExpr("id AS first", "xxhash64(id) AS second")
    hashed_pairs = pairs_df.selectExpr(
        "*", f"xxhash64(first, second, {salt}L)"
    ).toArrow()
    first, second, expected_keys = (
        column.to_numpy() for column in hashed_pairs.columns
    )
    assert draw_keys(salt, first, second).tolist() == expected_keys.tolist()
