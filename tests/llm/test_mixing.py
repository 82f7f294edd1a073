import random
from collections import Counter

import pytest

from ordermart.llm import mixing, queries
from tests.llm.corpora import collect_by_id
from tests.support import collect_sorted_rows

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Source weights are 3, 1, 2, 3 and 1, in order. The first pass caps B and é; the second caps b.
    source_totals = {"B": 1_000, "a": 30_000, "b": 15_000, "é": 0, None: 34_000}
    rng, rows = random.Random(1), [(-1, "é", 0)]
    for source, total in source_totals.items():
        for _ in range(total // 100):
            size = rng.randint(0, 100)
            rows += [(len(rows), source, size), (len(rows) + 1, source, 100 - size)]
    sizes_df = spark.createDataFrame(rows, DOCUMENT_SIZE_SCHEMA)
    mixture_rows = collect_sorted_rows(
        mixing.with_sampled_word_counts(sizes_df, queries.standard_mixture(sizes_df))
    )

    expected_targets = {"B": 2_000, "a": 44_000, "b": 30_000, "é": 0, None: 44_000}
    sampled_totals = Counter()
    for _, size, source_size, target, sampled_words, n_copies, source in mixture_rows:
        assert (source_size, target, sampled_words) == (
            source_totals[source],
            expected_targets[source],
            n_copies * size,
        )
        assert target // (source_size or 1) <= n_copies <= 2
        sampled_totals[source] += sampled_words
    assert len(mixture_rows) == len(rows)
    assert sampled_totals == pytest.approx(expected_targets, abs=50)
    repartitioned_df = sizes_df.repartition(7)
    assert (
        collect_sorted_rows(
            mixing.with_sampled_word_counts(
                repartitioned_df, queries.standard_mixture(repartitioned_df)
            )
        )
        == mixture_rows
    )


def test_fractional_epoch_sample_depends_on_seed(spark):
    sizes_df = spark.createDataFrame(
        [(doc_id, "a", 1) for doc_id in range(100)], DOCUMENT_SIZE_SCHEMA
    )
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    plans = (mixing.plan_mixture(sizes_df, weights_df, 0.3, 2, seed) for seed in (1, 2))
    first_sample, second_sample = (
        collect_sorted_rows(mixing.apply_mixture(sizes_df, plan)) for plan in plans
    )
    assert len(first_sample) == len(second_sample) == 30
    assert first_sample != second_sample


def test_handles_edge_case_rows_and_unweighted_or_capped_sources(spark):
    rows = [
        (None, "x y", None),
        (1, None, None),
        (2, "x\xa0y " * 9_999, None),
        (3, "x", "other"),
    ]
    docs = spark.createDataFrame(
        [*rows, rows[2]], "doc_id long, text string, source string"
    )
    docs = docs.selectExpr("*", "5 AS size", "6 AS epochs", "7 AS row")
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("absent", 9.0)], "source string, weight double"
    )
    plan = mixing.plan_mixture(
        mixing.measure_documents(docs), weights_df, budget=9, max_epochs=2
    )
    assert collect_by_id(plan, "source_size", "target") == {
        None: (20_000, 40_000),
        "other": (1, 0),
    }
    expected = [(*rows[i], 5, 6, 7) for i in (0, 0, 1, 1, 2, 2, 2, 2)]
    assert collect_sorted_rows(mixing.apply_mixture(docs, plan)) == expected


def test_empty_input_returns_empty_plan(spark):
    assert (
        queries.standard_mixture(
            spark.createDataFrame([], DOCUMENT_SIZE_SCHEMA)
        ).count()
        == 0
    )
