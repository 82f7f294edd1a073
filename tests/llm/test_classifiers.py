import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import quality, toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
)
from tests.support import collect_sorted_rows

# Made-up words used as synthetic insults.
INSULTS = ["grubnik", "snarfle", "blorg"]


def create_labels_df(spark, label_col, values):
    rows = [*enumerate(values), (0, None), (None, 1), (10**9, 1)]
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        insults = rng.choices(INSULTS, k=3) if doc_id % 6 == 0 else []
        texts.append(
            " ".join(generate_words(rng, 40) + insults + generate_words(rng, 40))
        )
    duplicates = ["harmless bystander " + " ".join(INSULTS)] * 20
    labels = create_labels_df(
        spark, "toxic", [int(doc_id % 6 == 0) for doc_id in range(600)] + [1] * 20
    )
    return toxicity.fit_toxicity(
        documents(spark, texts + duplicates, "positive", "lot"), labels
    )


def generate_sentence(rng):
    return " ".join(generate_words(rng, rng.randint(5, 30))).capitalize() + "."


def generate_junk_text(rng):
    return " | ".join(generate_words(rng, rng.randint(5, 30))).upper()


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(2)
    labels = [int(doc_id % 4 > 0) for doc_id in range(400)]
    texts = [
        "\n".join(
            (generate_sentence if label else generate_junk_text)(rng)
            for _ in range(rng.randint(1, 6))
        )
        for label in labels
    ]
    docs = documents(spark, texts, "quality", "line")
    return quality.fit_quality(docs, create_labels_df(spark, "quality", labels))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=25))
def test_maximal_segments_match_recursive_definition(scores):
    def find_segments(low, high):
        spans = [
            (sum(scores[a:b]), a - b, a, b)
            for b in range(high + 1)
            for a in range(low, b)
        ]
        total, _, start, end = max(spans, default=(0, 0, 0, 0))
        if total <= 0:
            return []
        return [
            *find_segments(low, start),
            (start, end, total),
            *find_segments(end, high),
        ]

    hit_positions = [pos for pos, score in enumerate(scores) if score > 0]
    actual = toxicity.maximal_segments(
        hit_positions, [scores[pos] for pos in hit_positions], background=-1
    )
    assert actual == find_segments(0, len(scores))


def test_extracts_all_toxic_passages_from_long_document(spark, toxicity_model):
    filler = " ".join(generate_words(random.Random(3), 50_000))
    texts = [
        f"{filler} Grubnik, you SNARFLE! {filler} blorg blorg",
        filler,
        "harmless bystander",
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS, "score"), toxicity_model
    )
    actual = collect_by_id(scored_df, "score", "passages")
    score, passages = actual.pop(0)
    assert score > 0.99
    spans = [
        (passage.first_word, passage.n_words, passage.text) for passage in passages
    ]
    assert spans == [(50_000, 3, "Grubnik, you SNARFLE"), (100_003, 2, "blorg blorg")]
    assert list(actual.values()) == [(0.0, [])] * (2 + len(EDGE_CASE_TEXTS))


def test_toxicity_is_case_insensitive_for_non_ascii_text(spark):
    rng = random.Random(4)
    # The non-ASCII insult is a made-up word.
    texts = [
        " ".join(generate_words(rng, 60) + ["ёжüрк"] * 2 * (doc_id < 20))
        for doc_id in range(100)
    ]
    labels = create_labels_df(
        spark, "toxic", [int(doc_id < 20) for doc_id in range(100)]
    )
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    # Lowercasing the first word increases its byte length, which must not shift passage offsets.
    result = toxicity.score_toxicity(
        documents(spark, ["İİİ w1 ЁЖÜРК, Ёжüрк! w2"]), model
    ).first()
    assert result.score > 0.99
    assert [(p.first_word, p.text) for p in result.passages] == [(2, "ЁЖÜРК, Ёжüрк")]


def test_drop_toxic_preserves_non_toxic_rows(spark, toxicity_model):
    rows = [(None, "w1"), (1, None), (2, "w2"), (2, "w2"), (3, "blorg grubnik")]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "9 AS score", "8 AS `a.b`"
    )
    filtered_df = toxicity.drop_toxic(docs, toxicity_model, 0.7)
    assert collect_sorted_rows(filtered_df, "*") == [(*row, 9, 8) for row in rows[:4]]


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_line_marginals_match_exhaustive_enumeration(coupling):
    log_odds = np.random.default_rng(1).normal(size=11) * 2
    offsets = np.array([0, 1, 1, 8, 11])
    expected = []
    for start, end in pairwise(offsets):
        labels = np.array(list(product([0, 1], repeat=end - start)))
        agreements = (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
        weights = np.exp(labels @ log_odds[start:end] + coupling * agreements)
        expected += list(weights @ labels / weights.sum())
    assert quality.line_marginals(log_odds, coupling, offsets) == pytest.approx(
        expected
    )


def test_quality_score_is_fraction_of_good_text_in_document(spark, quality_model):
    rng = random.Random(4)
    good_text, junk_text = (
        "\n".join(generate_line(rng) for _ in range(2_000))
        for generate_line in (generate_sentence, generate_junk_text)
    )
    texts = [
        f"{good_text}\n\n{junk_text}",
        generate_sentence(rng),
        generate_junk_text(rng),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = quality.score_quality(documents(spark, texts, "score"), quality_model)
    actual = collect_by_id(scored_df, "score", "bad_lines")
    assert actual[0][0] == pytest.approx(len(good_text) / len(texts[0]), abs=0.02)
    assert len(set(actual[0][1]) ^ set(range(2_001, 4_001))) <= 2
    assert actual[1][0] > 0.9 > 0.1 > actual[2][0]
    assert actual[3] == actual[4] == actual[5] == (0.0, [])
    assert all(0 <= score <= 1 for score, _ in actual.values())


def test_scoring_handles_empty_labels_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(1, "blorg"), (1, "blorg"), (None, None)], DOCUMENT_SCHEMA
    )
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for fit_fn, score_fn, default_score in (
        (toxicity.fit_toxicity, toxicity.score_toxicity, 0.0),
        (quality.fit_quality, quality.score_quality, 0.5),
    ):
        model = fit_fn(docs, labels)
        assert collect_sorted_rows(score_fn(docs, model), "doc_id", "score") == [
            (None, 0),
            *[(1, default_score)] * 2,
        ]
        assert score_fn(documents(spark, []), model).count() == 0
