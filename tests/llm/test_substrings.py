import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import substrings
from ordermart.llm.arrays import lengths_to_offsets
from ordermart.llm.fm_index import NO_SOURCE, FMIndex, WaveletTree
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_words,
    generate_related_texts,
    split_words,
)
from tests.support import collect_sorted_rows

PASSAGES = st.lists(st.text("aaabbc", min_size=1, max_size=14), min_size=1, max_size=6)


def brute_force(texts, window):
    seen, result = set(), {}
    for doc_id, text in enumerate(texts):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id] = (
            len(words),
            len(removed_positions),
            None if text is None else deduped_text,
        )
        seen.update(ngrams)
    return result


def encode_passages(passages):
    symbols = np.array([" abc".index(letter) for letter in "".join(passages)])
    return symbols, lengths_to_offsets([len(passage) for passage in passages])


def test_wavelet_tree_matches_linear_scan_and_is_smaller_than_fixed_width_encoding():
    rng = np.random.default_rng(1)
    sequence = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    tree = WaveletTree(sequence)
    symbols = rng.integers(sequence.max() + 1, size=500)
    positions = rng.integers(20_001, size=500)
    expected = [
        (sequence[:pos] == symbol).sum() for symbol, pos in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions[None]).tolist() == [expected]
    n_bits = sum(8 * words.nbytes for words, _, _ in tree._levels)
    assert n_bits < 0.7 * len(sequence) * np.log2(sequence.max())


@settings(deadline=None, max_examples=200, database=None)
@given(PASSAGES, PASSAGES, st.integers(1, 9), st.integers(0, 7))
def test_matching_statistics_match_brute_force(
    corpus, queries, max_length, source_cutoff
):
    corpus = [*corpus, "abc"]
    index = FMIndex(*encode_passages(corpus), np.arange(len(corpus)), max_length)
    actual = index.matching_statistics(
        *encode_passages(queries), np.full(len(queries), source_cutoff)
    )

    def find_longest_match(suffix):
        matches = (
            (length, source)
            for length in range(min(max_length, len(suffix)), 0, -1)
            for source, passage in enumerate(corpus[:source_cutoff])
            if suffix[:length] in passage
        )
        return next(matches, (0, NO_SOURCE))

    assert list(zip(*actual)) == [
        find_longest_match(query[start:])
        for query in queries
        for start in range(len(query))
    ]


@pytest.mark.parametrize(
    ("window", "crowded", "shard_words"),
    [(50, 1_000, 250_000), (50, 2, 3_000), (7, 5, 500)],
)
def test_span_removal_matches_brute_force(spark, window, crowded, shard_words):
    texts = generate_related_texts(seed=crowded, count=120, longest=180, vocabulary=30)
    docs_df = documents(spark, texts, "places", "rest", "start", "n_words")
    spans_df = substrings.repeated_spans(docs_df, window, crowded, shard_words)
    deduped_df = substrings.remove_spans(docs_df, spans_df, single_blanks=True)
    assert collect_by_id(deduped_df, "n_words", "n_removed", "text") == brute_force(
        texts, window
    )


def test_line_shared_by_all_documents_does_not_cause_shard_skew(spark, monkeypatch):
    rng = random.Random(1)
    anchor_counts = []
    original_search = substrings._RepeatFinder.search
    shared_line = generate_words(rng, 40)
    texts = [
        " ".join(
            generate_words(rng, 60, 10**6)
            + shared_line
            + generate_words(rng, 60, 10**6)
        )
        for _ in range(200)
    ]

    def search_spy(finder, passages):
        anchor_counts.extend(
            count for _, count in passages.groupBy("anchor").count().collect()
        )
        return original_search(finder, passages)

    monkeypatch.setattr(substrings._RepeatFinder, "search", search_spy)
    assert substrings.repeated_spans(documents(spark, texts), crowded=20).count() == 0
    assert max(anchor_counts, default=0) <= 20


def test_remove_repeats_preserves_whitespace_extra_columns_and_edge_case_rows(spark):
    rows = [
        (-1, "a b c"),
        (2, " x\ty a b\nc\n\nz\n"),
        (3, "a b c d"),
        (3, "a b c d"),
        (4, "A b c\n"),
        (5, None),
        (None, "a b c"),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "7 AS `a.b`", "*", "8 AS rest"
    )
    deduped_df = substrings.remove_repeats(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (None, "a b c"),
        (-1, "a b c"),
        (2, " x\ty\n\nz"),
        (3, "d"),
        (3, "d"),
        *rows[4:6],
    ]
    assert collect_sorted_rows(deduped_df, "*") == [(7, *row, 8) for row in expected]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_corpus_without_full_window_has_no_spans(spark, texts):
    assert substrings.repeated_spans(documents(spark, texts)).count() == 0


def test_remove_spans_preserves_different_text_with_same_id_and_adjacent_row(spark):
    passage = "x y z " * 20
    unrelated_text = " ".join(f"u{n}" for n in range(70))
    rows = [
        (1, passage),
        (2, passage),
        (2, "a short one"),
        (3, unrelated_text),
        (2, None),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    deduped_df = substrings.remove_spans(docs_df, substrings.repeated_spans(docs_df))
    counts = collect_sorted_rows(deduped_df, "doc_id", "n_words", "n_removed")
    assert counts == [(1, 60, 0), (2, 0, 0), (2, 3, 0), (2, 60, 60), (3, 70, 0)]
