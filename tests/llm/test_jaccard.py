import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from ordermart.llm import jaccard
from ordermart.llm.links import connected_components
from ordermart.llm.signatures import prefix_signatures
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    ascii_lower,
    find_connected_components,
    generate_words,
    generate_related_texts,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def build_shingle_sets(texts):
    return [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))}
        for words in (split_words(ascii_lower(text)) for text in texts)
    ]


def brute_force(texts, percent=75):
    shingle_sets = build_shingle_sets(texts)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return {
        doc_id: (len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    }


@pytest.mark.parametrize(("percent", "class_limits"), [(75, (64, 4096)), (60, (3, 6))])
def test_similar_groups_match_brute_force(spark, percent, class_limits):
    texts = generate_related_texts(seed=percent, count=300, longest=70, vocabulary=12)
    docs = documents(spark, texts, "size", "node", "group", "component_id")
    groups_df = jaccard.similar_groups(docs, percent=percent, class_limits=class_limits)
    assert collect_by_id(groups_df, "n_shingles", "component_id") == brute_force(
        texts, percent
    )


@pytest.mark.parametrize(("percent", "class_limits"), [(75, (64, 4096)), (60, (3, 6))])
def test_similar_pairs_include_exact_and_near_duplicates(spark, percent, class_limits):
    texts = generate_related_texts(seed=percent, count=300, longest=70, vocabulary=12)
    shingle_sets = build_shingle_sets(texts)
    canonical_ids = {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    }
    exact_duplicates = [
        (doc_id, canonical_id, 1.0)
        for doc_id, canonical_id in canonical_ids.items()
        if canonical_id < doc_id
    ]
    near_duplicates = [
        (
            j,
            i,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(sorted(set(canonical_ids.values())), 2)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    docs = documents(spark, texts, "similarity", "other_doc_id")
    pairs_df = jaccard.similar_pairs(docs, percent=percent, class_limits=class_limits)
    assert exact_duplicates and near_duplicates
    assert collect_sorted_rows(pairs_df) == sort_rows(
        exact_duplicates + near_duplicates
    )


@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (40, 90)])
def test_similar_sets_share_signature_with_valid_overlap_bound(class_limits):
    rng = random.Random(1)
    base_sets = [
        set(rng.sample(range(90), size)) for size in (1, 3, 7, 15, 17, 31, 33, 64)
    ]
    token_sets = [
        (s ^ set(rng.sample(range(90), rng.randint(0, 5)))) or {0}
        for s in base_sets * 25
    ]
    doc_freq = Counter(token for tokens in token_sets for token in tokens)
    sorted_tokens = [
        sorted(tokens, key=lambda token: (doc_freq[token], token))
        for tokens in token_sets
    ]
    rows = [
        {
            "doc_id": i,
            "size": len(s),
            "shared": s,
            "holders": [doc_freq[token] for token in s],
        }
        for i, s in enumerate(sorted_tokens)
    ]
    signatures, doc_ids, _, overlap_bounds = prefix_signatures(
        pa.RecordBatch.from_pylist(rows), 75, class_limits
    )
    bounds_by_doc = defaultdict(dict)
    for signature, doc_id, overlap_bound in zip(
        signatures, doc_ids.to_pylist(), overlap_bounds
    ):
        bounds_by_doc[doc_id][signature] = overlap_bound
    for (i, a), (j, b) in combinations(enumerate(token_sets), 2):
        if 4 * len(a & b) >= 3 * len(a | b):
            shared_signatures = bounds_by_doc[i].keys() & bounds_by_doc[j].keys()
            assert max(
                min(bounds_by_doc[i][s], bounds_by_doc[j][s]) for s in shared_signatures
            ) >= len(a & b)


def test_prefix_signatures_use_single_pass_for_long_document(monkeypatch):
    calls = []

    def spy_combinations(*args):
        calls.append(args)
        return combinations(*args)

    monkeypatch.setattr("ordermart.llm.signatures.combinations", spy_combinations)
    long_doc = {
        "doc_id": 0,
        "size": 4_000,
        "shared": list(range(4_000)),
        "holders": [2] * 4_000,
    }
    signatures, *_ = prefix_signatures(
        pa.RecordBatch.from_pylist([long_doc]), 75, (64, 4096)
    )
    assert (len(signatures), len(calls)) == (1_001, 1)


def test_dedup_uses_inclusive_threshold_and_handles_edge_case_ids(spark):
    letters = "a b c d e f g h i j".split()
    rows = [
        (2**40, " ".join(letters[:8])),
        (-5, " ".join(letters[:7]).upper()),
        (7, " ".join(letters)),
        (7, " ".join(letters)),
        (7, None),
        (None, " ".join(letters)),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr("1 AS node", "*")
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (-5,),
        (7,),
        (7,),
        (7,),
    ]


def test_large_near_duplicate_group_verifies_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = jaccard._verified
    base_words = generate_words(rng, 120, vocabulary=10_000)
    texts = [
        " ".join([*base_words[: i % 120], f"edit{i}", *base_words[i % 120 :]])
        for i in range(900)
    ]

    def spy_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    groups_df = jaccard.similar_groups(documents(spark, texts))
    assert set(collect_by_id(groups_df, "component_id").values()) == {0}
    assert sum(candidate_counts) < 50 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.similar_groups(documents(spark, [])).count() == 0
    assert jaccard.similar_pairs(documents(spark, [])).count() == 0


def test_connected_components_match_reference_with_partitioned_edges(spark):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(60), 2)) for _ in range(45)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, lower long"), links_per_task=10
    )
    expected = find_connected_components(range(60), edges)
    assert collect_by_id(components_df, "lower") == {
        node: root for node, root in expected.items() if root < node
    }
