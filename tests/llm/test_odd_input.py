"""Test every query and pipeline stage on tables that combine many edge-case rows and columns."""

import math
import random

import pytest

import corpus_pipeline
from ordermart.llm import queries
from ordermart.llm.corpus import read_table
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_words
from tests.support import collect_sorted_rows

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """
    a b anchor block bucket col copies count epochs group held_out holder ids kind last_lot length
    lot lower matches n_words node places positive rank rest row score seed shard size start target
    their_source weight words
""".split()
OTHER_COLUMNS = [
    *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
    "1 AS `dotted.name`",
    "2 AS `quoted``name`",
    "map('k', array(1)) AS nested",
    "timestamp'2016-03-13 10:30:00Z' AS fetched_at",
    "1.50 AS price",
]
PER_ROW_JOBS = """
    substring_dedup toxicity_scores license_scan bpe_round_trip language_model_scores
    source_mixture quality_scores
""".split()
PER_ID_JOBS = ["ngram_jaccard_join"]
VECTOR_JOBS = ["embedding_dedup", "top_k_search"]


def make_edge_case_documents():
    rng = random.Random(1)
    long_text = " ".join(generate_words(rng, 300_000, 5_000))
    # The toxic terms are synthetic.
    toxic_texts = [
        " ".join([*generate_words(rng, 40), "blorg", "grubnik", "blorg"])
        for _ in range(10)
    ]
    texts = [
        *toxic_texts,
        *(" ".join(generate_words(rng, 80)) for _ in range(30)),
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} x",
    ]
    rows = [
        (doc_id, text, None, ("web", "", None)[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[12], rows[12], (13, "another text", "en", "web", 12), (None,) * 5]
    return rows + [
        (doc_id, texts[14], "en", "web", 1) for doc_id in (None, -(2**63), 2**63 - 1)
    ]


def make_edge_case_vectors():
    vectors = [[1.0, 2.0]] * 3 + [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf],
    ]
    vectors += [[3e38, -3e38], [1e-40, 2e-40], [1.0, 2.0, 3.0]]
    rows = [(20 * i, vector, 1) for i, vector in enumerate(vectors)]
    return [*rows, rows[0], (1, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the `odd` (edge-case) and `empty` sources with matching schemas; return their root."""
    labels = [(doc_id, doc_id % 2, int(doc_id < 10)) for doc_id in range(54)]
    labels += [labels[0], (None, 1, 1), (20, None, None), (999, 1, 1)]
    tables = {
        "documents": (
            make_edge_case_documents(),
            f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "embeddings": (
            make_edge_case_vectors(),
            "vec_id long, embedding array<float>, label int",
        ),
    }
    root = tmp_path_factory.mktemp("corpora")
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema).selectExpr(*OTHER_COLUMNS, "*")
        df.write.parquet(f"{root}/odd/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


@pytest.mark.parametrize("name", PER_ROW_JOBS + PER_ID_JOBS)
def test_query_returns_one_row_per_document(spark, folder, name):
    ids_df = read_table(spark, f"{folder}/odd", "documents").select("doc_id")
    result = getattr(queries, name)(spark, f"{folder}/odd").collect()
    expected = (
        ids_df if name in PER_ROW_JOBS else ids_df.dropna().distinct()
    ).collect()
    assert sorted(str(row.doc_id) for row in result) == sorted(
        str(row.doc_id) for row in expected
    )
    assert all(math.isfinite(row.asDict().get("score", 0)) for row in result)


def test_embedding_dedup_links_only_valid_vectors_with_same_label(spark, folder):
    components_df = queries.embedding_dedup(spark, f"{folder}/odd")
    assert components_df.count() == 13
    linked_rows = collect_sorted_rows(
        components_df.filter("n_links > 0"), "vec_id", "n_links", "component_id"
    )
    assert linked_rows == [(0, 3, 0), (20, 3, 0), (40, 3, 0), (200, 3, 0)]


def test_top_k_search_returns_all_finite_vectors_when_fewer_than_k(spark, folder):
    finite_ids = [0, 1, 20, 40, 80, 100, 180, 200, 220]
    actual = collect_sorted_rows(
        queries.top_k_search(spark, f"{folder}/odd"), "query_id", "vec_id"
    )
    assert actual == [
        (query_id, vec_id)
        for query_id in finite_ids
        for vec_id in finite_ids
        if query_id not in (1, vec_id)
    ]


@pytest.mark.parametrize("name", PER_ROW_JOBS + PER_ID_JOBS + VECTOR_JOBS)
def test_query_returns_no_rows_for_empty_tables(spark, folder, name):
    assert getattr(queries, name)(spark, f"{folder}/empty").collect() == []


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_passthrough_columns(spark, folder, name):
    docs_df = read_table(spark, f"{folder}/odd", "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, f"{folder}/odd")
    assert result_df.dtypes == docs_df.dtypes
    passthrough_values = [row[: len(OTHER_COLUMNS)] for row in result_df.collect()]
    assert len(passthrough_values) >= 30
    assert passthrough_values == [docs_df.first()[: len(OTHER_COLUMNS)]] * len(
        passthrough_values
    )
