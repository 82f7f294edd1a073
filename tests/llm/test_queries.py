"""Test the queries and the corpus pipeline on the sample tables."""

import random

import duckdb
import pytest

import corpus_pipeline
from ordermart.llm import bpe, queries, statements
from ordermart.llm.corpus import read_table
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_words
from tests.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "name", ["ngram_jaccard_join", "substring_dedup", "embedding_dedup", "top_k_search"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    source_dir = data_dir / "sf0.001"
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{source_dir / table}.parquet'")
        expected = conn.sql(getattr(statements, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, str(source_dir))
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall()) != []


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_is_accurate_on_both_classes_of_holdout_set(
    spark, data_dir, query, label
):
    source_dir = str(data_dir / "sf0.1")
    labels_df = read_table(spark, source_dir, "labels")
    predictions_df = (
        query(spark, source_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.02
    assert positive_rates[1] > 0.9


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [" ".join(generate_words(rng, 120, 5_000)) for _ in range(60)]
    unique_text = " ".join(generate_words(rng, 200, 5_000))
    # The toxic terms are synthetic.
    toxic_texts = [
        " ".join([*generate_words(rng, 50, 5_000), "blorg", "grubnik", "blorg"])
        for _ in range(12)
    ]
    texts = [
        *clean_texts,
        f"{clean_texts[0]} again",
        f"{clean_texts[1]}\n{unique_text}",
        None,
        "",
        *toxic_texts,
    ]
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars long"
    )
    docs_df.selectExpr("*", "1 AS score", "2 AS size").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id >= 64) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_rows = collect_sorted_rows(
        bpe.decode(tokens_df, queries.standard_vocabulary()), "doc_id", "text"
    )
    assert dict(decoded_rows) == {
        **dict(enumerate(clean_texts)),
        61: unique_text,
        62: "",
        63: "",
    }
    n_words = sum(len(text.split()) for _, text in decoded_rows)
    assert n_words == pytest.approx(1.5 * (60 * 120 + 200), abs=100)


def test_stages_handle_empty_input(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    empty_df = read_table(spark, source_dir, "documents").limit(0)
    results = [
        stage(spark, empty_df, source_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == [0] * 5
    assert [result.dtypes for result in results[:-1]] == [empty_df.dtypes] * 4
