"""Run each corpus operator with its production settings on the full tables in a source directory.

The tables are `documents` (doc_id, text, source, ...), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding, label).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    floor,
    length,
    lit,
    sha2,
    transform,
)

from ordermart.llm import bpe, jaccard, licenses, mixing, quality, substrings, toxicity
from ordermart.llm.corpus import read_table
from ordermart.llm.grid_join import near_duplicate_vectors
from ordermart.llm.kd_search import top_k
from ordermart.llm.perplexity import score_documents
from ordermart.llm.pitman_yor import fit_language_model
from ordermart.llm.vectors import is_finite

DECISION_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
# Templates that match any mention of the three most common licences by name.
BASE_TEMPLATES = ("mit-name", "apache-name", "gpl-name")


def ngram_jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return jaccard.similar_groups(read_table(spark, source, "documents"))


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and hash the remaining text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    deduped = substrings.remove_spans(
        docs, substrings.repeated_spans(docs), single_blanks=True
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity and extract its toxic passages. A third is held out."""
    docs = read_table(spark, source, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, source))
    return _with_predictions(scored, _in_fold(1, of=3), "passages")


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with its licences, and locate mentions of MIT, Apache or GPL."""
    scanned = licenses.find_licenses(read_table(spark, source, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(*BASE_TEMPLATES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    vocabulary = standard_vocabulary(tokenizer_dir)
    decoded = bpe.round_trip(read_table(spark, source, "documents"), vocabulary)
    return decoded.select("doc_id", *token_digests())


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a Pitman-Yor model of the corpus. A tenth is held out."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(0, of=10)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster same-label vectors at a cosine threshold of 0.98, and flag one per cluster to keep."""
    clusters = near_duplicate_vectors(
        read_table(spark, source, "embeddings"), least_cosine=0.98
    )
    return clusters.withColumn("kept", expr("vec_id = component_id"))


def top_k_search(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 inner products for each id divisible by 20, on vectors quantised to 1/64."""
    quantised = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = read_table(spark, source, "embeddings").filter(is_finite("embedding"))
    vectors = vectors.select("vec_id", quantised.alias("embedding"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    sizes = mixing.measure_documents(read_table(spark, source, "documents"))
    return mixing.with_sampled_word_counts(sizes, standard_mixture(sizes))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality and list its bad lines. A quarter is held out."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    model = quality.fit_quality(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    return _with_predictions(quality.score_quality(docs, model), held_out, "bad_lines")


def toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the source's labels, excluding the held-out third."""
    labels = read_table(spark, source, "labels").filter(~_in_fold(1, of=3))
    return toxicity.fit_toxicity(read_table(spark, source, "documents"), labels)


def standard_mixture(sizes: DataFrame) -> DataFrame:
    """Plan a mixture with cyclic source weights (3, 1, 2), a 150% word budget and a 2-epoch cap."""
    weights = mixing.cyclic_weights(sizes, (3, 1, 2))
    return mixing.plan_mixture(sizes, weights, budget=1.5, max_epochs=2)


def standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 digests of the token ids and decoded text."""
    return [
        (length("ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    ]


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo `of` equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_predictions(
    scored: DataFrame, held_out: Column, detail_col: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, detail_col
    )
