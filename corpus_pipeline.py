"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input schema, so extra columns pass through. Null and empty texts are
never rejected. Identical rows are kept or dropped together, rows with a null id are never treated
as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from ordermart.llm import bpe, jaccard, mixing, queries, substrings, toxicity
from ordermart.llm.corpus import read_table
from ordermart.llm.tasks import store
from ordermart.sources.storage import release


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's labelled documents."""
    model = queries.toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.DECISION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document. A document may end up empty."""
    deduplicated = substrings.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mixture, keeping its id."""
    return mixing.apply_mixture(
        docs, queries.standard_mixture(mixing.measure_documents(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token `ids`, with digests of the ids and of the decoded text."""
    decoded = bpe.round_trip(docs, queries.standard_vocabulary())
    return decoded.select("doc_id", *queries.token_digests(), "ids")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixture", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, writing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous)
    return docs
