"""Helpers for reading, deduplicating and sampling corpus tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from ordermart.llm.tasks import text_bytes


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` under `source`."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` as binary, and a `rest` struct of all columns except `text`.

    Nesting the columns in a struct avoids name collisions.
    """
    rest = struct("*").dropFields("text").alias("rest")
    return docs.select("doc_id", col("text").cast("binary"), rest)


def unpack_documents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `pack_documents`, returning `columns` in the given order."""
    text = col("text").cast("string")
    return df.select(
        *((text if c == "text" else col("rest")[c]).alias(c) for c in columns)
    )


def has_duplicate_ids(df: DataFrame, key: str) -> bool:
    """Return whether any non-null key is duplicated. Only the key column is scanned."""
    return df.select(key).dropna().groupBy(key).count().filter("count > 1").count() > 0


def deduplicate_by_id(df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """Return one row per non-null key, with the key cast to long and the value columns.

    Among duplicates, the row with the greatest values is kept. The value columns are shuffled only
    if a scan of the key column finds duplicates.
    """
    keyed = df.select(col(key).cast("long"), *value_cols).filter(col(key).isNotNull())
    if not has_duplicate_ids(keyed, key):
        return keyed
    return (
        keyed.groupBy(key)
        .agg(F.max(struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample up to `max_docs` labelled documents, returning `lot`, `text` and boolean `positive`.

    The sample takes the lowest values of `lot`, a hash of the id. Null labels and ids are ignored,
    and an id with several labels takes the highest. The limit keeps the set of ids small enough to
    broadcast.
    """
    sampled = (
        labels.select("doc_id", (col(label_col).cast("int") > 0).alias("positive"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("positive").alias("positive"))
        .withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_docs)
    )
    return (
        docs.select("doc_id", text_bytes())
        .join(broadcast(sampled), "doc_id")
        .drop("doc_id")
    )
