"""Collapse duplicate rows into counts, and expand counts back into rows.

Adaptive query execution detects skew by size in bytes, and exact duplicates compress to almost
nothing. Large groups of duplicates must therefore be collapsed to one row before a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from ordermart.operators.sizing import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame, hot: bool = True) -> DataFrame:
    """Add `copies`, the number of identical input rows that each output row represents.

    Collapsing duplicates needs a shuffle, so it is only done if `hot` indicates there may be many.
    """
    if not hot:
        return df.selectExpr("*", "1L AS copies")
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def repeat_rows(df: DataFrame, count_col: str, hot: bool) -> DataFrame:
    """Repeat each row `count_col` times (must be at least 1), numbering the copies in `copy_no`.

    Rows are exploded in chunks to bound the array size. Set `hot` if a single count may be too
    large for one task, to repartition the chunks first.
    """
    chunks = df.withColumn(
        "_from", explode(sequence(lit(1), count_col, lit(COPIES_PER_CHUNK)))
    )
    if hot:
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), xxhash64(*chunks.columns)
        )
    chunk_end = least(col("_from") + (COPIES_PER_CHUNK - 1), count_col)
    return chunks.withColumn("copy_no", explode(sequence("_from", chunk_end))).drop(
        "_from", count_col
    )
