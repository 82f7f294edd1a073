"""Source data profiling: unknown codes, text column statistics and heavy-hitter keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, expr, lit

from ordermart.functions.text import normalize_code
from ordermart.operators.joins import union_all
from ordermart.operators.sizing import broadcast_if_small
from ordermart.sources.tables import SourceTables

# Maps each code set to the table whose `<code set>_code` column references it.
CODED_TABLES = {
    "product_type": "products",
    "order_status": "customer_orders",
    "order_item_status": "order_items",
    "invoice_status": "invoices",
    "payment_method": "customer_payment_methods",
}
PROFILED_TABLES = ("customers", "products", "customer_orders", "shipments")
JOIN_KEYS = {
    "order_items": ("product_id", "order_id"),
    "customer_orders": ("customer_id",),
}


def find_unknown_codes(spark: SparkSession, source: str) -> DataFrame:
    """List source codes with no exact match in `ref_codes`, and the code each resolves to, if any.

    A code that resolves differs only in case or padding and is loaded correctly. The others become
    null in the mart, so either the source or the reference table needs fixing.
    """
    tables = SourceTables(spark, source)
    source_codes = union_all(
        tables[name].selectExpr(
            f"'{code_set}' AS code_set", f"{code_set}_code AS stored_value"
        )
        for code_set, name in CODED_TABLES.items()
    )

    def get_ref_codes(join_key: str) -> DataFrame:
        return broadcast_if_small(tables["ref_codes"].withColumn(join_key, col("code")))

    return (
        source_codes.dropna()
        .groupBy("code_set", "stored_value")
        .count()
        .join(get_ref_codes("stored_value"), ["code_set", "stored_value"], "left_anti")
        .withColumn("spelling", normalize_code("stored_value"))
        .join(get_ref_codes("spelling"), ["code_set", "spelling"], "left")
        .selectExpr(
            "code_set", "stored_value", "count AS row_count", "code AS resolves_to"
        )
    )


def profile_text_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile text columns to help choose the mart's lengths, defaults and not-null constraints.

    For each column, counts null, blank, non-ASCII and distinct values, plus the frequency of the
    most common value, which helps detect placeholders. All statistics are exact.
    """
    tables = SourceTables(spark, source)

    def unpivot_text_columns(table_name: str) -> DataFrame:
        columns = [
            column for column, dtype in tables[table_name].dtypes if dtype == "string"
        ]
        values = (
            tables[table_name]
            .unpivot([], columns, "column_name", "value")
            .withColumn("n", lit(1))
        )
        # Zero-count rows ensure that the columns of an empty table still appear in the profile.
        zero_counts = spark.range(1).select(
            explode(lit(columns)).alias("column_name"), lit(0).alias("n")
        )
        return union_all([values, zero_counts]).withColumn(
            "table_name", lit(table_name)
        )

    value_counts = (
        union_all(map(unpivot_text_columns, PROFILED_TABLES))
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("n").alias("n"))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(if(value IS NULL, n, 0)) AS null_rows"),
        expr("sum(if(rtrim(value) = '', n, 0)) AS blank_rows"),
        expr("sum(if(octet_length(value) > length(value), n, 0)) AS non_ascii_rows"),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        expr("max(if(value IS NULL, 0, n)) AS top_value_rows"),
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find product, order and customer keys that account for at least `share` of a table's rows.

    The first scan builds a fixed-size frequent-items sketch, which may have false positives but no
    false negatives. The second counts only those candidates, so the long tail is never shuffled.
    """
    tables = SourceTables(spark, source)

    def count_candidate_keys(table_name: str) -> DataFrame:
        columns = list(JOIN_KEYS[table_name])
        candidates = tables[table_name].freqItems(columns, support=share / 2).first()
        candidate_cols = [
            expr(f"if({column} IN ({_listed(keys)}), {column}, NULL) AS {column}")
            for column, keys in zip(columns, candidates)
        ]
        return (
            tables[table_name]
            .unpivot([], candidate_cols, "column", "key_value")
            .dropna()
            .groupBy(
                concat(lit(f"{table_name}."), "column").alias("key_column"), "key_value"
            )
            .agg(count("*").alias("estimated_rows"))
            .withColumn("table_rows", tables[table_name].select(count("*")).scalar())
        )

    key_counts = union_all(map(count_candidate_keys, JOIN_KEYS))
    return key_counts.filter(col("estimated_rows") / col("table_rows") >= share)


def _listed(ids: list[int | None]) -> str:
    """Format ids for a SQL IN list, always including NULL so the list is never empty."""
    return ", ".join(["NULL", *(str(value) for value in ids if value is not None)])
