"""Change data capture between the initial source extract and the later one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from ordermart.functions.dates import month_start
from ordermart.functions.money import line_amount, coalesce_zero, total
from ordermart.operators.changes import UPDATE, changed_rows
from ordermart.operators.joins import union_all
from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart
from ordermart.sources.schemas import REEXTRACTED_TABLES, ROW_ID_COLUMNS
from ordermart.sources.tables import SourceTables, Tables, with_later_extract


def capture_source_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the rows inserted, updated or deleted in the later extract, with the changed columns.

    Each table's changes are published as `changes/<table>`, with the action and the full old and
    new rows, to feed an incremental load. Comparison is sensitive to case and whitespace.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    new_tables = with_later_extract(tables)
    changes = {
        f"changes/{name}": changed_rows(
            tables[name], new_tables[name], [ROW_ID_COLUMNS[name]]
        )
        for name in REEXTRACTED_TABLES
    }
    written = run_concurrently(
        spark, *(partial(mart.write, *table) for table in changes.items())
    )
    mart.commit(dict(zip(changes, written)))

    def summarize_changes(name: str) -> DataFrame:
        diff_exprs = (
            f"if(old.{c} <=> new.{c}, NULL, '{c}')"
            for c in sorted(tables[name].columns)
        )
        changed_columns_sql = f"concat_ws(',', {', '.join(diff_exprs)})"
        return mart.read(f"changes/{name}").selectExpr(
            f"'{name}' AS table_name",
            f"coalesce(new, old).{ROW_ID_COLUMNS[name]} AS row_id",
            "action",
            f"if(action = '{UPDATE}', {changed_columns_sql}, NULL) AS changed_columns",
        )

    return union_all(map(summarize_changes, REEXTRACTED_TABLES))


def restate_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly sales between the initial and later extracts.

    `amount_after = amount_before + added + moved_in - deleted - moved_out + corrected`, where moved
    lines changed month and corrections apply to lines that did not. Undated lines are grouped under
    a null month.
    """
    tables = SourceTables(spark, source)
    before = _sales_snapshot(tables, "old")
    after = _sales_snapshot(with_later_extract(tables), "new")
    same_month_sql = (
        "old IS NOT NULL AND new IS NOT NULL AND old.order_month <=> new.order_month"
    )
    unpivoted = before.join(after, "order_item_id", "full").selectExpr(
        "stack(2, false, old, true, new) AS (is_after, side)",
        "old IS NULL OR new IS NULL AS is_alone",
        f"{same_month_sql} AS stays",
    )
    is_after = col("is_after")
    is_unmatched = col("is_alone")
    amount = col("side.amount")
    month_changed = ~is_unmatched & ~col("stays")
    amounts = {
        "amount_before": when(~is_after, amount),
        "added": when(is_after & is_unmatched, amount),
        "deleted": when(~is_after & is_unmatched, amount),
        "moved_in": when(is_after & month_changed, amount),
        "moved_out": when(~is_after & month_changed, amount),
        "corrected": when(col("stays"), when(is_after, amount).otherwise(-amount)),
        "amount_after": when(is_after, amount),
    }
    return (
        unpivoted.filter("side IS NOT NULL")
        .groupBy("side.order_month")
        .agg(
            count_if(~is_after).alias("items_before"),
            count_if(is_after).alias("items_after"),
            *(total(value).alias(name) for name, value in amounts.items()),
        )
    )


def _sales_snapshot(tables: Tables, alias: str) -> DataFrame:
    lines = tables["order_items"].join(tables["customer_orders"], "order_id", "left")
    month = month_start("date_order_placed")
    amount = coalesce_zero(line_amount())
    sale = struct(month.alias("order_month"), amount.alias("amount"))
    return lines.select("order_item_id", sale.alias(alias))
