"""Write-audit-publish workflow for the star schema tables."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from ordermart.functions.dates import month_label
from ordermart.model import ORDERS, StarTable
from ordermart.operators.constraints import conform_to_schema, find_violations
from ordermart.operators.keys import key_report, with_surrogate_key
from ordermart.operators.sizing import get_shuffle_partitions
from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart, Written

KEY_REPORT_TABLE = "quality/star_keys"


class KeyIntegrityError(Exception):
    """A primary key is null or duplicated, or a fact foreign key would be orphaned or incorrect."""


def write_with_surrogate_keys(mart: Mart, table: StarTable, rows: DataFrame) -> Written:
    """Conform rows to the table's schema and write them with new surrogate keys."""
    conformed = conform_to_schema(rows, table.fields)
    keyed = with_surrogate_key(
        conformed, table.key, table.business_key, table.first_key
    )
    return (
        write_by_month(mart, keyed)
        if table == ORDERS
        else mart.write(table.name, keyed)
    )


def write_by_month(mart: Mart, fact: DataFrame) -> Written:
    """Write fact rows partitioned by order month, so months can be read and replaced separately."""
    return mart.write(ORDERS.name, fact, month_label("date_order_placed"))


def validate_and_publish(
    mart: Mart,
    written: Mapping[StarTable, Written],
    markers: Mapping[str, Any] | None = None,
) -> None:
    """Publish the written tables in one commit if they pass the key integrity checks.

    Rows that violate other constraints are still published, and reported in `quality/<table>`. If
    the fact table is included, the report on all keys is saved to `quality/star_keys`.
    """
    tables = {table: mart.read(output) for table, output in written.items()}
    checks = [partial(_check_keys, mart, tables)]
    for table, rows in tables.items():
        if table.has_rules:
            checks.append(partial(_write_violations, mart, table, rows))
    changes = {table.name: output for table, output in written.items()}
    for reports in run_concurrently(mart.spark, *checks):
        changes.update(reports)
    mart.commit(changes, marks=markers)


def _write_violations(
    mart: Mart, table: StarTable, rows: DataFrame
) -> dict[str, Written]:
    report_name = f"quality/{table.label}"
    violations = find_violations(rows, table.fields, [table.key, *table.business_key])
    return {report_name: mart.write(report_name, violations)}


def _check_keys(
    mart: Mart, tables: Mapping[StarTable, DataFrame]
) -> dict[str, Written]:
    primary_keys = {
        table.label: rows.select(table.key) for table, rows in tables.items()
    }
    if ORDERS not in tables:
        raise_on_key_violations(key_report(primary_keys))
        return {}
    foreign_key_exprs = [
        f"{table.key} AS {table.label}" for table in tables if table != ORDERS
    ]
    # Each task shuffles every key block it reads, so coalesce the many small files into fewer tasks.
    foreign_keys = (
        tables[ORDERS]
        .selectExpr(*foreign_key_exprs)
        .coalesce(get_shuffle_partitions(mart.spark))
    )
    report = mart.write(KEY_REPORT_TABLE, key_report(primary_keys, foreign_keys))
    raise_on_key_violations(mart.read(report))
    return {KEY_REPORT_TABLE: report}


def raise_on_key_violations(report: DataFrame) -> None:
    """Raise if a `key_report` (one row per table) shows null, duplicate or orphan keys."""
    violations = report.filter("bad_keys > 0 OR orphan_keys > 0").collect()
    messages = [
        f"{row.table_name} has {row.bad_keys} null or repeated keys "
        f"and lacks {row.orphan_keys} that the fact uses"
        for row in violations
    ]
    if messages:
        raise KeyIntegrityError("; ".join(messages))
