"""Repair an SCD2 dimension that has duplicate versions or multiple current rows per member."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct

from ordermart.functions.dates import timestamp_literal
from ordermart.history.feeds import Feed
from ordermart.operators.joins import lookup
from ordermart.operators.keys import key_report
from ordermart.operators.ordering import label_runs
from ordermart.operators.sizing import has_hot_key
from ordermart.plans.publishing import raise_on_key_violations
from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart
from ordermart.sources.storage import materialize


def repair_history(mart: Mart, feed: Feed, versions: DataFrame) -> DataFrame:
    """Deduplicate consecutive identical versions, keeping the first, and return the key mapping.

    `versions` must contain the surrogate key, the business key, the attributes and `start_date`.
    The deduplicated versions are published as `repaired/<dimension>`. The mapping from each old key
    to its `kept_key` is published as `repaired/<dimension>_keys`, for use with `remap_fact_keys`.
    """
    key, policy = feed.dimension.key, feed.policy
    runs = label_runs(
        versions.select(key, policy.key, *policy.columns, "start_date"),
        key=[policy.key],
        order=["start_date", key],
        value=struct(*policy.columns),
        hot=has_hot_key(versions, policy.key),
    )
    kept_key = col("run_start")[key]
    repair_columns = {
        "kept_key": kept_key,
        "is_current": (kept_key == col(key)) & isnull("next_run_start"),
        "end_date": coalesce(
            "next_run_start.start_date", timestamp_literal(policy.open_end)
        ),
    }
    annotated = materialize(
        runs.withColumns(repair_columns).drop("run_start", "next_run_start")
    )
    deduplicated = annotated.filter(col(key) == col("kept_key")).selectExpr(
        key,
        policy.key,
        "int(run_no) AS version_no",
        *policy.columns,
        "is_current",
        "start_date",
        "end_date",
    )

    name = feed.dimension.companion("repaired")
    repaired, key_map = run_concurrently(
        mart.spark,
        lambda: mart.write(name, deduplicated),
        lambda: mart.write(f"{name}_keys", annotated.select(key, "kept_key")),
    )
    mart.commit({name: repaired, f"{name}_keys": key_map})
    return annotated.select(key, policy.key, *repair_columns)


def repair_dimension_and_fact(mart: Mart, feed: Feed, fact_name: str) -> DataFrame:
    """Repair the dimension, remap a fact table to the retained keys, and return the fact table.

    Both tables are published in one commit, and only if the referential integrity check passes.
    """
    dim = feed.dimension
    repair_history(mart, feed, mart.read(dim.name))
    repaired = dim.companion("repaired")
    remapped = mart.write(
        fact_name,
        remap_fact_keys(mart.read(fact_name), mart.read(f"{repaired}_keys"), dim.key),
    )
    foreign_keys = mart.read(remapped).selectExpr(f"{dim.key} AS {dim.label}")
    raise_on_key_violations(
        key_report({dim.label: mart.read(repaired).select(dim.key)}, foreign_keys)
    )
    mart.commit({dim.name: mart[repaired], fact_name: remapped})
    return mart.read(fact_name)


def remap_fact_keys(fact: DataFrame, key_map: DataFrame, key: str) -> DataFrame:
    """Remap foreign keys to the versions retained by a repair, leaving other keys unchanged."""
    changed = key_map.filter(col(key) != col("kept_key")).select(key, "kept_key")
    return (
        lookup(fact, changed, key)
        .withColumn(key, coalesce("kept_key", key))
        .drop("kept_key")
    )
