"""Inferred members for late-arriving dimensions, so order lines never need rekeying."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordermart.history.feeds import CUSTOMER_FEED, PRODUCT_FEED, Feed
from ordermart.history.merging import has_history
from ordermart.operators.joins import lookup, filter_unreferenced
from ordermart.plans.publishing import KeyIntegrityError
from ordermart.plans.updating import write_members
from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart
from ordermart.sources.tables import SourceTables, Tables

LINE_FACT = "fact/order_lines"


def resolve_inferred_members(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign surrogate keys to order lines, inferring unknown members and resolving late arrivals.

    A customer or product referenced only by orders is inserted into its dimension as a placeholder,
    so `fact/order_lines` can be written immediately. Its first staged row image later overwrites
    the placeholder under the same key. Returns each line with its members and their state: 'known'
    from the start, 'resolved', or still 'inferred'.
    """
    mart = Mart(spark, target)
    tables = SourceTables(spark, source)
    feeds = (CUSTOMER_FEED, PRODUCT_FEED)
    if any(has_history(mart, feed) for feed in feeds):
        raise KeyIntegrityError(
            "overwriting members would destroy their history; use refresh_mart"
        )
    lines = tables["order_items"].join(tables["customer_orders"], "order_id", "left")
    lines = lines.select("order_item_id", "customer_id", "product_id")
    if LINE_FACT in mart:
        lines = filter_unreferenced(lines, mart.read(LINE_FACT), "order_item_id")

    run_concurrently(
        spark,
        *(
            partial(_insert_inferred_members, mart, tables, feed, lines)
            for feed in feeds
        ),
    )
    for feed in feeds:
        key_map = mart.read(feed.dimension.name).select(
            feed.policy.key, feed.dimension.key
        )
        lines = lookup(lines, key_map, feed.policy.key)
    written = mart.write(LINE_FACT, lines)
    if LINE_FACT not in mart or not mart.read(written).isEmpty():
        mart.commit(add={LINE_FACT: written})
    run_concurrently(
        spark,
        *(partial(_resolve_arrived_members, mart, tables, feed) for feed in feeds),
    )

    fact = mart.read(LINE_FACT)
    for feed in feeds:
        fact = lookup(fact, _read_members_with_status(mart, feed), feed.dimension.key)
    return fact.select(
        "order_item_id",
        *("customer_id", "customer_key", "customer_state", "town_city", "country"),
        *(
            "product_id",
            "product_key",
            "product_state",
            "product_name",
            "product_price",
        ),
    )


def _inferred_table_name(feed: Feed) -> str:
    """Return the name of the table that tracks inferred member ids and their `resolved` flag."""
    return feed.dimension.companion("placeholders")


def _insert_inferred_members(
    mart: Mart, tables: Tables, feed: Feed, lines: DataFrame
) -> None:
    dim = feed.dimension
    key = feed.policy.key
    name = _inferred_table_name(feed)
    mart.commit({dim.name: write_members(mart, dim, feed.initial_members(tables))})
    missing_keys = filter_unreferenced(
        lines.select(key).dropna().distinct(), mart.read(dim.name), key
    )
    inferred = mart.write(name, missing_keys.withColumn("resolved", lit(False)))
    mart.commit(
        {dim.name: write_members(mart, dim, mart.read(inferred))}, {name: inferred}
    )


def _resolve_arrived_members(mart: Mart, tables: Tables, feed: Feed) -> None:
    dim = feed.dimension
    key = feed.policy.key
    name = _inferred_table_name(feed)
    # Skip members now in the source table: their placeholders were already overwritten from it.
    pending = filter_unreferenced(
        mart.read(name).filter("NOT resolved"), tables[dim.subject], key
    )
    first_image = expr(
        f"min_by({feed.policy.content}, struct(batch_at, ~stage_id)) AS first"
    )
    staged = lookup(tables[feed.source], pending, key, "left_semi")
    arrivals = staged.groupBy(key).agg(first_image).select(key, "first.*")
    unresolved = filter_unreferenced(pending, staged, key)
    resolved = filter_unreferenced(mart.read(name), unresolved, key).withColumn(
        "resolved", lit(True)
    )
    states = mart.write(name, unresolved.unionByName(resolved))
    mart.commit({dim.name: write_members(mart, dim, arrivals), name: states})


def _read_members_with_status(mart: Mart, feed: Feed) -> DataFrame:
    key = feed.policy.key
    members = mart.read(feed.dimension.name).join(
        mart.read(_inferred_table_name(feed)), key, "left"
    )
    state = "CASE resolved WHEN true THEN 'resolved' WHEN false THEN 'inferred' ELSE 'known' END"
    aliased_state = f"{state} AS {key.removesuffix('_id')}_state"
    return members.selectExpr(feed.dimension.key, aliased_state, *feed.policy.columns)
