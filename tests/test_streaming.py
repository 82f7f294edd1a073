"""Streaming jobs produce the same tables regardless of batching, input order and interruptions."""

import random

import pytest

from ordermart.cli import jobs
from ordermart.session import override_settings
from ordermart.sources.mart import Mart
from ordermart.streaming.members import (
    CUSTOMERS_WITHOUT_ID,
    LATEST_CUSTOMERS,
    stream_upsert_customers,
)
from ordermart.streaming.runs import SortedRuns
from tests.support import collect_sorted_rows, count_scanned_rows

STREAMED_TABLES = {
    "stream_merge_products": ["staging_products"],
    "stream_upsert_customers": ["staging_customers"],
    "stream_enrich_order_items": ["order_items"],
    "stream_daily_orders": ["customer_orders"],
    "stream_invoice_payments": ["invoices", "payments"],
    "stream_dedup_shipment_items": ["shipment_items"],
}


def make_batch_predicate(batch_id):
    return lambda markers: any(
        k.startswith("streams/") and v == batch_id for k, v in markers.items()
    )


def test_upsert_writes_only_batch_rows_and_quarantines_null_ids(spark, source, target):
    source.add(customers=[{"customer_id": n} for n in range(5_000)])
    stream_upsert_customers(spark, source.path, target)
    initial_parts = Mart(spark, target)[LATEST_CUSTOMERS.name].parts

    id_pairs = enumerate([None, *range(0, 5_000, 100)])
    updates = [
        {"stage_id": n, "customer_id": c, "batch_at": "2016-02-01"} for n, c in id_pairs
    ]
    source.add(staging_customers=updates)
    assert stream_upsert_customers(spark, source.path, target).count() == 5_000
    mart = Mart(spark, target)
    updated_table = mart[LATEST_CUSTOMERS.name]
    assert initial_parts.items() <= updated_table.parts.items()
    assert mart.read(updated_table.without(*initial_parts)).count() == 50
    assert collect_sorted_rows(mart.read(CUSTOMERS_WITHOUT_ID), "stage_id") == [(0,)]


def test_small_or_clustered_batch_avoids_full_table_scan(spark, mart):
    table = SortedRuns("live/numbers", "id")
    with override_settings(spark, {"parquet.page.row.count.limit": "1000"}):
        mart.commit({table.name: table.extended(mart, spark.range(-200_000, 200_000))})
    for batch_df in (
        spark.range(-200_000, 200_000, 20_000),
        spark.range(50_000, 60_000),
    ):
        matched_df = table.matching(mart, batch_df)
        assert matched_df.count() == batch_df.count()
        assert count_scanned_rows(matched_df) <= 25_000


def test_compaction_keeps_sorted_run_count_logarithmic(spark, mart):
    table = SortedRuns("live/numbers", "id")
    for start in range(0, 100, 10):
        mart.commit({table.name: table.extended(mart, spark.range(start, start + 10))})
        assert len(mart[table.name].parts) <= 4
    assert collect_sorted_rows(table.read(mart)) == [(n,) for n in range(100)]
