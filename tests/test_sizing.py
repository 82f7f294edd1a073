"""Job parallelism scales with input size, and wide rows are not shuffled unnecessarily."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from ordermart.learning.recommendations import recommend_products
from ordermart.operators.sizing import (
    TASK_ROWS_SETTING,
    broadcast_keys_if_small,
    get_shuffle_partitions,
    partition_sizing,
)
from ordermart.quality.rules import check_foreign_keys
from ordermart.quality.staging_audit import (
    reconcile_staged_totals,
    rows_missing_from_stage,
)
from ordermart.reports.from_star import star_sales_and_receipts
from ordermart.reports.products import frequent_product_sets, product_affinity_rank
from ordermart.session import override_settings
from tests.support import assert_matches_sql, get_final_plan

LINES, TASKS = 60, 6


@pytest.fixture
def shop(source):
    """Create 20 invoiced, paid and shipped orders of three lines each, plus some unmatched rows."""
    order_ids = range(1, LINES // 3 + 1)
    item_ids = range(3, LINES + 3)
    return source.add(
        customers=[{"customer_id": n} for n in range(5)],
        customer_payment_methods=[
            {"customer_payment_id": n, "customer_id": 1} for n in (1, 2)
        ],
        products=[{"product_id": n} for n in range(1, 7)],
        customer_orders=[
            {"order_id": n, "customer_id": n % 4, "date_order_placed": "2016-03-09"}
            for n in order_ids
        ],
        order_items=[
            {"order_item_id": n, "order_id": n // 3, "product_id": n % 6}
            for n in item_ids
        ],
        invoices=[{"invoice_number": n, "order_id": n} for n in order_ids],
        payments=[
            {"payment_id": n, "invoice_number": n, "payment_amount": "5"}
            for n in order_ids
        ],
        shipments=[{"shipment_id": n, "order_id": n} for n in order_ids],
        shipment_items=[{"shipment_id": n // 3, "order_item_id": n} for n in item_ids],
    )


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        TASK_ROWS_SETTING: str(LINES // TASKS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_settings(spark, settings):
        yield


@pytest.fixture
def write_tasks(spark, monkeypatch):
    """Record the initial shuffle partition count for each Parquet write in the test."""
    partition_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        partition_counts.append(get_shuffle_partitions(spark))
        original_parquet(writer, *args, **options)

    assert get_shuffle_partitions(spark) < TASKS
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return partition_counts


def assert_sufficient_parallelism(result_df, partition_counts):
    """Assert all writes used enough partitions, leaving no shuffle to the lower session default."""
    assert partition_counts and min(partition_counts) >= TASKS
    assert "Exchange" not in get_final_plan(result_df)
    assert not result_df.isEmpty()


@pytest.mark.parametrize("count", [4_000, 16_000])
def test_partition_sizing_bounds_partition_size_and_restores_settings(spark, count):
    df = spark.range(count).selectExpr("xxhash64(id) AS key")
    original_conf = spark.conf.getAll
    settings = {
        TASK_ROWS_SETTING: "200",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with override_settings(spark, settings), partition_sizing(df):
        partition_ids = (
            df.distinct().selectExpr("spark_partition_id() AS task").collect()
        )
    assert max(map(partition_ids.count, set(partition_ids))) < 800
    assert spark.conf.getAll == original_conf


def test_product_affinity_rank_scales_with_order_lines(spark, shop, write_tasks):
    assert_sufficient_parallelism(
        product_affinity_rank(spark, shop.path, iterations=1), write_tasks
    )


def test_foreign_key_check_scales_with_order_lines(spark, shop, write_tasks):
    result_df = check_foreign_keys(spark, shop.path)
    assert_sufficient_parallelism(result_df, write_tasks)
    assert_matches_sql(result_df, shop, "check_foreign_keys")


@pytest.mark.parametrize(("count", "is_broadcast"), [(1_000, True), (600_000, False)])
def test_key_broadcast_depends_on_row_count_not_file_size(
    spark, mart, count, is_broadcast
):
    keys_df = mart.publish(
        "dim/keys", spark.range(count).selectExpr("id", "id + 1 AS key")
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_final_plan(
            spark.range(5).join(broadcast_keys_if_small(keys_df), "id", "left")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_rows_missing_from_stage_scales_with_order_lines(spark, shop, write_tasks):
    result_df = rows_missing_from_stage(spark, shop.path)
    assert_sufficient_parallelism(result_df, write_tasks)
    assert_matches_sql(result_df, shop, "rows_missing_from_stage")


def test_star_schema_report_scales_with_order_lines(spark, shop, write_tasks):
    result_df = star_sales_and_receipts(spark, shop.path)
    assert_sufficient_parallelism(result_df, write_tasks)
    assert_matches_sql(result_df, shop, "star_sales_and_receipts")


def test_reconcile_staged_totals_scales_with_order_lines(spark, shop, write_tasks):
    result_df = reconcile_staged_totals(spark, shop.path)
    assert_sufficient_parallelism(result_df, write_tasks)
    assert_matches_sql(result_df, shop, "reconcile_staged_totals")


def test_recommend_products_scales_with_order_lines(spark, shop, write_tasks):
    assert_sufficient_parallelism(recommend_products(spark, shop.path), write_tasks)


def test_frequent_product_sets_scales_with_order_lines(spark, shop, write_tasks):
    result_df = frequent_product_sets(spark, shop.path)
    assert_sufficient_parallelism(result_df, write_tasks)
    assert_matches_sql(result_df, shop, "frequent_product_sets")
