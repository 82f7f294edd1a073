"""Test merging staged feeds into SCD Type 2 dimensions, and the related jobs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from ordermart.history.unguarded import (
    merge_dim_products_as_written,
    reconcile_product_merges,
)
from ordermart.sources.mart import Mart
from tests.support import (
    parse_timestamp,
    collect_sorted_rows,
)

FEB = parse_timestamp("2016-02-01")
MAR = parse_timestamp("2016-03-01")
APR = parse_timestamp("2016-04-01")
OPEN = parse_timestamp("2999-12-31")
REVISED_OPEN = parse_timestamp("2999-12-30")


def make_staged_row(stage_id, batch_at, **values):
    return {"stage_id": stage_id, "batch_at": batch_at, **values}


def make_staged_product(stage_id, batch_at, name, product_id=1):
    return make_staged_row(stage_id, batch_at, product_id=product_id, product_name=name)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merge_dim_products_as_written, "products_unguarded"),
    ],
)
def test_late_row_for_already_merged_batch_is_quarantined_once(
    spark, source, target, job, table
):
    for stage_id in (1, 2, 2):
        source.add(
            staging_products=[
                make_staged_product(stage_id, FEB, "a", product_id=stage_id)
            ]
        )
        job(spark, source.path, target)
    quarantined_df = Mart(spark, target).read(f"set_aside/{table}")
    assert collect_sorted_rows(quarantined_df, "product_id", "action") == [(2, "LATE")]


def test_unguarded_merge_duplicates_current_rows(spark, source, target):
    source.add(
        products=[{"product_id": 1, "product_name": "a"}],
        staging_products=[
            make_staged_product(1, FEB, "b"),
            make_staged_product(2, MAR, "b"),
        ],
    )
    columns = ("product_name", "is_current", "end_date")
    merged_df = merge_dim_products_as_written(spark, source.path, target)
    assert collect_sorted_rows(merged_df, *columns) == [
        ("a", False, MAR),
        *[("b", True, REVISED_OPEN)] * 2,
    ]

    source.add(staging_products=[make_staged_product(3, APR, "c")])
    merged_df = merge_dim_products_as_written(spark, source.path, target)
    expired_rows = [("a", False, APR), ("b", False, APR), ("b", False, APR)]
    assert collect_sorted_rows(merged_df, *columns) == [
        *expired_rows,
        *[("c", True, REVISED_OPEN)] * 3,
    ]
    assert Mart(spark, target).read("staging/products_unguarded").isEmpty()


def test_reconciliation_counts_trillion_rows_without_materializing_them(spark, source):
    batches = [
        make_staged_product(day, FEB + timedelta(days=day), f"name {day}")
        for day in range(40)
    ]
    source.add(
        products=[{"product_id": 1, "product_name": "first"}], staging_products=batches
    )
    assert collect_sorted_rows(reconcile_product_merges(spark, source.path)) == [
        (1, 41, None, 2**40, 2**39, 0)
    ]
