"""Tests for incremental star schema updates and late-arriving dimension members."""

import pytest

from ordermart.history.inferred import LINE_FACT, resolve_inferred_members
from ordermart.model import PRODUCTS
from ordermart.sources.mart import Mart
from tests.support import (
    collect_sorted_rows,
)


def test_resolving_inferred_member_preserves_surrogate_key_and_fact_table(
    spark, source, target
):
    def load_and_collect():
        lines_df = resolve_inferred_members(spark, source.path, target)
        return collect_sorted_rows(
            lines_df, "product_key", "product_state", "product_name"
        )

    source.add(
        products=[{"product_id": 9, "product_name": "old"}],
        order_items=[
            {"order_item_id": n, "product_id": p} for n, p in enumerate([None, 9, 5, 5])
        ],
    )
    unchanged_rows = [(None, None, None), (1, "known", "old")]
    assert load_and_collect() == [*unchanged_rows, *[(2, "inferred", None)] * 2]
    initial_fact_parts = Mart(spark, target)[LINE_FACT].parts

    updates = [
        (1, "2016-02-01", "typo"),
        (2, "2016-02-01", "new"),
        (3, "2016-03-01", "renamed"),
    ]
    columns = ("stage_id", "batch_at", "product_name", "product_id", "product_color")
    source.add(
        staging_products=[dict(zip(columns, (*update, 5, "red"))) for update in updates]
    )
    assert load_and_collect() == [*unchanged_rows, *[(2, "resolved", "new")] * 2]
    mart = Mart(spark, target)
    assert initial_fact_parts == mart[LINE_FACT].parts
    colours = collect_sorted_rows(
        mart.read(PRODUCTS.name), "product_key", "product_color"
    )
    assert colours == [(1, None), (2, "red")]
