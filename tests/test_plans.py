"""Tests for query plan properties that jobs need to scale to very large tables."""

import re

import pytest

from ordermart.history.timeline import customers_as_of
from ordermart.reports.products import top_products
from ordermart.reports.sales import sales_cube
from ordermart.session import override_settings
from tests.support import get_final_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with override_settings(spark, settings):
        yield


def test_reports_prune_unused_columns(spark, mixed_source):
    plan = get_final_plan(sales_cube(spark, mixed_source.path))
    assert (
        "struct<customer_id:bigint,organisation_or_person:string,country:string>"
        in plan
    )
    assert "order_details" not in plan


def test_as_of_filter_is_pushed_down_to_feed_scan(spark, mixed_source):
    assert "LessThanOrEqual(batch_at" in get_final_plan(
        customers_as_of(spark, mixed_source.path)
    )


def test_rank_limit_is_applied_before_shuffle(spark, mixed_source):
    plan = get_final_plan(top_products(spark, mixed_source.path))
    assert re.search("WindowGroupLimit .* Partial", plan)
