"""Tests for staging and full loads: keys, reports, restarts and read isolation."""

from decimal import Decimal

import pytest

from ordermart.model import CUSTOMERS, INVOICE_PAYMENTS, PRODUCTS, SHIPMENTS
from ordermart.plans.defaults import union_feeds
from ordermart.plans.dimensions import load_dim_products
from tests.support import parse_timestamp, collect_sorted_rows

KEYED_DIMENSIONS = (CUSTOMERS, PRODUCTS, SHIPMENTS, INVOICE_PAYMENTS)


@pytest.fixture
def one_order(source):
    """Create an order line with two payments, two payment methods and a duplicate shipment item."""
    return source.add(
        order_items=[{"order_item_id": 1, "order_id": 10, "product_id": 20}],
        customer_orders=[
            {"order_id": 10, "customer_id": 30, "order_details": "x" * 101}
        ],
        products=[{"product_id": 20, "product_name": "Lamp", "product_price": "5"}],
        customers=[
            {"customer_id": 30, "organisation_or_person": "X", "country": "Wales"}
        ],
        customer_payment_methods=[
            {"customer_payment_id": n, "customer_id": 30} for n in (1, 2)
        ],
        invoices=[{"invoice_number": 40, "order_id": 10}],
        payments=[{"payment_id": n, "invoice_number": 40} for n in (1, 2)],
        shipments=[{"shipment_id": 50, "shipment_tracking_number": "T" * 26}],
        shipment_items=[{"shipment_id": 50, "order_item_id": 1}] * 2,
    )


def test_defaults_fill_missing_columns_but_preserve_explicit_nulls(spark):
    feeds = {
        "with": spark.createDataFrame([(None, 1)], "gender string, customer_id int"),
        "without": spark.createDataFrame(
            [(2, "")], "customer_id long, organisation_name string"
        ),
    }
    result_df = union_feeds(CUSTOMERS, feeds)
    assert collect_sorted_rows(
        result_df, "customer_id", "feed", "gender", "organisation_name", "country"
    ) == [
        (1, "with", None, "Not Organization", None),
        (2, "without", "N/A", "", None),
    ]
    shared_defaults = collect_sorted_rows(
        result_df, "credit_card_number", "customer_payment_id", "is_current", "end_date"
    )
    assert set(shared_defaults) == {
        ("Pain in Check", 0, True, parse_timestamp("2999-12-31"))
    }
