"""Test boundary conditions of reports and quality checks against hand-computed results."""

from datetime import date, timedelta

from ordermart.history.extracts import capture_source_changes, restate_monthly_sales
from ordermart.quality.anomalies import (
    find_duplicate_orders,
    find_duplicate_payments,
    find_shipment_mismatches,
)
from ordermart.reports.customers import cohort_retention
from ordermart.reports.from_star import star_sales_and_receipts
from ordermart.reports.fulfilment import daily_backlog, receivables_ageing
from ordermart.reports.products import product_abc_classes
from ordermart.reports.sales import sales_calendar_rollup, weekly_sales
from ordermart.sources.mart import Mart
from tests.support import parse_timestamp, collect_sorted_rows


def make_order_line(item_id, price, order_id=None, **values):
    """Build an order line for one unit at `price`. `order_id` defaults to `item_id`."""
    ids = {"order_item_id": item_id, "order_id": order_id or item_id}
    return {**ids, "order_item_quantity": 1, "order_item_price": price, **values}


def order(order_id, placed_at, customer_id=7):
    return {
        "order_id": order_id,
        "date_order_placed": placed_at,
        "customer_id": customer_id,
    }


def test_ageing_bucket_upper_bounds_are_inclusive(spark, source):
    for order_id, age_days in enumerate([30, 31, 60, 61, 90, 91], 1):
        issued_at = parse_timestamp("2017-01-01 23:59") - timedelta(days=age_days)
        source.add(
            customer_orders=[order(order_id, None)],
            order_items=[make_order_line(order_id, 10**order_id)],
            invoices=[
                {
                    "invoice_number": order_id,
                    "order_id": order_id,
                    "invoice_date": issued_at,
                }
            ],
        )
    ageing_df = receivables_ageing(spark, source.path)
    assert collect_sorted_rows(ageing_df) == [
        (7, 6, 1_111_110, 10, 1_100, 110_000, 1_000_000)
    ]
    assert [dtype for _, dtype in ageing_df.dtypes] == ["bigint"] * 2 + [
        "decimal(38,4)"
    ] * 5


def test_payments_exactly_600_seconds_apart_share_duplicate_group(spark, source):
    times = ["10:00", "10:10", "10:20", "10:30:00.000001"]
    base_payment = {"invoice_number": 4, "payment_amount": 5}
    payments = [
        {"payment_id": n, "payment_date": f"2016-05-01 {t}"}
        for n, t in enumerate(times, 1)
    ]
    source.add(payments=[base_payment | payment for payment in payments])
    assert collect_sorted_rows(find_duplicate_payments(spark, source.path)) == [
        (2, 4, 5, 1),
        (3, 4, 5, 1),
    ]


def test_next_abc_class_starts_at_exactly_80_and_95_percent(spark, source):
    sales = enumerate([50, 30, 15, 5], 1)
    source.add(
        order_items=[make_order_line(n, amount, product_id=n) for n, amount in sales]
    )
    assert collect_sorted_rows(product_abc_classes(spark, source.path)) == [
        (1, 50, 1, 50, "A"),
        (2, 30, 2, 80, "A"),
        (3, 15, 3, 95, "B"),
        (4, 5, 4, 100, "C"),
    ]


def test_weekly_sales_splits_week_at_year_boundary(spark, source):
    days = ["2015-12-27", "2015-12-31", "2016-01-01", "2016-01-02", "2016-01-03"]
    source.add(
        customer_orders=[order(n, day) for n, day in enumerate(days, 1)],
        order_items=[make_order_line(n, 2**n) for n in range(1, 6)],
    )
    assert collect_sorted_rows(weekly_sales(spark, source.path)) == [
        (2015, 53, date(2015, 12, 27), 2, 6, 2, None),
        (2016, 1, date(2016, 1, 1), 2, 24, 16, None),
        (2016, 2, date(2016, 1, 3), 1, 32, 32, 8),
    ]


def test_star_schema_report_includes_months_outside_date_dimension(spark, source):
    days = ["2015-12-31", "2016-01-01", "2016-12-30", "2016-12-31", "2017-01-01"]
    source.add(
        customer_orders=[order(n, day) for n, day in enumerate(days, 1)],
        order_items=[make_order_line(n, 2**n) for n in range(1, 6)],
    )
    columns = ("year", "month", "amount")
    monthly_sales = collect_sorted_rows(
        sales_calendar_rollup(spark, source.path).dropna(subset="month"), *columns
    )
    assert (
        collect_sorted_rows(star_sales_and_receipts(spark, source.path), *columns)
        == monthly_sales
    )
    assert monthly_sales == [(2015, 12, 2), (2016, 1, 4), (2016, 12, 24), (2017, 1, 32)]


def test_same_timestamp_orders_are_flagged_whether_or_not_lines_match(spark, source):
    noon = parse_timestamp("2016-05-01 12:00")
    source.add(
        customer_orders=[
            *(order(n, noon) for n in (1, 2, 3, 4)),
            order(5, noon, customer_id=8),
        ],
        order_items=[
            make_order_line(1, 9),
            make_order_line(2, 4),
            make_order_line(3, 5),
            make_order_line(6, 5, 2),
            make_order_line(7, 4, 3),
            make_order_line(5, 9),
        ],
    )
    assert collect_sorted_rows(find_duplicate_orders(spark, source.path)) == [
        (2, 7, noon, 9, 1, False),
        (3, 7, noon, 9, 2, True),
        (4, 7, noon, 0, 1, False),
    ]


def test_line_shipped_before_order_closes_on_order_date_and_is_flagged(spark, source):
    shipment_dates = {1: "2016-02-28", 2: "2016-03-02 23:59"}
    source.add(
        customer_orders=[
            order(1, "2016-03-01"),
            order(2, "2016-03-01"),
            order(3, "2016-03-03"),
        ],
        order_items=[
            make_order_line(1, 1),
            make_order_line(2, 2),
            make_order_line(3, 4),
        ],
        shipments=[
            {"shipment_id": n, "shipment_date": day}
            for n, day in shipment_dates.items()
        ],
        shipment_items=[{"shipment_id": n, "order_item_id": n} for n in (1, 2, 2, 3)],
    )
    daily_metrics = [(1, 2, 1, 1, 2), (2, 0, 1, 0, 0), (3, 1, 0, 1, 4)]
    expected = [(date(2016, 3, day), *metrics) for day, *metrics in daily_metrics]
    assert collect_sorted_rows(daily_backlog(spark, source.path)) == expected
    expected_mismatches = [
        (1, 1, "before_order"),
        (2, 2, "repeated"),
        (3, 3, "no_shipment"),
    ]
    assert (
        collect_sorted_rows(find_shipment_mismatches(spark, source.path))
        == expected_mismatches
    )


def test_cohort_retention_includes_months_without_orders(spark, source):
    orders = [
        order(1, "2015-12-31 23:59"),
        order(2, "2015-12-01", 8),
        order(3, "2016-02-01"),
    ]
    source.add(customer_orders=orders)
    monthly_metrics = [(0, 2, 2, 2, 1.0), (1, 2, 0, 0, 0.0), (2, 2, 1, 1, 0.5)]
    expected = [(date(2015, 12, 1), *metrics) for metrics in monthly_metrics]
    assert collect_sorted_rows(cohort_retention(spark, source.path)) == expected


def test_changes_between_extracts_are_captured_and_reconcile_restated_sales(
    spark, source, target
):
    january_order = order(1, "2016-01-31")
    source.add(
        customer_orders=[
            january_order | {"order_details": "gift"},
            order(2, "2016-01-31"),
        ],
        later_customer_orders=[
            january_order | {"order_details": "Gift"},
            order(2, None, None),
        ],
        order_items=[
            make_order_line(1, 1),
            make_order_line(2, 10),
            make_order_line(3, 100, 1),
        ],
        later_order_items=[
            make_order_line(1, 3),
            make_order_line(2, 20),
            make_order_line(4, 1_000, 1),
        ],
    )
    assert collect_sorted_rows(restate_monthly_sales(spark, source.path)) == [
        (None, 0, 1, 0, 0, 0, 20, 0, 0, 20),
        (date(2016, 1, 1), 3, 2, 111, 1_000, 100, 0, 10, 2, 1_003),
    ]
    assert collect_sorted_rows(capture_source_changes(spark, source.path, target)) == [
        ("customer_orders", 1, "UPDATE", "order_details"),
        ("customer_orders", 2, "UPDATE", "customer_id,date_order_placed"),
        ("order_items", 1, "UPDATE", "order_item_price"),
        ("order_items", 2, "UPDATE", "order_item_price"),
        ("order_items", 3, "DELETE", None),
        ("order_items", 4, "INSERT", None),
    ]
    changes_df = Mart(spark, target).read("changes/order_items")
    prices = collect_sorted_rows(
        changes_df, "old.order_item_price", "new.order_item_price"
    )
    assert prices == [(None, 1_000), (1, 3), (10, 20), (100, None)]
