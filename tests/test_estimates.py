from bisect import bisect_left, bisect_right

import pytest

from ordermart.reports.estimates import (
    PERCENTS,
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture(params=["mixed_source", "large_source"])
def any_source(request):
    """Provide a source with edge-case rows, then one large enough to make sketches approximate."""
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_close_to_exact_count(spark, any_source):
    exact_counts = any_source.rows("""
        SELECT upper(rtrim(product_type_code, ' ')) AS type,
               date_trunc('month', date_order_placed)::DATE AS month,
               count(*), count(DISTINCT customer_id)
        FROM order_items JOIN products USING (product_id) JOIN customer_orders USING (order_id)
        WHERE customer_id IS NOT NULL AND date_order_placed IS NOT NULL
        GROUP BY GROUPING SETS ((type, month), (type))""")
    expected = [
        (*row, pytest.approx(n_buyers, rel=0.05, abs=2))
        for *row, n_buyers in sort_rows(exact_counts)
    ]
    assert (
        collect_sorted_rows(approx_distinct_buyers(spark, any_source.path)) == expected
    )


def test_approx_quantiles_are_actual_order_values_within_rank_tolerance(
    spark, any_source
):
    monthly_values = any_source.rows("""
        SELECT month, list(amount ORDER BY amount)
        FROM (
            SELECT order_id, date_trunc('month', date_order_placed)::DATE AS month,
                   coalesce(sum(order_item_quantity * order_item_price), 0) AS amount
            FROM order_items JOIN customer_orders USING (order_id) GROUP BY ALL
        )
        WHERE month IS NOT NULL GROUP BY month ORDER BY month""")
    estimates = collect_sorted_rows(
        approx_order_value_quantiles(spark, any_source.path)
    )
    assert [row[:3] for row in estimates] == [
        (m, p, len(v)) for m, v in monthly_values for p in PERCENTS
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for month, percentile, count, value in estimates:
        values = dict(monthly_values)[month]
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
