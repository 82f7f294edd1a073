"""Test that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from ordermart.learning.catalogue import classify_product_type
from ordermart.learning.demand import forecast_daily_demand
from ordermart.learning.recommendations import recommend_products
from ordermart.learning.risk import predict_late_payment, predict_returns
from ordermart.learning.segments import MEASURES, customer_segments
from ordermart.operators.sizing import HOT_KEY_ROWS_SETTING
from ordermart.session import override_settings
from tests.odd_rows import generate_edge_case_tables
from tests.support import LOW_HOT_KEY_LIMITS, Source, collect_sorted_rows

# Each row's ID, outcome, baseline predictor, and flags for training, scoring and evaluation.
RETURNS_SQL = """
    SELECT order_item_id AS id, product_type_code AS predictor,
           coalesce(upper(rtrim(order_item_status_code, ' ')) = 'RETURNED', false) AS outcome,
           date_order_placed < '2016-10-01' AS learned, NOT learned AS scored, scored AS graded
    FROM order_items JOIN customer_orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE date_order_placed IS NOT NULL ORDER BY id"""
LATE_INVOICES_SQL = """
    SELECT invoice_number AS id, organisation_or_person AS predictor,
           NOT EXISTS (
               FROM payments WHERE invoice_number = invoice.invoice_number AND payment_amount > 0
                   AND payment_date <= invoice_date + INTERVAL 30 DAYS
           ) AS outcome,
           invoice_date < '2016-09-01' AS learned, invoice_date >= '2016-10-01' AS scored,
           scored AND invoice_date < '2016-12-01' AS graded
    FROM invoices invoice
    LEFT JOIN customer_orders USING (order_id) LEFT JOIN customers USING (customer_id)
    WHERE invoice_date IS NOT NULL ORDER BY id"""
RISK_MODEL_CASES = pytest.mark.parametrize(
    ("job", "sql"),
    [(predict_returns, RETURNS_SQL), (predict_late_payment, LATE_INVOICES_SQL)],
    ids=["returns", "late payment"],
)
PURCHASES_SQL = """
    SELECT customer_id, product_id, min(date_order_placed) < '2016-10-01'
    FROM order_items JOIN customer_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND date_order_placed IS NOT NULL
    GROUP BY ALL"""
DEMAND_SQL = """
    SELECT code, date_order_placed::DATE - DATE '2016-10-03', count(*)
    FROM order_items JOIN customer_orders USING (order_id) JOIN products USING (product_id)
    JOIN ref_codes ON code_set = 'product_type' AND code = upper(rtrim(product_type_code, ' '))
    WHERE date_order_placed IS NOT NULL GROUP BY ALL"""
PRODUCT_TYPE_CODES = [
    {"code_set": "product_type", "code": code} for code in ("BOOKS", "OFFICE")
]


def area_under_curve(outcomes, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = outcomes.sum()
    return (
        (ranks[outcomes].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(outcomes) - positives)
    )


def log_loss(outcomes, probabilities):
    return -np.log(np.where(outcomes, probabilities, 1 - probabilities)).mean()


@RISK_MODEL_CASES
def test_risk_models_beat_single_predictor_baseline(spark, large_source, job, sql):
    pdf = large_source.query(sql).to_pandas().fillna({"predictor": "missing"})
    pdf.loc[pdf.scored, "chance"] = [
        row[2] for row in collect_sorted_rows(job(spark, large_source.path))
    ]
    train_pdf = pdf[pdf.learned]
    eval_pdf = pdf[pdf.graded]
    base_rate = train_pdf.outcome.mean()
    baseline_scores = eval_pdf.predictor.map(
        train_pdf.groupby("predictor").outcome.mean()
    ).fillna(base_rate)
    outcomes = eval_pdf.outcome.to_numpy()
    assert area_under_curve(outcomes, eval_pdf.chance) >= area_under_curve(
        outcomes, baseline_scores
    )
    assert log_loss(outcomes, eval_pdf.chance) < log_loss(outcomes, base_rate)


@RISK_MODEL_CASES
def test_risk_models_score_all_edge_case_rows(spark, mixed_source, job, sql):
    scored = collect_sorted_rows(job(spark, mixed_source.path))
    expected = mixed_source.rows(
        f"SELECT id, outcome FROM ({sql}) WHERE scored ORDER BY id"
    )
    assert [row[:2] for row in scored] == expected
    assert all(0 < probability < 1 for _, _, probability in scored)


def test_risk_models_have_no_target_leakage(spark, source, tmp_path):
    tables = generate_edge_case_tables(seed=4)
    source.add(**tables)
    scored_line_ids = {
        row_id
        for (row_id,) in source.rows(f"SELECT id FROM ({RETURNS_SQL}) WHERE scored")
    }
    for line in tables["order_items"]:
        if line["order_item_id"] in scored_line_ids:
            line["order_item_status_code"] = "RETURNED"
    for n, invoice in enumerate(tables["invoices"], 1):
        payment = {"payment_id": n, "payment_amount": "1", "payment_date": "2016-10-01"}
        tables["payments"].append(
            {**payment, "invoice_number": invoice["invoice_number"]}
        )
    changed_source = Source.empty(tmp_path / "changed").add(**tables)

    for job in (predict_returns, predict_late_payment):
        _, outcomes, probabilities = zip(*collect_sorted_rows(job(spark, source.path)))
        _, new_outcomes, new_probabilities = zip(
            *collect_sorted_rows(job(spark, changed_source.path))
        )
        assert new_outcomes != outcomes
        assert new_probabilities == pytest.approx(probabilities, abs=1e-9)


def test_segments_are_compact_and_beat_spend_quintiles(spark, mixed_source):
    customers_pdf = customer_segments(spark, mixed_source.path).toPandas()
    log_features = np.log1p(customers_pdf[list(MEASURES)].astype(float).clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return ((scaled - scaled.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = scaled.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == customers_pdf.segment).mean() >= 0.95
    spend_quintiles = pd.qcut(log_features.amount.rank(method="first"), 5, labels=False)
    assert compute_inertia(customers_pdf.segment) <= compute_inertia(spend_quintiles)


def test_identical_customers_share_a_segment(spark, source):
    order_defaults = {"date_order_placed": "2016-05-01"}
    source.add(
        customer_orders=[
            {"order_id": n, "customer_id": n, **order_defaults} for n in range(3)
        ]
    )
    assert (
        collect_sorted_rows(customer_segments(spark, source.path), "segment")
        == [(0,)] * 3
    )


def test_product_classifier_meets_accuracy_threshold(spark, large_source):
    predictions = collect_sorted_rows(classify_product_type(spark, large_source.path))
    assert [row[:1] for row in predictions] == large_source.rows(
        "SELECT #1 FROM products ORDER BY 1"
    )
    assert (
        np.mean([actual == predicted for _, actual, predicted in predictions if actual])
        >= 0.75
    )


def test_product_is_classified_without_its_own_label(spark, source):
    catalogue = [
        ("BOOKS", "Novel", "BOOKS"),
        ("books ", "long NOVEL", "BOOKS"),
        ("BOOKS", "short novel", "BOOKS"),
        ("BOOKS", "atlas", "BOOKS"),
        ("BOOKS", "Atlas", "BOOKS"),
        ("OFFICE", "stapler", "OFFICE"),
        ("OFFICE", "red stapler", "OFFICE"),
        ("OFFICE", "a novel with many words of its own", "BOOKS"),
        ("UNLISTED", "Stapler", "OFFICE"),
        (None, None, "BOOKS"),
    ]
    products = [
        {"product_id": n, "product_type_code": code, "product_name": name}
        for n, (code, name, _) in enumerate(catalogue)
    ]
    predictions_df = classify_product_type(
        spark, source.add(products=products, ref_codes=PRODUCT_TYPE_CODES).path
    )
    assert [row[2] for row in collect_sorted_rows(predictions_df)] == [
        row[2] for row in catalogue
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_source):
    demand = Counter(
        {
            (code, day): line_count
            for code, day, line_count in large_source.rows(DEMAND_SQL)
        }
    )
    forecast_keys = [
        (code, day)
        for code in sorted({c for c, d in demand if d < 0})
        for day in range(28)
    ]
    forecasts = collect_sorted_rows(forecast_daily_demand(spark, large_source.path))
    assert [(row[0], row[2]) for row in forecasts] == [
        (key[0], demand[key]) for key in forecast_keys
    ]
    naive_error = sum(
        abs(demand[code, day] - demand[code, day % 7 - 7])
        for code, day in forecast_keys
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
        <= 0.95 * naive_error
    )


def test_forecast_ignores_orders_after_training_period(spark, source):
    source.add(**generate_edge_case_tables(seed=4), ref_codes=PRODUCT_TYPE_CODES)
    before = collect_sorted_rows(forecast_daily_demand(spark, source.path))
    source.add(
        products=[{"product_id": 1, "product_type_code": before[0][0]}],
        customer_orders=[{"order_id": 1, "date_order_placed": "2016-10-03"}],
        order_items=[{"order_item_id": 1, "order_id": 1, "product_id": 1}],
    )
    after = collect_sorted_rows(forecast_daily_demand(spark, source.path))
    assert after[0][2] == before[0][2] + 1
    assert all(old[3] == new[3] >= 0 for old, new in zip(before, after, strict=True))


def test_forecast_uses_full_order_history(spark, source):
    days = [date(2016, 10, 2) - timedelta(days=n) for n in range(200)]
    source.add(
        ref_codes=PRODUCT_TYPE_CODES,
        products=[
            {"product_id": n, "product_type_code": PRODUCT_TYPE_CODES[n]["code"]}
            for n in (0, 1)
        ],
        customer_orders=[
            {"order_id": n, "date_order_placed": str(d)} for n, d in enumerate(days)
        ],
        order_items=[
            {"order_item_id": n, "order_id": n, "product_id": n // 150}
            for n in range(200)
        ],
    )
    assert set(
        collect_sorted_rows(forecast_daily_demand(spark, source.path), "forecast")
    ) == {(0.25,), (0.75,)}


def get_purchases_and_recommendations(spark, source):
    """Return each customer's pre-cutoff purchases, later first-time purchases and recommendations."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_before_cutoff in source.rows(PURCHASES_SQL):
        (train_purchases if is_before_cutoff else holdout_purchases)[customer].add(
            product
        )
    for customer, rank, product in collect_sorted_rows(
        recommend_products(spark, source.path)
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return train_purchases, holdout_purchases, recommendations


def test_recommendations_beat_popularity_baseline(spark, large_source):
    train_purchases, holdout_purchases, recommendations = (
        get_purchases_and_recommendations(spark, large_source)
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        best_sellers = islice(
            (product for product in ranked_products if product not in purchased), 10
        )
        hits += not holdout_purchases[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout_purchases[customer].isdisjoint(best_sellers)
    assert hits >= 1.5 * baseline_hits


def test_recommendations_are_complete_and_exclude_purchased_products(
    spark, mixed_source
):
    train_purchases, _, recommendations = get_purchases_and_recommendations(
        spark, mixed_source
    )
    sold_products = set().union(*train_purchases.values())
    assert set(recommendations) <= set(train_purchases)
    for customer, purchased in train_purchases.items():
        recommended = recommendations.get(customer, [])
        assert set(recommended) <= sold_products - purchased
        assert (
            len(set(recommended))
            == len(recommended)
            == min(10, len(sold_products - purchased))
        )
    with override_settings(spark, LOW_HOT_KEY_LIMITS):
        assert (
            get_purchases_and_recommendations(spark, mixed_source)[2] == recommendations
        )


def test_high_volume_customer_recommendations_match_on_hot_key_and_plain_plans(
    spark, source
):
    # Products are ordered in threes. Customer 1 buys all but the last one, customer 2 the last three.
    order_lines = [(product // 3, product) for product in range(3_002)]
    order_lines += [(-1, product) for product in (3_000, 3_001, 3_002)] + [
        (-2, 30),
        (-3, 9_999),
    ]
    customer_by_order = {order: max(1, 1 - order) for order, _ in order_lines}
    source.add(
        customer_orders=[
            {
                "order_id": order,
                "customer_id": customer,
                "date_order_placed": "2016-01-01",
            }
            for order, customer in customer_by_order.items()
        ],
        order_items=[
            {"order_item_id": n, "order_id": order, "product_id": product}
            for n, (order, product) in enumerate(order_lines)
        ],
    )
    recommendations = get_purchases_and_recommendations(spark, source)[2]
    assert recommendations[1] == [3_002, 9_999]
    assert recommendations[3][:2] == [31, 32]
    with override_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        assert get_purchases_and_recommendations(spark, source)[2] == recommendations


@pytest.mark.parametrize(
    "job",
    [
        classify_product_type,
        customer_segments,
        forecast_daily_demand,
        predict_late_payment,
        recommend_products,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, source, job):
    assert job(spark, source.path).collect() == []
