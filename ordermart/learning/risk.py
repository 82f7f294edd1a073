"""Predict the probability of order line returns and late invoice payments.

Both models are logistic regressions on target-encoded features: historical outcome rates by
customer, product, etc. The rates are joined to the rows, so the number of coefficients stays small
regardless of the number of customers.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    when,
)

from ordermart.functions.dates import timestamp_literal
from ordermart.functions.text import normalize_code
from ordermart.operators.joins import lookup
from ordermart.reports.measures import (
    get_dated_orders,
    compute_order_totals,
    normalize_product_types,
)
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables

# Smooth each group's rate toward the global rate, which is weighted as this many extra rows.
PRIOR_ROWS = 15
PENALTY = 1e-4
LEAST_PROBABILITY = 1e-6


def predict_returns(
    spark: SparkSession, source: str, score_from: str = "2016-10-01"
) -> DataFrame:
    """Predict the return probability of order lines placed on or after `score_from`.

    The model is trained on earlier lines, using historical return rates by product, product type,
    customer and customer type. The output includes the actual outcome for model evaluation.
    """
    tables = SourceTables(spark, source)
    orders = get_dated_orders(tables).join(tables["customers"], "customer_id", "left")
    order_lines = (
        tables["order_items"]
        .join(normalize_product_types(tables), "product_id", "left")
        .join(orders, "order_id")
    )
    is_scored = col("date_order_placed") >= timestamp_literal(score_from)
    scored = score_by_past_rates(
        order_lines,
        row_id="order_item_id",
        outcome=normalize_code("order_item_status_code").eqNullSafe("RETURNED"),
        is_scored=is_scored,
        groups={
            "type": col("product_type_code"),
            "product": col("product_id"),
            "kind": normalize_code("organisation_or_person"),
            "customer": col("customer_id"),
        },
    )
    return scored.withColumnRenamed("outcome", "returned")


def predict_late_payment(
    spark: SparkSession,
    source: str,
    score_from: str = "2016-10-01",
    term_days: int = 30,
) -> DataFrame:
    """Predict the probability that an invoice receives no payment within `term_days`.

    Scores invoices dated on or after `score_from`, and trains only on those due before that date.
    """
    tables = SourceTables(spark, source)
    first_payments = (
        tables["payments"]
        .filter("payment_amount > 0")
        .groupBy("invoice_number")
        .agg(F.min("payment_date").alias("first_paid_at"))
    )
    orders = (
        tables["customer_orders"]
        .join(compute_order_totals(tables), "order_id", "left")
        .join(tables["customers"], "customer_id", "left")
    )
    due_date = col("invoice_date") + lit(timedelta(days=term_days))
    is_scored = col("invoice_date") >= timestamp_literal(score_from)
    invoices = (
        tables["invoices"]
        .filter(is_scored | (due_date < timestamp_literal(score_from)))
        .join(first_payments, "invoice_number", "left")
        .join(orders, "order_id", "left")
    )
    scored = score_by_past_rates(
        invoices,
        row_id="invoice_number",
        outcome=isnull("first_paid_at") | (col("first_paid_at") > due_date),
        is_scored=is_scored,
        groups={
            "size": floor(log1p(greatest("amount", lit(0)))),
            "kind": col("organisation_or_person"),
            "customer": col("customer_id"),
        },
    )
    return scored.withColumnRenamed("outcome", "late")


def score_by_past_rates(
    df: DataFrame,
    row_id: str,
    outcome: Column,
    is_scored: Column,
    groups: Mapping[str, Column],
) -> DataFrame:
    """Return the id, `outcome` and `probability` of the `is_scored` rows, training on the rest."""
    group_cols = [column.alias(name) for name, column in groups.items()]
    label = when(~is_scored, outcome.cast("double")).alias("label")
    examples = materialize(
        df.select(row_id, outcome.alias("outcome"), label, *group_cols)
    )
    n_labelled, n_positive = examples.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    global_rate = (n_positive + 1) / (n_labelled + 2)
    if n_positive in (0, n_labelled):
        unlabelled = examples.filter(isnull("label"))
        return unlabelled.select(
            row_id, "outcome", lit(global_rate).alias("probability")
        )

    labelled = examples.filter(isnotnull("label"))
    encoded = _with_past_rates(examples, labelled, list(groups), global_rate)
    train_df = materialize(encoded.filter(isnotnull("label")).select("label", "rates"))
    estimator = LogisticRegression(
        regParam=PENALTY, standardization=False, maxIter=25, tol=1e-5
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(col("rates")))
    )

    # Round for reproducibility: the trailing digits depend on task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    terms = (get("rates", i) * weight for i, weight in enumerate(weights))
    probability = 1 / (1 + exp(-sum(terms, lit(intercept))))
    bounded = LEAST_PROBABILITY + probability * (1 - 2 * LEAST_PROBABILITY)
    return encoded.filter(isnull("label")).select(
        row_id, "outcome", bounded.alias("probability")
    )


def _with_past_rates(
    examples: DataFrame, labelled: DataFrame, groups: list[str], global_rate: float
) -> DataFrame:
    """Add `rates`, an array with a leave-one-out target encoding of each group column.

    Each value is the smoothed log odds ratio of the group's other labelled rows against the global
    rate. It is 0 if the group key is null or the group has no other labelled rows.
    """
    joined, rates = examples, []
    for group in groups:
        group_stats = labelled.groupBy(group).agg(
            expr(f"count(*) AS {group}_seen"),
            expr(f"count_if(label = 1) AS {group}_hits"),
        )
        joined = lookup(joined, group_stats, group)
        total = f"({group}_seen - int(label IS NOT NULL) + {PRIOR_ROWS})"
        positives = f"({group}_hits - coalesce(label, 0) + {PRIOR_ROWS * global_rate}D)"
        odds_ratio = f"{positives} / ({total} - {positives}) / {global_rate / (1 - global_rate)}D"
        rates.append(expr(f"coalesce(ln({odds_ratio}), 0)"))
    return joined.select(*examples.columns, array(*rates).alias("rates"))
