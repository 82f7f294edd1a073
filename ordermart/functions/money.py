"""Exact monetary arithmetic with four decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(38,4)"


def line_amount() -> Column:
    """Return quantity times unit price for an order line, or null if either is null."""
    return col("order_item_quantity") * col("order_item_price")


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or amount with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum an amount, ignoring nulls and returning 0 if there are no values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def prorate_amount(amount: str, part: str, whole: str) -> Column:
    """Compute `amount * part / whole`, truncated toward zero to four decimal places.

    Decimal division rounds, which could push a share past the truncation boundary. To avoid that,
    this works in integer units of 0.0001: with bigint division where the values fit, otherwise by
    subtracting the remainder before a decimal division. `amount * part` must stay below 10**30 to
    fit Spark's maximum decimal precision.
    """
    a, p, w = (
        f"CAST({operand} * 10000 AS decimal(38,0))" for operand in (amount, part, whole)
    )
    to_bigint = "try_cast({} AS bigint)".format
    bigint_sql = f"try_multiply({to_bigint(a)}, {to_bigint(p)}) div {to_bigint(w)}"
    decimal_sql = f"CAST(({a} * {p} - {a} * {p} % {w}) / {w} AS decimal(33,0))"
    return expr(
        f"CAST(coalesce({bigint_sql}, {decimal_sql}) * 0.0001 AS {MONEY_TOTAL})"
    )
