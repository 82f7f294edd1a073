from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql.functions import col

from ordermart.functions.dates import seconds_between
from ordermart.functions.money import MONEY_TOTAL, prorate_amount
from ordermart.functions.text import (
    normalize_code,
    extract_digits,
    normalize_text,
    quote_sql_literal,
)
from tests.support import parse_timestamp, collect_sorted_rows


def test_normalization_changes_only_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([(" Zoë 7\t  ",), (None,)], "text string")
    assert collect_sorted_rows(
        df, normalize_code("text"), normalize_text("text"), extract_digits("text")
    ) == [
        (None, None, None),
        (" ZOË 7\t", " zoë 7\t", "7"),
    ]


def test_quote_sql_literal_round_trips(spark):
    text = "it's \\' -- \\n"
    assert spark.range(1).selectExpr(quote_sql_literal(text)).first()[0] == text


def test_prorate_amount_truncates_toward_zero(spark):
    amounts = [
        Decimal(text) for text in ("0.0001", "1", "3", "99999999.9999", "100000000")
    ]
    cases = [
        (sign * amount, part, total)
        for sign in (1, -1)
        for amount, part, total in product(amounts, repeat=3)
    ]
    df = spark.createDataFrame(
        cases, f"a {MONEY_TOTAL}, p {MONEY_TOTAL}, w {MONEY_TOTAL}"
    )
    for amount, part, total, prorated in collect_sorted_rows(
        df, "*", prorate_amount("a", "p", "w")
    ):
        assert prorated * 10000 == int(
            Fraction(amount) * Fraction(part) / Fraction(total) * 10000
        )


def test_seconds_between_ignores_daylight_saving_and_rounds_down(spark):
    rows = [
        (parse_timestamp("2016-03-13 01:00:00.5"), parse_timestamp("2016-03-13 04:00"))
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert collect_sorted_rows(df, seconds_between(col("a"), col("b"))) == [
        (3 * 3600 - 1,)
    ]
