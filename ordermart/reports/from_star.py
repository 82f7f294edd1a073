"""Reports that read the published star schema instead of the source tables.

The fact table repeats a line's price for each of its shipments and payments, and a payment for
each line of its order. Both must be deduplicated before summing to avoid double counting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, month, year

from ordermart.functions.money import line_amount, total
from ordermart.functions.text import normalize_code
from ordermart.model import CUSTOMERS, ORDERS
from ordermart.operators.joins import lookup, union_all
from ordermart.operators.sizing import partition_sizing
from ordermart.plans.star import load_fact_orders
from ordermart.sources.mart import Mart
from ordermart.sources.storage import materialize


def star_sales_and_receipts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate sales and payments from the star schema by order month and country.

    Country comes from the customer version the fact row references. Rows without an order date or
    customer are grouped under null. Sources are read only if the fact table does not exist yet.
    """
    mart = Mart(spark, target)
    if ORDERS.name not in mart:
        load_fact_orders(spark, source, mart.root)
        mart = Mart(spark, mart.root)
    date_parts = {
        "year": year("date_order_placed"),
        "month": month("date_order_placed"),
    }
    fact_df = mart.read(ORDERS.name).withColumns(date_parts)
    key_cols = [*date_parts, CUSTOMERS.key]

    lines_df = fact_df.select(*key_cols, "order_item_id", line_amount().alias("amount"))
    payments_df = fact_df.filter("payment_amount <> 0").select(
        *key_cols, "payment_id", "payment_amount"
    )
    countries_df = mart.read(CUSTOMERS.name).select(
        CUSTOMERS.key, normalize_code("country").alias("country")
    )
    report_df = (
        lookup(
            union_all([lines_df.distinct(), payments_df.distinct()]),
            countries_df,
            CUSTOMERS.key,
        )
        .groupBy("year", "month", "country")
        .agg(
            count("order_item_id").alias("item_count"),
            total("amount").alias("amount"),
            total("payment_amount").alias("paid"),
        )
    )
    with partition_sizing(fact_df):
        return materialize(report_df)
