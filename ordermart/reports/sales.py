"""Sales reports by time, customer and product attributes, including lines of every status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    dayofweek,
    explode,
    expr,
    greatest,
    grouping,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    row_number,
    to_date,
    trunc,
    when,
    year,
)

from ordermart.functions.dates import is_weekend, month_start, sunday_week_number
from ordermart.functions.money import line_amount, coalesce_zero, total
from ordermart.functions.text import normalize_code
from ordermart.history.timeline import join_at_order_time, customer_periods
from ordermart.operators.joins import union_all
from ordermart.reports.measures import (
    get_line_sales,
    get_order_sales,
    normalize_product_types,
)
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables


def sales_calendar_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales by month, quarter, year and overall, with exact order and customer counts.

    Orders without a date are excluded. `grain` identifies each row's aggregation level. Distinct
    customers are counted separately at each level, since a customer may buy in several months.
    """
    date_col = "date_order_placed"
    period_cols = [year(date_col).alias("year"), quarter(date_col).alias("quarter")]
    per_customer = (
        get_order_sales(SourceTables(spark, source))
        .groupBy(*period_cols, month(date_col).alias("month"), "customer_id")
        .agg(
            F.sum("item_count").alias("item_count"),
            count("*").alias("order_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
        )
    )
    totals = per_customer.rollup("year", "quarter", "month").agg(
        F.sum("item_count").alias("item_count"),
        F.sum("order_count").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        coalesce_zero(F.sum("quantity")).alias("quantity"),
        total("amount").alias("amount"),
    )
    grain_labels = (
        when(isnotnull(period), period) for period in ("month", "quarter", "year")
    )
    return totals.select(coalesce(*grain_labels, lit("all")).alias("grain"), "*")


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales for every combination of product type, customer country and customer type.

    An order has one country and customer type but may have several product types. Counting it once
    per product type and once across all types makes distinct order counts additive in the cube.
    """
    tables = SourceTables(spark, source)
    type_col = "product_type_code"
    buyer_cols = ["country", "organisation_or_person"]
    sum_exprs = [
        F.sum("item_count").alias("item_count"),
        total("amount").alias("amount"),
    ]

    per_order = (
        tables["order_items"]
        .join(normalize_product_types(tables), "product_id", "left")
        .groupingSets([["order_id", type_col], ["order_id"]], "order_id", type_col)
        .agg(
            grouping(type_col).alias("all_types"),
            count("*").alias("item_count"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    buyers = tables["customers"].select(
        "customer_id", *(normalize_code(c).alias(c) for c in buyer_cols)
    )
    orders = (
        tables["customer_orders"]
        .join(buyers, "customer_id")
        .select("order_id", *buyer_cols)
    )
    base_totals = (
        per_order.join(orders, "order_id", "left")
        .groupBy("all_types", type_col, *buyer_cols)
        .agg(*sum_exprs, count("order_id").alias("order_count"))
    )

    base_cols = ["all_types", type_col]
    grouping_sets = [
        [*base_cols, *buyer_cols],
        [*base_cols, buyer_cols[0]],
        [*base_cols, buyer_cols[1]],
        base_cols,
    ]
    cube = base_totals.groupingSets(grouping_sets, *base_cols, *buyer_cols).agg(
        grouping_id().alias("buyer_bits"),
        *sum_exprs,
        F.sum("order_count").alias("order_count"),
    )
    grouping_id_expr = "int(4 * all_types + buyer_bits) AS rolled_up"
    return cube.selectExpr(
        grouping_id_expr, type_col, *buyer_cols, "item_count", "order_count", "amount"
    )


def weekly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by Sunday-based week, with weekend sales and week-over-week change.

    A week that crosses a year boundary is split in two. The change is null if there were no sales
    in the previous week of the same year.
    """
    order_date = to_date("date_order_placed")
    week_start = greatest(
        date_sub(order_date, dayofweek(order_date) - 1), trunc(order_date, "year")
    )
    weekly_totals = (
        get_order_sales(SourceTables(spark, source))
        .groupBy(
            year(order_date).alias("year"),
            sunday_week_number(order_date, within="year").alias("week_of_year"),
            week_start.alias("first_day"),
        )
        .agg(
            count("*").alias("order_count"),
            total("amount").alias("amount"),
            total(when(is_weekend(order_date), col("amount"))).alias("weekend_amount"),
        )
    )
    prev_week_window = (
        Window.partitionBy("year").orderBy("week_of_year").rangeBetween(-1, -1)
    )
    return weekly_totals.withColumn(
        "amount_change", col("amount") - F.max("amount").over(prev_week_window)
    )


def daily_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Build a gap-free daily sales series per product type, with 7-day and year-to-date sums.

    Each type has a row for every date from the first sale to the last, so charts and rolling sums
    need no gap filling. Lines with an unknown type form a separate series.
    """
    tables = SourceTables(spark, source)
    daily_sales = materialize(
        get_line_sales(tables)
        .join(normalize_product_types(tables), "product_id", "left")
        .groupBy("product_type_code", to_date("date_order_placed").alias("sale_date"))
        .agg(count("*").alias("item_count"), total(line_amount()).alias("amount"))
    )
    date_range = daily_sales.selectExpr(
        "sequence(min(sale_date), max(sale_date))"
    ).scalar()
    product_types = (
        daily_sales.select("product_type_code")
        .distinct()
        .withColumn("days", date_range)
    )
    date_spine = product_types.select(
        "product_type_code", explode("days").alias("sale_date")
    )
    series = (
        union_all([daily_sales, date_spine])
        .groupBy("product_type_code", "sale_date")
        .agg(
            coalesce_zero(F.sum("item_count")).alias("item_count"),
            total("amount").alias("amount"),
        )
    )
    rolling_window = (
        Window.partitionBy("product_type_code").orderBy("sale_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("product_type_code", year("sale_date")).orderBy(
        "sale_date"
    )
    return series.withColumns(
        {
            "amount_7d": F.sum("amount").over(rolling_window),
            "amount_ytd": F.sum("amount").over(ytd_window),
        }
    )


def sales_as_was_and_as_is(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly sales by the customer's country at order time and current country.

    Rows where the two differ show the sales that a report without history would misattribute.
    """
    tables = SourceTables(spark, source)
    country = normalize_code("country")
    current_country = F.max(when(isnull("valid_to"), country)).over(
        Window.partitionBy("customer_id")
    )
    periods = customer_periods(tables, "country").withColumns(
        {"country_then": country, "country_now": current_country}
    )
    return (
        join_at_order_time(
            tables,
            get_order_sales(tables),
            _backfill_initial_periods(periods),
            "customer",
        )
        .groupBy(
            month_start("date_order_placed").alias("order_month"),
            "country_then",
            "country_now",
        )
        .agg(F.sum("item_count").alias("item_count"), total("amount").alias("amount"))
    )


def payment_method_mix(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly sales by payment method, allocated evenly across each customer's methods.

    The source does not record which method paid for an order, and an unweighted join would count
    the order once per method. Sales of customers with no stored method fall under a null code.
    """
    tables = SourceTables(spark, source)
    sales = (
        get_order_sales(tables)
        .groupBy("customer_id", month_start("date_order_placed").alias("order_month"))
        .agg(F.sum("item_count").alias("item_count"), total("amount").alias("amount"))
    )
    customer_method_count = F.sum("count").over(Window.partitionBy("customer_id"))
    shares = (
        tables["customer_payment_methods"]
        .dropna(subset="customer_id")
        .groupBy(
            "customer_id",
            normalize_code("payment_method_code").alias("payment_method_code"),
        )
        .count()
        .withColumn("share", col("count") / customer_method_count)
    )
    return (
        sales.join(shares, "customer_id", "left")
        .fillna({"share": 1.0})
        .groupBy("order_month", "payment_method_code")
        .agg(
            expr("sum(share * item_count) AS item_share"),
            expr("sum(share * amount) AS amount_share"),
        )
    )


def _backfill_initial_periods(periods: DataFrame) -> DataFrame:
    """Prepend a period with a null `country_then` for customers first seen in the change feed."""
    is_first = (
        row_number().over(Window.partitionBy("customer_id").orderBy("valid_from")) == 1
    )
    period_expr = "struct(valid_from, valid_to, country_then)"
    backfill_expr = (
        "named_struct('valid_from', NULL, 'valid_to', valid_from, 'country_then', NULL)"
    )
    return periods.withColumn("arrives", is_first & isnotnull("valid_from")).selectExpr(
        "customer_id",
        "country_now",
        f"inline(if(arrives, array({period_expr}, {backfill_expr}), array({period_expr})))",
    )
