"""Product reports: sales rankings, price realisation, return rates and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from ordermart.functions.dates import month_start
from ordermart.functions.money import line_amount, coalesce_zero, total
from ordermart.functions.text import normalize_code
from ordermart.history.timeline import join_at_order_time, product_periods
from ordermart.operators.baskets import (
    Baskets,
    frequent_itemsets,
    neighbour_counts,
    page_rank,
)
from ordermart.operators.joins import lookup
from ordermart.operators.ordering import running_totals
from ordermart.operators.sizing import partition_sizing
from ordermart.reports.measures import get_line_sales, normalize_product_types
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables


def top_products(spark: SparkSession, source: str, places: int = 10) -> DataFrame:
    """Rank the best-selling products per product type and month.

    Products are ranked by sales amount, with ties broken by ascending product ID.
    """
    tables = SourceTables(spark, source)
    sales_df = (
        get_line_sales(tables)
        .groupBy("product_id", month_start("date_order_placed").alias("order_month"))
        .agg(
            coalesce_zero(F.sum("order_item_quantity")).alias("quantity"),
            total(line_amount()).alias("amount"),
        )
    )
    partition_cols = ["order_month", "product_type_code"]
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("amount"), "product_id")
    )
    # Spark also applies the rank limit before the shuffle, so no task gets a full window partition.
    return (
        sales_df.join(normalize_product_types(tables), "product_id")
        .withColumn("sales_rank", rank)
        .filter(col("sales_rank") <= places)
        .select(
            *partition_cols,
            "sales_rank",
            "product_id",
            "product_name",
            "quantity",
            "amount",
        )
    )


def product_abc_classes(
    spark: SparkSession, source: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products as A, B or C by the cumulative sales share of higher-ranked products.

    A product is class A if that share is below `a_percent`, B if it is below `b_percent`, and C
    otherwise. Products without positive sales are excluded.
    """
    sales_df = (
        SourceTables(spark, source)["order_items"]
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(total(line_amount()).alias("amount"))
        .filter("amount > 0")
    )
    ranked_df = running_totals(
        sales_df,
        order=[desc("amount"), "product_id"],
        totals={"sales_rank": lit(1), "cumulative_amount": col("amount")},
    )
    preceding_sales_x100 = (col("cumulative_amount") - col("amount")) * 100
    abc_class = (
        when(preceding_sales_x100 < col("overall") * a_percent, "A")
        .when(preceding_sales_x100 < col("overall") * b_percent, "B")
        .otherwise("C")
    )
    total_sales = ranked_df.select(F.sum("amount")).scalar()
    return (
        ranked_df.withColumn("overall", total_sales)
        .withColumn("abc_class", abc_class)
        .drop("overall")
    )


def price_realisation(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's ratio of charged amount to list amount, using order-time list prices.

    A `realisation` of 0.9 means an average discount of 10%. Only lines with a positive quantity,
    a price, an order date and a positive list price are included.
    """
    tables = SourceTables(spark, source)
    sales_df = get_line_sales(tables).filter(
        "order_item_quantity > 0 AND order_item_price IS NOT NULL"
    )
    return (
        join_at_order_time(
            tables, sales_df, product_periods(tables, "product_price"), "product"
        )
        .filter("product_price > 0")
        .groupBy("product_id")
        .agg(
            count("*").alias("item_count"),
            expr("count_if(order_item_price < product_price) AS discounted_items"),
            total(expr("order_item_quantity * product_price")).alias("list_amount"),
            total(line_amount()).alias("charged_amount"),
        )
        .withColumn("realisation", expr("double(charged_amount) / double(list_amount)"))
    )


def return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report returned and cancelled lines per product, with product and product type return rates.

    Cancelled lines cannot be returned, so they are excluded from the denominator.
    """
    tables = SourceTables(spark, source)
    status = normalize_code("order_item_status_code")
    product_counts_df = (
        tables["order_items"]
        .groupBy("product_id")
        .agg(
            count("*").alias("item_count"),
            count_if(status == "RETURNED").alias("returned_items"),
            count_if(status == "CANCELLED").alias("cancelled_items"),
        )
        .join(normalize_product_types(tables), "product_id")
        # Wrap the type in a struct to make the join key null-safe.
        .withColumn("type", struct("product_type_code"))
    )
    returned_count = col("returned_items")
    non_cancelled_count = col("item_count") - col("cancelled_items")
    type_rates_df = product_counts_df.groupBy("type").agg(
        try_divide(F.sum(returned_count), F.sum(non_cancelled_count)).alias(
            "type_return_rate"
        )
    )
    return lookup(product_counts_df, type_rates_df, "type", "inner").select(
        "product_id",
        "product_type_code",
        "item_count",
        "returned_items",
        "cancelled_items",
        try_divide(returned_count, non_cancelled_count).alias("return_rate"),
        "type_return_rate",
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_support: int = 5
) -> DataFrame:
    """Find product pairs and triples that occur in at least `min_support` orders, with their lift.

    A lift of 3 means the products co-occur three times as often as expected by chance. Products
    within an itemset are sorted by ID; `product_c` is null for pairs.
    """
    items_df = SourceTables(spark, source)["order_items"]
    with partition_sizing(items_df):
        baskets = Baskets.of(items_df, "order_id", "product_id")
        order_count = baskets.lines.select(count_distinct("basket")).scalar()
        itemsets_df = materialize(
            frequent_itemsets(baskets, min_support).withColumn("orders", order_count)
        )
    return itemsets_df.selectExpr(
        *(
            f"get(sort_array(items), {i}) AS product_{suffix}"
            for i, suffix in enumerate("abc")
        ),
        "support",
        "aggregate(item_supports, support / orders, (lift, own) -> lift * orders / own) AS lift",
    )


def product_affinity_rank(
    spark: SparkSession, source: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph.

    Each edge is weighted by the number of orders containing both products. A high `score` indicates
    a product that is central to the graph; `neighbours` is the number of adjacent products.
    """
    items_df = SourceTables(spark, source)["order_items"]
    with partition_sizing(items_df):
        baskets = Baskets.of(items_df, "order_id", "product_id")
        ranked_df = neighbour_counts(baskets).join(
            page_rank(baskets, damping, iterations), "item"
        )
        return materialize(ranked_df.withColumnRenamed("item", "product_id"))
