"""Forecast daily demand per product type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    dayofweek,
    explode,
    lit,
    median,
    sequence,
    to_date,
)

from ordermart.functions.money import coalesce_zero
from ordermart.operators.codes import decode
from ordermart.reports.measures import get_line_sales
from ordermart.sources.storage import materialize
from ordermart.sources.tables import SourceTables


def forecast_daily_demand(
    spark: SparkSession, source: str, first_day: str = "2016-10-03", days: int = 28
) -> DataFrame:
    """Forecast daily order line counts per valid product type, alongside the actuals.

    The forecast is the historical median of total demand on that weekday, multiplied by the type's
    share of all historical demand. The median is robust to outliers such as promotions and outages.
    """
    tables = SourceTables(spark, source)
    start = lit(first_day).cast("date")
    products = decode(tables["products"], tables["ref_codes"], "product_type")
    demand = materialize(
        get_line_sales(tables)
        .join(products.dropna(subset="product_type_code"), "product_id")
        .groupBy("product_type_code", to_date("date_order_placed").alias("day"))
        .agg(count("*").alias("lines"))
        .filter(col("day") < date_add(start, days))
    )
    history = demand.filter(col("day") < start)
    history_dates = sequence(F.min("day"), date_sub(start, 1))
    weekday_medians = (
        history.select(explode(history_dates).alias("day"))
        .join(history.groupBy("day").agg(F.sum("lines").alias("lines")), "day", "left")
        .groupBy(dayofweek("day").alias("weekday"))
        .agg(median(coalesce_zero("lines")).alias("usual_lines"))
    )
    shares = (
        history.groupBy("product_type_code")
        .agg(F.sum("lines").alias("sold"))
        .withColumn("share", col("sold") / history.select(F.sum("lines")).scalar())
    )
    return (
        shares.withColumn("day", explode(sequence(start, date_add(start, days - 1))))
        .withColumn("weekday", dayofweek("day"))
        .join(weekday_medians, "weekday", "left")
        .join(demand, ["product_type_code", "day"], "left")
        .select(
            "product_type_code",
            col("day").alias("forecast_date"),
            coalesce_zero("lines").alias("actual"),
            coalesce_zero(col("share") * col("usual_lines")).alias("forecast"),
        )
    )
