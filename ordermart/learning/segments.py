"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, greatest, lit, log1p, stddev_pop

from ordermart.reports.customers import compute_customer_activity
from ordermart.sources.tables import SourceTables

MEASURES = ("recency_days", "order_count", "amount")


def customer_segments(
    spark: SparkSession, source: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, frequency and spend (RFM).

    The log transform prevents a few outliers from forming their own clusters. Segment ids are
    arbitrary.
    """
    customers = compute_customer_activity(SourceTables(spark, source))
    log_cols = [log1p(greatest(measure, lit(0))) for measure in MEASURES]
    n_customers, means, stddevs = customers.select(
        count("*"), array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if n_customers == 0:
        return customers.withColumn("segment", lit(0))

    standardised = [
        (log_col - mean) / stddev if stddev else lit(0.0)
        for log_col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    estimator = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
