"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from tallyhouse.analytics.sales import filter_by_status
from tallyhouse.functions.money import money_sum_or_zero
from tallyhouse.scratch import materialize

RFM_COLUMNS = ["recency_days", "order_count", "revenue"]


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers with completed orders using k-means. Segment 1 has the highest spend.

    Recency is relative to the latest completed order in the data. The RFM features are long-tailed,
    so they are log-transformed and scaled to unit variance before clustering.
    """
    customers = (
        filter_by_status(orders)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
    )
    customers = materialize(customers, "customer_measures")
    last_day = customers.agg(F.max(unix_date("last_order"))).first()[0]
    recency = lit(last_day or 0) - unix_date("last_order")
    customers = customers.withColumn("recency_days", recency).select(
        "customer_id", *RFM_COLUMNS
    )
    if last_day is None:
        return customers.withColumn("segment", lit(1))

    log_features = [
        log1p(greatest(col(column).cast("double"), lit(0.0))) for column in RFM_COLUMNS
    ]
    stddevs = customers.agg(*map(stddev_pop, log_features)).first()
    scaled = [
        feature / (stddev or 1.0) for feature, stddev in zip(log_features, stddevs)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(scaled)))
    model = KMeans(k=num_segments, seed=seed, tol=0.02).fit(features_df)

    centroid_revenue = [
        centroid[RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenue)), key=lambda cluster: -centroid_revenue[cluster]
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
