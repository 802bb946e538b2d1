"""K-means customer segmentation, complementing the rule-based segments."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starhouse.functions import all_not_null
from starhouse.plans.reports import aggregate_customer_activity
from starhouse.plans.warehouse import DIM_CUSTOMERS, Warehouse
from starhouse.session import run_concurrently
from starhouse.sources.scratch import materialize

MEASURES = ("total_orders", "total_sales", "recency_months")
_RESTARTS = 4


def cluster_customers(
    spark: SparkSession, location: str, clusters: int = 5, as_of: datetime | None = None
) -> DataFrame:
    """Cluster customers with purchases on log-transformed, standardised order count, spend and recency.

    K-means is fitted on the distinct feature vectors, weighted by customer count. Each customer is
    then assigned to the nearest centroid of the model with the lowest training cost.
    """
    warehouse = Warehouse.open(spark, location, as_of)
    fact_df = warehouse.fact(true_keys=[DIM_CUSTOMERS]).filter(
        all_not_null("customer_key")
    )
    customers_df = materialize(
        aggregate_customer_activity(fact_df, warehouse.as_of).select(
            "customer_key", *MEASURES
        )
    )
    log_features = [log1p(greatest(name, lit(0))) for name in MEASURES]
    moments = customers_df.agg(
        *(struct(avg(x), F.round(stddev_pop(x), 12)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers_df.withColumn("cluster_id", lit(0))
    scaled_features = [
        (x - mean) / stddev
        for x, (mean, stddev) in zip(log_features, moments, strict=True)
        if stddev
    ]

    point_counts_df = customers_df.groupBy(array(*scaled_features).alias("point")).agg(
        count("*").alias("customers")
    )
    training_df = materialize(point_counts_df.orderBy("point")).withColumn(
        "features", array_to_vector("point")
    )
    kmeans = partial(
        KMeans,
        k=clusters,
        weightCol="customers",
        predictionCol="cluster_id",
        maxIter=100,
        tol=5e-3,
    )
    models = run_concurrently(
        spark,
        *(partial(kmeans(seed=seed).fit, training_df) for seed in range(_RESTARTS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        customers_df.withColumn("features", array_to_vector(array(*scaled_features)))
    ).drop("features")
