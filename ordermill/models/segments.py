"""Client segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.clients import client_activity
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize

SEGMENTS = 5
SEEDS = (1, 2, 3)
# Grid cell width, in standard deviations.
CELL_WIDTH = 0.05

_RFM_FEATURES = {
    "recency": "recency_days",
    "frequency": "order_count",
    "spend": "total_revenue",
}


def client_segments(orders: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Cluster clients with k-means on log-transformed, standardized RFM features.

    Centroids are fitted to the weighted cells of a fine grid, so the training set barely grows with the
    client count. The lowest-cost model across several seeds assigns each client to the nearest centroid.
    """
    clients = client_activity(orders)
    features_df = _standardize_features(clients)
    cells = materialize(
        features_df.groupBy(
            *(
                F.floor(F.col(feature) / CELL_WIDTH).alias(f"{feature}_cell")
                for feature in _RFM_FEATURES
            )
        ).agg(
            F.count("*").alias("clients"),
            *(F.avg(feature).alias(feature) for feature in _RFM_FEATURES),
        )
    )
    if cells.count() < 2:
        return clients.withColumn("segment", F.lit(0))

    vectorize = VectorAssembler(
        inputCols=list(_RFM_FEATURES), outputCol="features"
    ).transform
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            tol=0.01,
            weightCol="clients",
            predictionCol="segment",
        )
        for seed in SEEDS
    ]
    models = run_concurrently(
        orders.sparkSession,
        [partial(kmeans.fit, vectorize(cells)) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectorize(features_df)).select(
        *clients.columns, "segment"
    )


def _standardize_features(clients: DataFrame) -> DataFrame:
    log_features = clients.withColumns(
        {
            feature: F.log1p(F.greatest(column, F.lit(0)))
            for feature, column in _RFM_FEATURES.items()
        }
    )
    moments = log_features.agg(
        *(
            F.array(F.avg(feature), F.stddev_pop(feature)).alias(feature)
            for feature in _RFM_FEATURES
        )
    ).first()
    return log_features.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in moments.asDict().items()
        }
    )
