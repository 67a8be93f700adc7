"""Weighted logistic regression on pre-aggregated training data.

Rows with identical features and label are collapsed into counts, so each optimizer iteration scans
a small table regardless of the length of the history.
"""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources.scratch import materialize

REGULARIZATION = 1e-3
MAX_ITERATIONS = 25
TOLERANCE = 1e-4


def predict_probability(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    encoder: Transformer,
    scoring_df: DataFrame,
) -> DataFrame:
    """Fit on `train_df` and add to `scoring_df` the `probability` that the boolean `label_col` is true.

    `encoder` converts the feature columns to the `features` vector. If the training data has fewer
    than two classes, every row gets the Laplace-smoothed base rate.
    """
    weighted_df = materialize(
        train_df.groupBy(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        ).count()
    )
    class_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return scoring_df.withColumn(
            "probability",
            F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)),
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(encoder.transform(weighted_df))
    # Clear the training summary: it would serialize the session to executors, which fails once a metric was observed.
    model._java_obj.setSummary(scoring_df.sparkSession._jvm.scala.Option.empty())
    predictions = model.transform(encoder.transform(scoring_df))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
