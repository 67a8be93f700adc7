"""Propensity models for repeat purchases and express shipping."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.nulls import present
from ordermill.functions.text import lower_trim, is_express
from ordermill.models.holdout import with_order_age
from ordermill.models.logistic import predict_probability
from ordermill.schemas import CLIENT_KEY
from ordermill.sources.scratch import materialize

REPEAT_DAYS = 56
EXPRESS_HOLDOUT_DAYS = 28

_HASHED_FEATURES = 1 << 12
_FEATURE_STEP = 0.1
_ACTIVITY_FEATURES = ["frequency", "silence", "tenure", "recent_frequency", "overdue"]


def repeat_purchase_scores(
    orders: DataFrame, holdout_days: int = REPEAT_DAYS
) -> DataFrame:
    """Return each client's probability of ordering in the latest `holdout_days`, with the actual outcome.

    The model is trained on the same target shifted back one period, so the holdout period doesn't
    leak into the features or the training labels.
    """
    orders_with_age = with_order_age(
        orders.where(present(*CLIENT_KEY, "order_datetime"))
    )
    daily_orders = materialize(
        orders_with_age.groupBy(*CLIENT_KEY, "age").agg(F.count("*").alias("orders"))
    )
    age = F.col("age")
    train_df = _build_activity_features(
        daily_orders.where(age >= holdout_days).withColumn("age", age - holdout_days),
        holdout_days,
    )
    encoder = VectorAssembler(inputCols=_ACTIVITY_FEATURES, outputCol="features")
    scored = predict_probability(
        train_df,
        "came_back",
        _ACTIVITY_FEATURES,
        encoder,
        _build_activity_features(daily_orders, holdout_days),
    )
    return scored.select(*CLIENT_KEY, "earlier_orders", "came_back", "probability")


def _build_activity_features(daily_orders: DataFrame, label_days: int) -> DataFrame:
    """Build log-scaled client features from before the latest `label_days`, and the `came_back` label from them."""
    days_before_cutoff = F.when(F.col("age") >= label_days, F.col("age") - label_days)
    clients = daily_orders.groupBy(*CLIENT_KEY).agg(
        F.sum(F.when(days_before_cutoff.isNotNull(), F.col("orders"))).alias(
            "earlier_orders"
        ),
        (F.min("age") < label_days).alias("came_back"),
        F.count(days_before_cutoff).alias("frequency"),
        F.min(days_before_cutoff).alias("silence"),
        F.max(days_before_cutoff).alias("tenure"),
        F.count_if(days_before_cutoff < label_days).alias("recent_frequency"),
    )
    avg_order_interval = (F.col("tenure") + label_days / 4) / F.col("frequency")
    return (
        clients.where(present("earlier_orders"))
        .withColumn("overdue", F.col("silence") / avg_order_interval)
        .withColumns(
            {
                name: F.rint(F.log1p(name) / _FEATURE_STEP) * _FEATURE_STEP
                for name in _ACTIVITY_FEATURES
            }
        )
    )


def express_propensity(
    orders: DataFrame, holdout_days: int = EXPRESS_HOLDOUT_DAYS
) -> DataFrame:
    """Predict the probability of express shipping for orders in the latest `holdout_days`, training on earlier ones."""
    features = {
        "category": F.col("category"),
        "payment": lower_trim("method_of_payment"),
        "hour": F.hour("order_datetime"),
    }
    orders_with_age = with_order_age(
        orders.where(present("ship_mode", "order_datetime"))
    )
    features_df = orders_with_age.withColumns(features).select(
        "seq", is_express().alias("is_express"), "age", *features
    )
    is_holdout = F.col("age") < holdout_days
    feature_cols = list(features)
    encoder = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    scored = predict_probability(
        features_df.where(~is_holdout),
        "is_express",
        feature_cols,
        encoder,
        features_df.where(is_holdout),
    )
    return scored.select("seq", "is_express", "probability")
