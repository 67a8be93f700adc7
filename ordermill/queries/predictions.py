"""Forecasts, scores and recommendations. Most include holdout actuals for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import (
    demand,
    elasticity,
    filing,
    propensity,
    recommendations,
    segments,
)
from ordermill.queries.inputs import read_catalog, read_orders
from ordermill.sources.tables import read_table


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts daily units per category for the latest two weeks from the preceding weeks."""
    return demand.demand_forecast(read_orders(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigns each client to one of five segments by recency, frequency and spend."""
    return segments.client_segments(read_orders(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommends ten new products for each client."""
    return recommendations.product_recommendations(read_orders(spark, data_dir))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts each client's probability of ordering again within eight weeks."""
    return propensity.repeat_purchase_scores(read_orders(spark, data_dir))


def express_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the probability that each recent order requests same-day shipping."""
    return propensity.express_propensity(read_orders(spark, data_dir))


def sub_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts each product's category and sub-category from its name."""
    return filing.sub_category_suggestions(read_catalog(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates the price elasticity of demand per sub-category."""
    return elasticity.price_elasticity(read_table(spark, data_dir, "past_sales"))
