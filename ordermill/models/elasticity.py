"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import is_finite
from ordermill.functions.nulls import present
from ordermill.schemas import PRODUCT_KEY

# Minimum sum of squared log-price deviations needed for a meaningful estimate.
MIN_PRICE_VARIATION = 1e-6


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate elasticity per sub-category by regressing log quantity on log price with product fixed effects.

    Pooling per-product moments uses only within-product variation, so cheap products that sell
    in bulk don't confound the price effect.
    """
    amount = F.col("sales")
    quantity = F.col("quantity")
    log_price = F.ln(amount / quantity)
    log_quantity = F.ln(quantity)
    product_moments = (
        sales.where(
            present(*PRODUCT_KEY) & (quantity > 0) & (amount > 0) & is_finite(amount)
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxx(log_quantity, log_price).alias("variation"),
            F.regr_sxy(log_quantity, log_price).alias("covariation"),
        )
    )
    variation = F.sum("variation")
    return product_moments.groupBy("category", "sub_category").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("product_count"),
        F.when(
            variation >= MIN_PRICE_VARIATION, F.sum("covariation") / variation
        ).alias("elasticity"),
    )
