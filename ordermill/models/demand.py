"""Forecast daily unit demand per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.nulls import null_to_zero, present
from ordermill.functions.times import order_date
from ordermill.sources.scratch import materialize

HORIZON_DAYS = 14
LEVEL_DAYS = 28
PROFILE_DAYS = 26 * 7
# Additive smoothing: units added to each weekday to shrink the profile towards a uniform week.
PROFILE_PRIOR_UNITS = 5


def demand_forecast(orders: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the latest `horizon` days from earlier orders and return forecasts alongside actuals.

    The baseline is the daily mean of the preceding four weeks. The forecast scales it by a day-of-week
    seasonal index estimated from the category's units over the preceding 26 weeks.
    """
    daily_units = materialize(
        orders.where(present("category", "order_datetime") & (F.col("quantity") > 0))
        .groupBy("category", order_date().alias("order_date"))
        .agg(F.sum("quantity").alias("units"))
    )
    cutoff_date = F.date_sub(daily_units.select(F.max("order_date")).scalar(), horizon)
    age, units = F.col("age"), F.col("units")
    history = daily_units.withColumn("last_known", cutoff_date).withColumn(
        "age", F.datediff("last_known", "order_date")
    )
    units_by_weekday = [
        total(F.when((age < PROFILE_DAYS) & (F.weekday("order_date") == day), units))
        + PROFILE_PRIOR_UNITS
        for day in range(7)
    ]
    models = (
        history.where(age >= 0)
        .groupBy("category", "last_known")
        .agg(
            (total(F.when(age < LEVEL_DAYS, units)) / LEVEL_DAYS).alias(
                "baseline_units"
            ),
            F.array(
                *(
                    7 * weekday_units / sum(units_by_weekday)
                    for weekday_units in units_by_weekday
                )
            ).alias("profile"),
        )
    )
    forecast_dates = F.sequence(
        F.date_add("last_known", 1), F.date_add("last_known", horizon)
    )
    forecast = F.col("baseline_units") * F.get("profile", F.weekday("order_date"))
    return (
        models.withColumn("order_date", F.explode(forecast_dates))
        .join(daily_units, ["category", "order_date"], "left")
        .withColumns({"actual_units": null_to_zero(units), "forecast_units": forecast})
        .select(
            "category", "order_date", "actual_units", "baseline_units", "forecast_units"
        )
    )
