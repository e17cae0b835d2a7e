"""What online customers buy over time: frequent purchase sequences and a sales forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators.forecast import forecast_months, month_number
from starspark.operators.sequences import dated_sets, frequent_sequences
from starspark.plans.retail import model_region_time_series, online_lines
from starspark.session import reliable_checkpoint, table_path
from starspark.sources.writers import load_replace

#: Percent of all customers who must have bought the models of a sequence in its order.
SEQUENCE_SHARE = 2
#: The latest month that the tested forecast may use, and the months that it looks ahead.
FORECAST_FROM = (2013, 11)
HORIZON = 6


def model_purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of two or more models that at least 2% of the online customers bought on successive dates."""
    bought = online_lines(spark, root).select(F.col("customerid").cast("long").alias("customerid"),
                                              F.to_date("orderdate").alias("date"), "model")
    histories = reliable_checkpoint(dated_sets(bought, "customerid", "date", "model"))
    customers = histories.count()
    found = frequent_sequences(histories.select("sequence"), customers, SEQUENCE_SHARE)
    return found.select(F.col("items").alias("models"), F.col("owners").alias("customers"),
                        (F.col("owners") / F.lit(max(1, customers))).alias("support"))


def compare_forecast(series: DataFrame, last: int, horizon: int = HORIZON) -> DataFrame:
    """Forecasts from the months up to number ``last`` beside the quantities that followed, 0 where a month has none."""
    ahead = forecast_months(series, "modelregion", "quantity", last, horizon)
    actual = series.select(F.col("modelregion").alias("_series"), F.col("calendaryear").alias("_year"),
                           F.col("month").alias("_month"), "quantity")
    same = (F.col("modelregion").eqNullSafe(F.col("_series")) & (F.col("calendaryear") == F.col("_year"))
            & (F.col("month") == F.col("_month")))
    return ahead.join(actual, same, "left").select("modelregion", "calendaryear", "month",
                                                   F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"), "forecast")


def model_region_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Bike sales forecast for December 2013 to May 2014 beside the actual ones, to judge the method.

    The six months after the data end are forecast from all months and stored.
    """
    series = reliable_checkpoint(model_region_time_series(spark, root))
    latest = series.agg(F.max(month_number("calendaryear", "month"))).first()[0]
    if latest is not None:
        load_replace(forecast_months(series, "modelregion", "quantity", latest, HORIZON),
                     table_path(spark, "retail", "modelregionforecast"))
    year, month = FORECAST_FROM
    return compare_forecast(series, year * 12 + month - 1)
