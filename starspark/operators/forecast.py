"""Monthly forecasts of many small series that share one trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE_MONTHS = 12


def month_number(year: str | Column, month: str | Column) -> Column:
    """Months since year 0."""
    return (F.col(year) if isinstance(year, str) else year) * 12 + (F.col(month) if isinstance(month, str) else month) - 1


def forecast_months(series: DataFrame, key: str, value: str, last: int, horizon: int) -> DataFrame:
    """``key, calendaryear, month, forecast`` for the ``horizon`` months after month number ``last``.

    ``series`` has ``calendaryear``, ``month`` and ``value`` per key; only months up to ``last`` are used, and a month
    without a row counts 0. Single series are too small for a trend of their own. So a straight line is fitted to the
    monthly sum of all series, from their second month on as the first is rarely whole, and each series gets its share
    of the latest twelve months. Forecasts are never negative.
    """
    past = series.select(key, month_number("calendaryear", "month").alias("at"), F.col(value).alias("value")).where(
        F.col("at") <= last)
    sums = past.groupBy("at").agg(F.sum("value").alias("value"))
    months = sums.agg(F.min("at").alias("first")).select(
        F.explode(F.sequence(F.least(F.col("first") + 1, F.lit(last)), F.lit(last))).alias("at"))
    value = F.coalesce(F.col("value"), F.lit(0)).cast("double")
    at = F.col("at").cast("double")
    recent = F.col("at") > last - SHARE_MONTHS
    # A few dozen months in one task and in order: equal input gives the same line to the last digit.
    ordered = months.join(sums, "at", "left").coalesce(1).sortWithinPartitions("at")
    line = ordered.agg(F.regr_slope(value, at).alias("slope"), F.avg(value).alias("mean"), F.regr_intercept(value, at).alias("start"))
    total = F.greatest(F.lit(0.0), F.coalesce(F.col("start") + F.col("slope") * F.col("at"), "mean"))
    ahead = F.sequence(F.lit(last + 1), F.lit(last + horizon))
    totals = line.select("*", F.explode(ahead).alias("at")).select("at", total.alias("total"))
    parts = past.groupBy(key).agg(F.coalesce(F.sum(F.when(recent, F.col("value"))), F.lit(0)).cast("double").alias("part"))
    whole = past.where(recent).agg(F.sum("value").cast("double").alias("whole")).first()[0] or 1.0
    return parts.select(key, "part", F.explode(ahead).alias("at")).join(totals, "at").select(
        key, F.floor(F.col("at") / 12).cast("int").alias("calendaryear"), (F.col("at") % 12 + 1).cast("int").alias("month"),
        (F.col("part") / whole * F.col("total")).alias("forecast"))
