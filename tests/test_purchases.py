"""Purchase sequences against a plain search, and forecasts against what followed."""

from itertools import product

from pyspark.sql import functions as F

from support import data_root
from starspark.operators.forecast import forecast_months
from starspark.operators.sequences import dated_sets, frequent_sequences
from starspark.plans.purchases import model_region_forecast
from starspark.plans.retail import model_region_time_series

BOUGHT = [(1, 1, "a"), (1, 1, "b"), (1, 2, "a"), (1, 3, "c"), (2, 1, "a"), (2, 5, "c"), (2, 5, "c"), (2, 6, "b"),
          (3, 1, "c"), (3, 2, "a"), (3, 3, "a"), (3, 4, "c"), (4, 1, "b"), (4, 2, None), (5, 1, None)]


def contains(days, wanted):
    at = 0
    for day in days:
        at += at < len(wanted) and wanted[at] in day
    return at == len(wanted)


def test_sequences_equal_a_plain_search(spark):
    rows = spark.createDataFrame(BOUGHT, "owner int, day int, item string")
    got = {tuple(r["items"]): r.owners for r in
           frequent_sequences(dated_sets(rows, "owner", "day", "item").select("sequence"), 5, 40).collect()}
    histories = [[{i for o, d, i in BOUGHT if (o, d) == (owner, day)} for day in range(1, 7)] for owner in range(1, 6)]
    counts = {s: sum(contains(h, s) for h in histories) for n in (2, 3, 4) for s in product("abc", repeat=n)}
    assert got == {s: n for s, n in counts.items() if n >= 2}
    assert got[("a", "a", "c")] == 2


def test_no_purchases(spark):
    rows = spark.createDataFrame([], "owner int, day int, item string")
    assert frequent_sequences(dated_sets(rows, "owner", "day", "item").select("sequence"), 0, 2).count() == 0


def test_forecast_uses_past_months_only(spark):
    schema = "series string, calendaryear int, month int, quantity long"
    past = [("a", 2012, m, 10) for m in range(1, 13)] + [(None, 2012, 12, 12)]
    forecast = lambda rows: sorted(tuple(r) for r in forecast_months(
        spark.createDataFrame(rows, schema), "series", "quantity", 2012 * 12 + 11, 2).fillna("", ["series"]).collect())
    got = forecast(past)
    assert [r[:3] for r in got] == [("", 2013, 1), ("", 2013, 2), ("a", 2013, 1), ("a", 2013, 2)]
    assert all(r[3] >= 0 for r in got)
    assert forecast(past + [("a", 2013, 1, 9999)]) == got


def test_forecast_beats_the_mean_of_the_last_year(spark):
    root = data_root()
    ahead = model_region_forecast(spark, root)
    at = F.col("calendaryear") * 100 + F.col("month")
    mean = model_region_time_series(spark, root).where(at.between(201212, 201311)).groupBy("modelregion").agg(
        (F.sum("quantity") / 12).alias("mean"))
    error, plain = ahead.join(mean, "modelregion", "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("quantity"))),
        F.sum(F.abs(F.coalesce("mean", F.lit(0)) - F.col("quantity")))).first()
    assert error <= plain
