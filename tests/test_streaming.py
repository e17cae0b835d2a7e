"""Streaming loads: results independent of batch boundaries, restarts and replays."""

import os

from pyspark.sql import functions as F

from starspark.streaming import loads


def batches(spark, name, folder):
    return len([f for f in os.listdir(f"{loads.stream_checkpoint(spark, name, folder)}/commits") if f.isdigit()])


def test_many_files_arrive_in_few_batches(spark, tmp_path):
    lines = spark.range(60).selectExpr("id div 3 salesorderid", "id % 50 salesorderdetailid")
    folder = str(tmp_path / "lines")
    lines.repartition(30).write.parquet(folder)
    out = loads.order_lines_stream_load(spark, folder, lines.schema, files_per_batch=2)
    assert sorted(r.salesorderdetailid for r in out.collect()) == list(range(50))
    assert 1 < batches(spark, "order_lines", folder) <= 8


def test_daily_sales_of_many_files_take_few_batches(spark, tmp_path):
    orders = spark.range(60).selectExpr("id % 50 salesorderid", "timestamp_ntz'2012-01-01' orderdate",
                                        "cast(2 as decimal(19,4)) subtotal", "cast(3 as decimal(19,4)) totaldue")
    folder = str(tmp_path / "headers")
    orders.repartition(30).write.parquet(folder)
    out = loads.daily_sales_stream(spark, folder, orders.schema).collect()
    assert [(r.orders, int(r.subtotal), int(r.totaldue)) for r in out] == [(50, 100, 150)]
    assert 1 < batches(spark, "daily_sales", folder) <= 8


def test_medals_of_many_files_take_few_batches(spark, tmp_path):
    medals = spark.range(60).selectExpr("'A' country_name", "'GOLD' medal_type")
    folder = str(tmp_path / "medals")
    medals.repartition(30).write.parquet(folder)
    assert [r.medals for r in loads.medal_tally_stream(spark, folder, medals.schema).collect()] == [60]
    assert 1 < batches(spark, "medal_tally", folder) <= 8


def test_medal_tally_resumes(spark, tmp_path):
    rows = [("A", "GOLD"), ("A", "GOLD"), ("B", "SILVER"), ("A", "BRONZE"), ("B", "SILVER")]
    df = spark.createDataFrame([(c, m, i % 2) for i, (c, m) in enumerate(rows)], "country_name string, medal_type string, _part int")
    folder = str(tmp_path / "landing")
    df.where(F.col("_part") == 0).drop("_part").write.parquet(folder)
    schema = spark.read.parquet(folder).schema
    first = {(r.country_name, r.medal_type): r.medals for r in loads.medal_tally_stream(spark, folder, schema).collect()}
    assert sum(first.values()) == 3
    df.where("_part = 1").drop("_part").write.mode("append").parquet(folder)
    again = {(r.country_name, r.medal_type): r.medals for r in loads.medal_tally_stream(spark, folder, schema).collect()}
    assert again == {("A", "GOLD"): 2, ("B", "SILVER"): 2, ("A", "BRONZE"): 1}
    rerun = {(r.country_name, r.medal_type): r.medals for r in loads.medal_tally_stream(spark, folder, schema).collect()}
    assert rerun == again


def test_order_lines_append_only_new_keys(spark, tmp_path):
    df = spark.createDataFrame([(1, 10, "x"), (1, 10, "x"), (2, 11, "y"), (3, 12, "z")],
                               "salesorderid long, salesorderdetailid long, note string")
    folder = str(tmp_path / "lines")
    df.limit(2).write.parquet(folder)
    schema = df.schema
    assert loads.order_lines_stream_load(spark, folder, schema).count() == 1
    df.write.mode("append").parquet(folder)
    out = loads.order_lines_stream_load(spark, folder, schema)
    assert sorted(r.salesorderdetailid for r in out.collect()) == [10, 11, 12]
    assert os.path.isdir(folder)


def test_order_lines_compare_with_the_table_itself(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, 10), (2, 11), (2, None)], "salesorderid long, salesorderdetailid long")
    folder = str(tmp_path / "lines")
    lines.coalesce(1).write.parquet(folder)
    assert loads.order_lines_stream_load(spark, folder, lines.schema).count() == 3
    # A stream that has lost its progress reads everything again, here together with one more line.
    monkeypatch.setattr(loads, "stream_checkpoint", lambda *_: str(tmp_path / "fresh"))
    spark.createDataFrame([(3, 12), (2, 11)], lines.schema).coalesce(1).write.mode("append").parquet(folder)
    for _ in range(2):
        out = loads.order_lines_stream_load(spark, folder, lines.schema).collect()
        assert sorted((r.salesorderid, r.salesorderdetailid or 0) for r in out) == [(1, 10), (2, 0), (2, 11), (3, 12)]


def test_daily_sales_counts_late_rows(spark, tmp_path):
    import datetime as dt
    import decimal

    d = decimal.Decimal
    early = [(1, dt.datetime(2012, 1, 1), d("10"), d("11"), dt.datetime(2012, 1, 2))]
    later = [(2, dt.datetime(2012, 1, 5), d("5"), None, dt.datetime(2012, 1, 6)),
             (3, dt.datetime(2012, 1, 1), d("1"), d("2"), dt.datetime(2013, 1, 1)),
             (1, dt.datetime(2012, 1, 1), d("10"), d("11"), dt.datetime(2012, 1, 2))]
    schema = ("salesorderid long, orderdate timestamp_ntz, subtotal decimal(19,4), totaldue decimal(19,4), "
              "modifieddate timestamp_ntz")
    folder = str(tmp_path / "headers")
    spark.createDataFrame(early, schema).write.parquet(folder)
    loads.daily_sales_stream(spark, folder, spark.read.parquet(folder).schema)
    spark.createDataFrame(later, schema).write.mode("append").parquet(folder)
    out = {r.order_date: (r.orders, float(r.subtotal), r.totaldue)
           for r in loads.daily_sales_stream(spark, folder, spark.read.parquet(folder).schema).collect()}
    assert out == {dt.date(2012, 1, 1): (2, 11.0, d("13.0000")), dt.date(2012, 1, 5): (1, 5.0, None)}
