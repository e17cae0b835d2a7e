"""Ranked lookups, star joins, aggregates on detail rows, updates, defaults and table definitions."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starspark.operators.relational import (aggregate_join_back, apply_defaults, define_tables, line_total,
                                            priority_lookup, register_keyed_table, star_join, total_due,
                                            update_from, update_where)


def test_priority_lookup_first_non_null_source_wins(spark):
    names = spark.createDataFrame([("A",), ("B",), ("C",)], "name string")
    first = spark.createDataFrame([("A", "AAA"), ("A", "AAB"), ("B", None)], "n string, code string")
    second = spark.createDataFrame([("B", "BBB"), ("A", "ZZZ")], "n string, code string")
    out = {r.name: r.code for r in priority_lookup(names, "name", [(first, "n", "code"), (second, "n", "code")],
                                                   "code").collect()}
    assert out == {"A": "AAA", "B": "BBB", "C": None}


def test_star_join_keeps_fact_rows(spark):
    fact = spark.createDataFrame([(1, 10), (2, 99)], "k int, v int")
    dim = spark.createDataFrame([(1, "one")], "k int, name string")
    assert star_join(fact, [(dim, "k")]).count() == 2


def test_aggregate_join_back(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 1.0)], "o int, d double")
    out = sorted((r.o, r.d, r.mean) for r in aggregate_join_back(df, ["o"], {"mean": F.avg("d")}).collect())
    assert out == [(1, 2.0, 3.0), (1, 4.0, 3.0), (2, 1.0, 1.0)]


def test_updates(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 7)], "id int, s string, n int")
    upd = update_where(df, "s", "z", F.col("n") > 6)
    assert [r.s for r in upd.orderBy("id").collect()] == ["a", "b", "z"]
    src = spark.createDataFrame([(2, "B")], "id int, s string")
    out = update_from(df, src, ["id"], ["s"])
    assert [r.s for r in out.orderBy("id").collect()] == ["a", "B", "c"]


def test_defaults_and_computed_columns(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("flag", T.IntegerType()),
                           T.StructField("note", T.StringType())])
    df = spark.createDataFrame([(1, None)], "id int, flag int")
    row = apply_defaults(df, schema, {"flag": 0}).first()
    assert tuple(row) == (1, 0, None)
    lines = spark.createDataFrame([(2, 10.0, 0.5, 1.0, 2.0, None)], "q int, p double, d double, s double, t double, f double")
    r = lines.select(line_total("q", "p", "d").alias("lt"), total_due("s", "t", "f").alias("td")).first()
    assert (r.lt, r.td) == (10.0, 3.0)


def test_keyed_table_and_definitions(spark):
    df = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (2, None, 1)], "k int, v string, t int")
    out = register_keyed_table(df, "keyed_demo", ["k"], types={"k": "bigint"}, defaults={"v": "?"}, order=["t"])
    assert sorted(tuple(r) for r in spark.table("keyed_demo").collect()) == [(1, "y", 2), (2, "?", 1)]
    assert out.schema["k"].dataType == T.LongType()
    created = define_tables(spark, "demo_dw", {"dimx": "id INT, name STRING"}, {"dimx": "a test dimension"})
    assert created == ["demo_dw.dimx"]
    assert spark.table("demo_dw.dimx").columns == ["id", "name"]
