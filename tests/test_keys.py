"""Surrogate keys, de-duplication and lookups."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starspark.operators.keys import (add_unknown_member, dedupe_keep, lookup_surrogate_keys, small_surrogate_keys,
                                      surrogate_keys)


def test_surrogate_keys_are_gap_free_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    keyed = surrogate_keys(df.repartition(7), ["g", "v"], "k", num_partitions=5)
    rows = keyed.orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 5001))
    expected = sorted((r.g, r.v) for r in df.collect())
    assert [(r.g, r.v) for r in rows] == expected


def test_surrogate_keys_unchanged_by_input_partitioning(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("name"))
    a = {r.name: r.k for r in surrogate_keys(df.repartition(1), ["name"], "k").collect()}
    b = {r.name: r.k for r in surrogate_keys(df.repartition(9), ["name"], "k", num_partitions=3).collect()}
    assert a == b


def test_surrogate_keys_put_null_last_and_honour_start(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "x string")
    rows = surrogate_keys(df, ["x"], "k", start=10).orderBy("k").collect()
    assert [(r.k, r.x) for r in rows] == [(10, "a"), (11, "b"), (12, None)]


def test_small_surrogate_keys_match_distributed(spark):
    df = spark.range(0, 300).select((F.col("id") * 13 % 300).alias("v"))
    a = sorted(tuple(r) for r in small_surrogate_keys(df, ["v"], "k").collect())
    b = sorted(tuple(r) for r in surrogate_keys(df, ["v"], "k").collect())
    assert a == b


def test_dedupe_keep_last_and_first(spark):
    df = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "only", 5), (1, "mid", 1)], "id int, v string, t int")
    last = {r.id: r.v for r in dedupe_keep(df, ["id"], ["t"], keep="last").collect()}
    first = {r.id: r.t for r in dedupe_keep(df, ["id"], ["t"], keep="first").collect()}
    assert last == {1: "new", 2: "only"}
    assert first == {1: 1, 2: 5}


def test_lookup_never_fans_out(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "nk string")
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, "c")], "sk int, nk string")
    out = lookup_surrogate_keys(fact, dim, ["nk"], ["nk"], "sk")
    assert out.count() == 4
    assert sorted((r.nk or "", r.sk or 0) for r in out.collect()) == [("", 0), ("a", 2), ("a", 2), ("b", 0)]


def test_add_unknown_member(spark):
    dim = spark.createDataFrame([(1, 10, "x"), (2, 20, "y")], "k int, alt int, name string")
    out = add_unknown_member(dim, "k", {"name": "NA"}, alternate_key="alt").orderBy("k").collect()
    assert tuple(out[-1]) == (3, 3, "NA")


def test_line_numbers_window_is_partitioned(spark):
    from starspark.operators.keys import line_numbers

    df = spark.createDataFrame([(1, 5), (1, 3), (2, 9)], "o int, d int")
    out = {(r.o, r.d): r.n for r in line_numbers(df, ["o"], ["d"], "n").collect()}
    assert out == {(1, 3): 1, (1, 5): 2, (2, 9): 1}
    assert Window is not None


def test_append_continues_the_sequence(spark, tmp_path):
    from starspark.sources.writers import append_with_keys

    path = str(tmp_path / "dim")
    first = spark.createDataFrame([("b",), ("a",)], "name string")
    append_with_keys(first, path, ["name"], "k")
    more = spark.createDataFrame([("d",), ("c",)], "name string")
    out = append_with_keys(more, path, ["name"], "k")
    assert sorted((r.k, r.name) for r in out.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
