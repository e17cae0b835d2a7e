"""Data-quality checks."""

import pytest
from pyspark.sql import functions as F

from starspark.operators.quality import (DataQualityError, check_foreign_keys, check_not_null, check_rules,
                                         check_unique, fail_if_any, profile_table, unmatched_values)


def test_rules_null_passes(spark):
    df = spark.createDataFrame([(1, 5, 3), (2, None, 3), (3, 1, 3), (3, 1, 3)], "id int, a int, b int")
    out = check_rules(df, "t", "id", {"a_ge_b": F.col("a") >= F.col("b"), "b_small": F.col("b") < 3})
    got = sorted((r.rule, r.row_key) for r in out.collect())
    assert got == [("a_ge_b", 3), ("b_small", 1), ("b_small", 2), ("b_small", 3)]


def test_unique_counts_rows_and_distinct_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "x"), (None, "n"), (None, "n")], "k int, v string")
    got = [tuple(r) for r in check_unique(df, "t", ["k"]).collect()]
    assert got == [("t", "1", 3, 2)]


def test_foreign_keys_null_passes(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "p int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    got = [tuple(r) for r in check_foreign_keys(child, ["p"], parent, ["id"], "ref").collect()]
    assert got == [("ref", 9, 2)]


def test_not_null_and_lengths(spark):
    df = spark.createDataFrame([("abc", None), (None, "x"), ("abcdef", "y")], "a string, b string")
    got = {r.column_name: (r.null_count, r.too_long)
           for r in check_not_null(df, "t", ["a", "b"], {"a": 3}).collect()}
    assert got == {"a": (1, 1), "b": (1, 0)}


def test_unmatched_values_and_failure(spark):
    df = spark.createDataFrame([("Men",), ("Open",), ("Open",), ("Women",)], "g string")
    out = unmatched_values(df, "g", ["Men", "Women", "Mixed"], None, "gender")
    assert [tuple(r) for r in out.collect()] == [("gender", "Open", 2)]
    with pytest.raises(DataQualityError):
        fail_if_any(out, "unmapped")


def test_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "a bigint, b string")
    got = [tuple(r) for r in profile_table(df, "t").orderBy("position").collect()]
    assert got == [("t", "a", 1, "bigint", 2, 0), ("t", "b", 2, "string", 2, 1)]


def test_product_description_fact_fails_on_unmapped_culture(spark):
    from starspark.plans.retail_etl import build_fact_product_description

    products = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None)], "productid int, productmodelid int")
    texts = spark.createDataFrame([(10, 100, "en    ", "Light"), (10, 101, "fr    ", "Léger"), (10, 101, "fr    ", "Léger"),
                                   (11, 102, "zh-cht", "輕"), (99, 103, "xx    ", "?")],
                                  "productmodelid int, productdescriptionid int, cultureid string, description string")
    got = sorted(tuple(r) for r in build_fact_product_description(products, texts).collect())
    assert got == [(1, "English", "Light"), (1, "French", "Léger"), (2, "English", "Light"), (2, "French", "Léger"),
                   (3, "Traditional Chinese", "輕")]
    bad = texts.unionByName(spark.createDataFrame([(11, 104, "xx    ", "?"), (11, 105, "EN", "?")], texts.schema))
    with pytest.raises(DataQualityError, match="(?s)(xx.*EN|EN.*xx)"):
        build_fact_product_description(products, bad)
