"""Stored tables: versions, appends, merges and what happens to results that read them."""

import pytest

from starspark.operators.quality import DataQualityError, fail_if_any
from starspark.plans.retail_etl import upsert_latest
from starspark.sources.writers import current_version, load_append, load_incremental, load_replace, read_current


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_earlier_result_survives_a_replacement(spark, tmp_path):
    first = load_replace(spark.createDataFrame([(1, "a")], "k int, v string"), str(tmp_path))
    load_replace(spark.createDataFrame([(2, "b")], "k int, v string"), str(tmp_path))
    assert rows(first) == [(1, "a")]
    assert rows(read_current(spark, str(tmp_path))) == [(2, "b")]


def test_unfinished_version_does_not_count(spark, tmp_path):
    assert current_version(spark, str(tmp_path)) is None
    load_replace(spark.range(3), str(tmp_path))
    (tmp_path / "version-99999999999999999999-stopped").mkdir()
    assert rows(read_current(spark, str(tmp_path))) == [(0,), (1,), (2,)]


def test_second_incremental_load_adds_only_new_keys(spark, tmp_path):
    one = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    assert load_incremental(one, str(tmp_path), ["k"])[1] == 2
    assert load_incremental(one, str(tmp_path), ["k"])[1] == 0
    table, added = load_incremental(spark.createDataFrame([(2, "x"), (3, "c")], "k int, v string"), str(tmp_path), ["k"])
    assert added == 1 and rows(table) == [(1, "a"), (2, "b"), (3, "c")]


def test_append_aligns_columns_by_name(spark, tmp_path):
    load_append(spark.createDataFrame([(1, "a")], "k int, v string"), str(tmp_path))
    table = load_append(spark.createDataFrame([("b", 2)], "v string, k int"), str(tmp_path))
    assert rows(table) == [(1, "a"), (2, "b")]


def test_merge_keeps_later_versions(spark, tmp_path):
    make = lambda *r: spark.createDataFrame(list(r), "id int, at int, name string")
    upsert_latest(make((1, 1, "old"), (2, 5, "kept")), str(tmp_path), "id", "at")
    merged = upsert_latest(make((1, 2, "new"), (2, 4, "late"), (3, 1, "more")), str(tmp_path), "id", "at")
    assert rows(merged) == [(1, 2, "new"), (2, 5, "kept"), (3, 1, "more")]


def test_failed_check_lists_every_row(spark):
    with pytest.raises(DataQualityError, match="30 rows, all listed in (.*?): ") as failed:
        fail_if_any(spark.range(30), "too many")
    path = str(failed.value).split("listed in ")[1].split(": [")[0]
    assert spark.read.parquet(path).count() == 30
