"""Delimited and legacy file sources: exact round trips with odd values."""

import datetime as dt
import decimal
import os

from starspark.sources.files import read_csv_typed, split_rejects, write_delimited

# Rows made up for the test: quotes, separators, accents, tabs, padding, NULLs.
SCHEMA = "id int, name string, amount decimal(19,4), ts timestamp_ntz"
ROWS = [
    (1, 'He said "hi", then left', decimal.Decimal("1.5000"), dt.datetime(2012, 1, 2, 3, 4, 5)),
    (2, "", None, None),
    (3, None, decimal.Decimal("-0.0001"), dt.datetime(2014, 6, 30)),
    (4, "Zoë d'Arc\tcafé", decimal.Decimal("123456789.1234"), dt.datetime(2011, 5, 31, 23, 59, 59)),
    (5, "  padded name  ", decimal.Decimal("0.0000"), None),
]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    # An empty text field reads back as NULL: the CSV reader does not tell "" from an empty field.
    expected = sorted([tuple(None if v == "" else v for v in r) for r in ROWS])
    for header, sep in ((True, ","), (False, "\t")):
        path = str(tmp_path / f"out-{header}")
        write_delimited(df, path, header=header, sep=sep)
        back = read_csv_typed(spark, path, SCHEMA, header=header, sep=sep)
        assert sorted(tuple(r) for r in back.collect()) == expected


def test_split_rejects(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, ""), (4, None)], "k int, n string")
    kept, rejected = split_rejects(df, ["k", "n"], empty_is_null=["n"])
    assert [r.k for r in kept.collect()] == [1]
    assert rejected.count() == 3
