"""Frequent sequences of items bought on successive dates."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dated_sets(rows: DataFrame, owner: str, date: str, item: str) -> DataFrame:
    """``owner, sequence``: per owner the sets of different items of each date, in order of the dates."""
    days = rows.groupBy(owner, date).agg(F.array_sort(F.collect_set(item)).alias("items")).where(F.size("items") > 0)
    ordered = F.array_sort(F.collect_list(F.struct(date, "items")))
    return days.groupBy(owner).agg(F.transform(ordered, lambda day: day["items"]).alias("sequence"))


def frequent_sequences(histories: DataFrame, owners: int, share_percent: int) -> DataFrame:
    """``items, owners`` of every sequence of two or more items that enough of all ``owners`` bought in its order.

    Prefix projection finds sequences of sets of any length; kept are those with one item a date. Other purchases may
    lie between, and an item that recurs needs a later date each time.
    """
    # A little below the share: the exact comparison follows in whole numbers.
    found = PrefixSpan(minSupport=max(0.0, share_percent / 100 - 1e-9), maxPatternLength=2**31 - 1,
                       sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda day: F.size(day) == 1)
    return found.where((F.size("sequence") > 1) & single & (100 * F.col("freq") >= F.lit(share_percent * owners))).select(
        F.flatten("sequence").alias("items"), F.col("freq").alias("owners"))
