"""Rankings and top-k that keep ties, without funnelling a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """``1 + number of rows with a strictly greater value`` (SQL ``rank`` over a descending order).

    Ranks are computed on the distinct values with their multiplicities, which is far smaller than the input, and
    joined back; the input itself is never gathered into a single partition.
    """
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ss_rows"))
    ranked = per_value.select(
        value,
        (F.coalesce(F.sum("_ss_rows").over(Window.orderBy(F.col(value).desc_nulls_last())
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias(name),
    )
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "inner").drop(ranked[value])


def top_n_with_ties(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose count of rows with a strictly greater ``value`` is below ``n`` (all ties at the cut are kept).

    Equivalent to ``value >= the n-th largest value``. That threshold is a scalar subquery over a distributed top-n
    (``TakeOrderedAndProject``), so only ``n`` values per task travel to the final merge. NULL values never qualify.
    """
    nth = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(n)
    threshold = nth.agg(F.min(value)).scalar()
    return df.where(F.col(value) >= threshold)


def max_member(df: DataFrame, cell: Sequence[str], member: str, measure: str, out_member: str,
               out_measure: str) -> DataFrame:
    """Per cell, the member with the highest measure; ties go to the smallest member. NULL measures never win.

    ``min_by`` over ``(-measure, member)`` is a partial aggregate, so hot cells are combined before the shuffle.
    """
    best = F.struct(F.col(measure).alias("m"), F.col(member).alias("k"))
    picked = (df.where(F.col(measure).isNotNull())
              .groupBy(*cell)
              .agg(F.min_by(best, F.struct((-F.col(measure)).alias("neg"), F.col(member).alias("k"))).alias("_ss_best")))
    return picked.select(*cell, F.col("_ss_best.k").alias(out_member), F.col("_ss_best.m").alias(out_measure))


def total_and_top(cells: DataFrame, cell: Sequence[str], member: str, measure: str, total_name: str,
                  top_name: str, top_measure_name: str) -> DataFrame:
    """Per cell, in one aggregation: the measure's total and the member with the highest measure (ties to the
    smallest member; NULL measures never win)."""
    best = F.struct(F.col(measure).alias("m"), F.col(member).alias("k"))
    order = F.struct((-F.col(measure)).alias("neg"), F.col(member).alias("k"))
    out = cells.groupBy(*cell).agg(
        F.sum(measure).alias(total_name),
        F.min_by(F.when(F.col(measure).isNotNull(), best), F.when(F.col(measure).isNotNull(), order)).alias("_ss_b"))
    return out.select(*cell, total_name, F.col("_ss_b.k").alias(top_name), F.col("_ss_b.m").alias(top_measure_name))
