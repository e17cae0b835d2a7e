"""Surrogate keys, de-duplication and key lookups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspark.session import reliable_checkpoint

_PID = "_ss_pid"
_LOCAL = "_ss_local"
#: Rows of a large table that one task sorts, groups or joins.
TASK_ROWS = 500_000


def deal(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``key`` to as many tasks as keep each at about ``TASK_ROWS``.

    The session's number of shuffle partitions is fixed, so with it alone a task's memory grows with the table. Grouping
    and joining by ``key`` keep the tasks. Tables that give each core less than that are left to Spark.
    """
    spark, tasks = df.sparkSession, math.ceil(rows / TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


def sort_columns(order: Sequence[str | Column]) -> list[Column]:
    """Ascending order with NULL last, as relational databases sort; Column arguments are kept as given."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def surrogate_keys(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 1,
                   num_partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps, in the total order ``order``; the key comes first.

    The rows are range-partitioned on the order and sorted within each partition, so no single task sees the whole
    table. Each row's position inside its partition comes from ``monotonically_increasing_id`` (partition id in the
    upper bits, position in the lower), the sorted partitions are checkpointed so that range bounds and positions stay
    fixed, and a tiny table of per-partition counts gives each partition its offset. ``order`` must be a total order
    (ties make the numbering arbitrary among them).
    """
    sort = sort_columns(order)
    # Without an explicit count, adaptive execution sizes the range partitions (coalescing keeps them contiguous
    # and in order, so positions stay global).
    ranged = (df.repartitionByRange(num_partitions, *sort) if num_partitions else df.repartitionByRange(*sort))
    ranged = ranged.sortWithinPartitions(*sort)
    located = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_LOCAL),
    )
    frozen = reliable_checkpoint(located)
    counts = frozen.groupBy(_PID).agg(F.count(F.lit(1)).alias("_ss_n"))
    offsets = counts.select(
        _PID,
        (F.sum("_ss_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_ss_offset"),
    ).fillna(0, subset=["_ss_offset"])
    # One row per partition: a proven size bound, so broadcasting it is safe.
    keyed = frozen.join(F.broadcast(offsets), _PID).select(
        (F.col("_ss_offset") + F.col(_LOCAL) + F.lit(start)).alias(key),
        *[F.col(c) for c in df.columns],
    )
    return keyed


def small_surrogate_keys(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 1) -> DataFrame:
    """``row_number`` over a global order, for inputs known to be small (a few thousand rows)."""
    w = Window.orderBy(*sort_columns(order))
    return df.select((F.row_number().over(w) + F.lit(start - 1)).alias(key), *df.columns)


def dedupe_keep(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], keep: str = "last") -> DataFrame:
    """One row per key: the last (or first) in ``order``. Uses ``max_by``/``min_by`` so hot keys are combined map-side."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    payload = F.struct(*[F.col(c) for c in others])
    pick = F.max_by(payload, ordering) if keep == "last" else F.min_by(payload, ordering)
    out = df.groupBy(*keys).agg(pick.alias("_ss_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_ss_row.{c}").alias(c) for c in others]).select(*df.columns)


def lookup_table(dim: DataFrame, natural_keys: Sequence[str], key: str, on_duplicate: str = "max") -> DataFrame:
    """One surrogate key per natural key, so a lookup never multiplies rows."""
    agg = F.max(key) if on_duplicate == "max" else F.min(key)
    return dim.groupBy(*natural_keys).agg(agg.alias(key))


def lookup_surrogate_keys(fact: DataFrame, dim: DataFrame, fact_keys: Sequence[str], dim_keys: Sequence[str], key: str,
                          on_duplicate: str = "max") -> DataFrame:
    """Swap natural keys for the dimension's surrogate key by left join; a miss gives NULL."""
    lookup = lookup_table(dim, dim_keys, key, on_duplicate)
    renamed = lookup.select(*[F.col(d).alias(f"_ss_lk{i}") for i, d in enumerate(dim_keys)], F.col(key))
    cond = [fact[f] == renamed[f"_ss_lk{i}"] for i, f in enumerate(fact_keys)]
    joined = fact.join(renamed, cond, "left")
    return joined.drop(*[f"_ss_lk{i}" for i in range(len(dim_keys))])


def add_unknown_member(dim: DataFrame, key: str, values: dict, alternate_key: str | None = None) -> DataFrame:
    """Append one row with key N+1 (and alternate key N+1 if named) and the given attribute values."""
    nxt = dim.agg((F.coalesce(F.max(key), F.lit(0)) + 1).alias(key))
    cols = []
    for field in dim.schema.fields:
        if field.name == key:
            cols.append(F.col(key).cast(field.dataType).alias(key))
        elif field.name == alternate_key:
            cols.append(F.col(key).cast(field.dataType).alias(field.name))
        elif field.name in values:
            cols.append(F.lit(values[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return dim.unionByName(nxt.select(*cols))


def line_numbers(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """Number rows from 1 within each group, in ``order``."""
    w = Window.partitionBy(*partition).orderBy(*sort_columns(order))
    return df.withColumn(name, F.row_number().over(w))
