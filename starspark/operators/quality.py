"""Data-quality checks that return violating rows or counts instead of silently loading bad data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspark.session import scratch_path


class DataQualityError(ValueError):
    """Raised when a check that is meant to stop a load finds violations."""


def check_not_null(df: DataFrame, table_name: str, required: Sequence[str],
                   max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Per listed column: NULL count (for required columns) and count of values longer than its limit.

    All counts come from one aggregation, so the table is scanned once. Columns listed in both get one row.
    """
    max_lengths = dict(max_lengths or {})
    columns = list(dict.fromkeys(list(required) + list(max_lengths)))
    aggs = []
    for c in columns:
        nulls = F.count_if(F.col(c).isNull()) if c in required else F.lit(0)
        long_ = F.count_if(F.length(F.col(c)) > max_lengths[c]) if c in max_lengths else F.lit(0)
        aggs.append(F.struct(F.lit(c).alias("column_name"), nulls.cast("long").alias("null_count"),
                             long_.cast("long").alias("too_long")))
    row = df.agg(F.array(*aggs).alias("_ss_checks"))
    return row.select(F.inline("_ss_checks")).select(F.lit(table_name).alias("table_name"), "*")


def check_rules(df: DataFrame, table_name: str, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """Rows failing each rule, as (table_name, rule, row_key); a rule that evaluates to NULL passes.

    All rules are evaluated in one scan; the failures are exploded and de-duplicated.
    """
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(expr, F.lit(True)), F.lit(name)) for name, expr in rules.items()]),
        lambda r: r.isNotNull())
    out = df.select(F.col(key).alias("row_key"), F.explode(failed).alias("rule"))
    return out.select(F.lit(table_name).alias("table_name"), "rule", "row_key").distinct()


def check_unique(df: DataFrame, table_name: str, keys: Sequence[str], separator: str = "|") -> DataFrame:
    """Key values held by two or more rows (NULL keys are not reported), with row and distinct-row counts.

    A row's identity is a hash of all its columns, so counting distinct rows needs no second shuffle of full rows.
    """
    key_text = F.concat_ws(separator, *[F.col(k).cast("string") for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).cast("string")
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    # A hash skips NULLs, so which columns are NULL is hashed too.
    row_id = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    per_row = (df.where(not_null)
               .groupBy(*keys, row_id.alias("_ss_row"))
               .agg(F.count(F.lit(1)).alias("_ss_n")))
    per_key = per_row.groupBy(*keys).agg(F.sum("_ss_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where("occurrences > 1").select(
        F.lit(table_name).alias("table_name"), key_text.alias("key_value"),
        F.col("occurrences").cast("long"), F.col("distinct_rows").cast("long"))


def check_foreign_keys(child: DataFrame, child_keys: Sequence[str], parent: DataFrame, parent_keys: Sequence[str],
                       reference: str) -> DataFrame:
    """Child key values with no parent row (NULL keys pass), with the number of child rows holding each.

    Children are counted per key first, so a hot key costs one row in the anti join.
    """
    not_null = F.lit(True)
    for k in child_keys:
        not_null = not_null & F.col(k).isNotNull()
    counted = child.where(not_null).groupBy(*child_keys).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(*[F.col(p).alias(f"_ss_p{i}") for i, p in enumerate(parent_keys)]).distinct()
    cond = [counted[c] == parents[f"_ss_p{i}"] for i, c in enumerate(child_keys)]
    orphans = counted.join(parents, cond, "left_anti")
    key_value = orphans[child_keys[0]] if len(child_keys) == 1 else F.concat_ws("|", *child_keys)
    return orphans.select(F.lit(reference).alias("reference"), key_value.alias("key_value"), F.col("rows").cast("long"))


def unmatched_values(df: DataFrame, column: str, allowed: DataFrame | Sequence[str], allowed_column: str | None,
                     mapping: str) -> DataFrame:
    """Distinct values of ``column`` with no match in ``allowed``, with the number of rows holding each."""
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    if isinstance(allowed, DataFrame):
        keys = allowed.select(F.col(allowed_column).alias("_ss_v")).distinct()
    else:
        keys = df.sparkSession.createDataFrame([(v,) for v in allowed], "_ss_v string")
    missing = counted.join(keys, counted["value"].eqNullSafe(keys["_ss_v"]), "left_anti")
    return missing.select(F.lit(mapping).alias("mapping"), F.col("value").cast("string"), F.col("rows").cast("long"))


def fail_if_any(df: DataFrame, what: str, shown: int = 20) -> DataFrame:
    """Raise ``DataQualityError`` when ``df`` is not empty; otherwise return it.

    All rows are written to a table that the error names, with their number and the first ``shown`` of them.
    """
    if df.isEmpty():
        return df
    path = scratch_path(df.sparkSession, "failed-check")
    df.write.parquet(path)
    listed = df.sparkSession.read.parquet(path)
    raise DataQualityError(f"{what}: {listed.count()} rows, all listed in {path}: "
                           f"{[r.asDict() for r in listed.limit(shown).collect()]}")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column, its position, SQL type name and NULL count, from a single aggregation."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_ss_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_ss_n{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_ss_n{i}").cast("long").alias("null_count"))
        for i, f in enumerate(fields)])
    return counts.select(F.col("_ss_rows").cast("long").alias("row_count"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", F.col("e.position").cast("int").alias("position"), "e.data_type",
        "row_count", "e.null_count")
