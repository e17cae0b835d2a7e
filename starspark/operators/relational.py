"""Relational building blocks: ranked lookups, star joins, aggregates attached to detail rows, updates as rewrites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def priority_lookup(df: DataFrame, key: str, sources: Sequence[tuple[DataFrame, str, str]], out: str,
                    pick=F.min) -> DataFrame:
    """Fill ``out`` from ranked sources: the first source with a non-NULL value for the key wins.

    Each source is ``(frame, its key column, its value column)`` and is reduced to one value per key (``pick``,
    smallest by default) before its left join, so the lookup never multiplies rows.
    """
    result = df
    names = []
    for i, (src, src_key, value) in enumerate(sources):
        name = f"_ss_pri{i}"
        reduced = src.groupBy(F.col(src_key).alias(key)).agg(pick(value).alias(name))
        result = result.join(reduced, key, "left")
        names.append(name)
    return result.withColumn(out, F.coalesce(*[F.col(n) for n in names])).drop(*names)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]], how: str = "left") -> DataFrame:
    """Many-to-one joins from a fact to its dimensions on their keys; fact rows are kept (left joins by default)."""
    out = fact
    for dim, keys in dims:
        out = out.join(dim, [keys] if isinstance(keys, str) else list(keys), how)
    return out


def aggregate_join_back(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Attach group aggregates to every detail row: aggregate once per group, then join back on the keys."""
    grouped = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.join(grouped, list(keys), "left")


def update_where(df: DataFrame, column: str, value, condition: Column) -> DataFrame:
    """Overwrite ``column`` with ``value`` on rows matching ``condition`` (NULL condition leaves the row)."""
    new = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(F.coalesce(condition, F.lit(False)), new).otherwise(F.col(column)))


def update_from(df: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` from ``updates`` on rows whose keys match (updates reduced to one row per key)."""
    reduced = updates.groupBy(*keys).agg(*[F.max(c).alias(f"_ss_u_{c}") for c in columns]).withColumn(
        "_ss_hit", F.lit(True))
    joined = df.join(reduced, list(keys), "left")
    for c in columns:
        joined = joined.withColumn(c, F.when(F.col("_ss_hit"), F.col(f"_ss_u_{c}")).otherwise(F.col(c)))
    return joined.select(*df.columns)


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column | object] | None = None) -> DataFrame:
    """Conform ``df`` to ``schema``: missing columns take their default (a literal, an expression such as
    ``current_timestamp()``, or NULL), present columns are cast, and the schema's column order is used."""
    defaults = dict(defaults or {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            expr = F.col(f.name)
            if f.name in defaults:
                d = defaults[f.name]
                expr = F.coalesce(expr, d if isinstance(d, Column) else F.lit(d))
        else:
            d = defaults.get(f.name)
            expr = d if isinstance(d, Column) else F.lit(d)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def register_keyed_table(df: DataFrame, name: str, keys: Sequence[str], types: Mapping[str, str] | None = None,
                         defaults: Mapping[str, object] | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Register ``df`` as temp view ``name`` with type overrides, NULL defaults and one row per key (the last in
    ``order`` when given, else any)."""
    from starspark.operators.keys import dedupe_keep

    out = df
    for c, t in (types or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    if defaults:
        out = out.fillna(dict(defaults))
    out = dedupe_keep(out, list(keys), list(order or keys), keep="last")
    out.createOrReplaceTempView(name)
    return out


def define_tables(spark, database: str, tables: Mapping[str, str], comments: Mapping[str, str] | None = None,
                  location: str | None = None) -> list[str]:
    """Create a database and empty Parquet tables from ``name -> column DDL`` (dropping earlier ones), with
    optional table comments; stops at the first error."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    created = []
    for name, ddl in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        comment = (comments or {}).get(name)
        suffix = f" COMMENT '{comment}'" if comment else ""
        spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet{suffix}")
        created.append(f"{database}.{name}")
    return created


def line_total(qty: str = "orderqty", price: str = "unitprice", discount: str | None = "unitpricediscount") -> Column:
    """Line value: price x quantity, times (1 - discount) for sales lines; NULL counts as 0."""
    value = F.col(price) * F.col(qty)
    if discount:
        value = value * (F.lit(1) - F.col(discount))
    return F.coalesce(value, F.lit(0))


def total_due(subtotal: str = "subtotal", tax: str = "taxamt", freight: str = "freight") -> Column:
    """Order total: subtotal + tax + freight, NULL parts counting as 0."""
    return F.coalesce(F.col(subtotal), F.lit(0)) + F.coalesce(F.col(tax), F.lit(0)) + F.coalesce(F.col(freight), F.lit(0))
