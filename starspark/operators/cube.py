"""A cube over a star: a fact, many-to-one dimensions, ordered hierarchies and measures, answered with DataFrames.

``Cube.query`` joins only the dimensions a query needs, filters, and aggregates at the requested levels; a level
brings its hierarchy's coarser levels along. Roll-ups use ``rollup``/``grouping_id``; measures that cannot be summed
from finer cells (distinct counts, top members, single values) are computed per grouping, and scoped measures are
evaluated at a fixed grain first and then summed up. Scenarios overlay replacement dimension rows by key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starspark.operators.ranking import max_member


@dataclass(frozen=True)
class Dimension:
    frame: DataFrame
    keys: tuple[str, ...]


@dataclass
class Cube:
    fact: DataFrame
    dimensions: dict[str, Dimension] = field(default_factory=dict)
    hierarchies: dict[str, list[str]] = field(default_factory=dict)
    measures: dict[str, Column] = field(default_factory=dict)

    @classmethod
    def create(cls, fact: DataFrame, dimensions: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None,
               key_columns: Sequence[str] = ()) -> "Cube":
        """A cube with default measures: ``<col>.SUM`` and ``<col>.MEAN`` for each numeric non-key fact column and
        ``contributors.COUNT``; each text or key column starts as a one-level hierarchy."""
        dims = {n: Dimension(df, tuple(k)) for n, (df, k) in (dimensions or {}).items()}
        keys = set(key_columns) | {k for d in dims.values() for k in d.keys}
        measures: dict[str, Column] = {"contributors.COUNT": F.count(F.lit(1))}
        for f in fact.schema.fields:
            if isinstance(f.dataType, T.NumericType) and f.name not in keys:
                measures[f"{f.name}.SUM"] = F.sum(f.name)
                measures[f"{f.name}.MEAN"] = F.avg(f.name)
        hierarchies = {}
        for frame in [fact] + [d.frame for d in dims.values()]:
            for f in frame.schema.fields:
                if isinstance(f.dataType, T.StringType) or f.name in keys:
                    hierarchies.setdefault(f.name, [f.name])
        return cls(fact, dims, hierarchies, measures)

    def with_hierarchy(self, name: str, levels: Sequence[str]) -> "Cube":
        h = dict(self.hierarchies)
        h[name] = list(levels)
        return Cube(self.fact, self.dimensions, h, self.measures)

    def without_hierarchy(self, name: str) -> "Cube":
        return Cube(self.fact, self.dimensions, {k: v for k, v in self.hierarchies.items() if k != name},
                    self.measures)

    def with_measure(self, name: str, expr: Column) -> "Cube":
        m = dict(self.measures)
        m[name] = expr
        return Cube(self.fact, self.dimensions, self.hierarchies, m)

    def without_measure(self, name: str) -> "Cube":
        return Cube(self.fact, self.dimensions, self.hierarchies,
                    {k: v for k, v in self.measures.items() if k != name})

    def levels_with_ancestors(self, levels: Sequence[str]) -> list[str]:
        """The requested levels, each preceded by the coarser levels of its hierarchy (declared order)."""
        out: list[str] = []
        for level in levels:
            path = next((h[: h.index(level) + 1] for h in self.hierarchies.values() if level in h and len(h) > 1),
                        [level])
            for c in path:
                if c not in out:
                    out.append(c)
        return out

    def base(self, columns: Sequence[str]) -> DataFrame:
        """The fact joined only to the dimensions that provide ``columns``."""
        out = self.fact
        have = set(self.fact.columns)
        for dim in self.dimensions.values():
            extra = [c for c in dim.frame.columns if c not in dim.keys]
            if any(c in columns and c not in have for c in extra):
                out = out.join(dim.frame, list(dim.keys), "left")
                have |= set(dim.frame.columns)
        return out

    def query(self, measures: Sequence[str], levels: Sequence[str] = (), where: Column | None = None,
              ancestors: bool = True) -> DataFrame:
        """Measures by levels under a filter; cells with no rows are omitted."""
        lv = self.levels_with_ancestors(levels) if ancestors else list(levels)
        needed = set(lv) | _columns_of(where)
        for m in measures:
            needed |= _columns_of(self.measures[m])
        df = self.base(sorted(needed))
        if where is not None:
            df = df.where(where)
        aggs = [self.measures[m].alias(m) for m in measures]
        return df.groupBy(*lv).agg(*aggs) if lv else df.agg(*aggs)

    def rollup(self, measures: Sequence[str], levels: Sequence[str], where: Column | None = None) -> DataFrame:
        """Measures at every prefix of ``levels`` down to ALL, with ``grouping_id`` telling ALL from a NULL member."""
        needed = set(levels) | _columns_of(where)
        for m in measures:
            needed |= _columns_of(self.measures[m])
        df = self.base(sorted(needed))
        if where is not None:
            df = df.where(where)
        return df.rollup(*levels).agg(*[self.measures[m].alias(m) for m in measures],
                                      F.grouping_id().alias("grouping_id"))

    def top_member(self, measure: str, level: str, cell: Sequence[str] = (), where: Column | None = None,
                   name: str | None = None) -> DataFrame:
        """Per cell, the member of ``level`` with the highest measure (ties to the smallest member)."""
        at = self.query([measure], list(cell) + [level], where, ancestors=False).withColumnRenamed(measure, "_ss_m")
        top = max_member(at, list(cell), level, "_ss_m", "_ss_top", "_ss_top_m")
        return top.withColumnsRenamed({"_ss_top": name or f"{level}.top", "_ss_top_m": f"{measure}.top"})

    def scoped(self, measure: str, scope: Sequence[str], levels: Sequence[str] = (), outer=F.sum,
               name: str | None = None, where: Column | None = None) -> DataFrame:
        """Evaluate ``measure`` at the ``scope`` grain (plus the query levels), then combine up to the query levels
        with ``outer`` (sum by default, or e.g. ``count_distinct``)."""
        inner = self.query([measure], list(levels) + [s for s in scope if s not in levels], where, ancestors=False)
        agg = outer(F.col(f"`{measure}`")).alias(name or f"{measure}.scoped")
        return inner.groupBy(*levels).agg(agg) if levels else inner.agg(agg)

    def with_scenario(self, dimension: str, overrides: DataFrame) -> "Cube":
        """The same cube with some rows of one dimension replaced by key; the base data is untouched."""
        dim = self.dimensions[dimension]
        replaced = dim.frame.join(overrides.select(*dim.keys), list(dim.keys), "left_anti").unionByName(
            overrides.select(*dim.frame.columns))
        dims = dict(self.dimensions)
        dims[dimension] = Dimension(replaced, dim.keys)
        return Cube(self.fact, dims, self.hierarchies, self.measures)


def single_value(c: str) -> Column:
    """The column's value when all rows of the cell agree, otherwise NULL."""
    return F.when(F.min(c) == F.max(c), F.min(c))


def scenarios(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union of per-scenario results tagged with a ``scenario`` column."""
    out = None
    for name, df in results.items():
        tagged = df.select(F.lit(name).alias("scenario"), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _columns_of(expr: Column | None) -> set[str]:
    if expr is None:
        return set()
    import re

    return set(re.findall(r"'?([A-Za-z_][A-Za-z0-9_]*)'?", str(expr)))
