"""The Olympic warehouse over time: further deliveries, country names that need an alias, and the country cube."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators.cube import Cube, single_value
from starspark.operators.keys import surrogate_keys
from starspark.plans.olympics import (OlympicDims, OlympicSources, athlete_rows, build_dim_country, build_fact_medal_wins,
                                      medal_rows)
from starspark.session import table, table_path
from starspark.sources.writers import current_version, load_append, load_replace, read_current


@dataclass(frozen=True)
class GrowingDimension:
    """A dimension's natural key, the order in which new members are numbered, and where members come from."""

    key: str
    natural: tuple[str, str]
    order: tuple[str, str]
    members: Callable[[OlympicSources], DataFrame]


DIMENSIONS = {
    "dimtime": GrowingDimension("time_id", ("year", "game_season"), ("year", "game_season"),
                                lambda s: s.hosts.select(F.col("game_year").cast("int").alias("year"), "game_season")),
    "dimathlete": GrowingDimension("athlete_id", ("full_name", "gender"), ("gender", "full_name"),
                                   lambda s: athlete_rows(s.medals)),
    "dimevent": GrowingDimension("event_id", ("discipline", "event_title"), ("discipline", "event_title"),
                                 lambda s: s.medals.select(F.col("discipline_title").alias("discipline"), "event_title")),
    "dimhost": GrowingDimension("host_id", ("game_slug", "game_location"), ("game_slug", "game_location"),
                                lambda s: s.hosts.select("game_slug", "game_location")),
}


def grow_dimension(source: OlympicSources, dimension: GrowingDimension, path: str, delivery: int) -> DataFrame:
    """Append the members that the dimension at ``path`` lacks, with keys after its greatest; returns the dimension."""
    members, last = dimension.members(source).select(*dimension.natural).distinct(), 0
    if current_version(source.medals.sparkSession, path):
        known = read_current(source.medals.sparkSession, path)
        last = known.agg(F.max(dimension.key)).first()[0] or 0
        same = [members[c].eqNullSafe(known[c]) for c in dimension.natural]
        members = members.join(known, same, "left_anti")
    fresh = surrogate_keys(members, dimension.order, dimension.key, start=last + 1)
    return load_append(fresh.select(F.col(dimension.key).cast("int"), *dimension.natural, F.lit(delivery).alias("delivery")),
                       path)


def load_delivery(source: OlympicSources, schema: str, delivery: int, first: bool = False) -> None:
    """Load a delivery of Games and medals into the warehouse ``schema``; the ``first`` one starts all tables anew.

    Dimensions grow before the medals are appended, so a run that stopped can be repeated: members already there keep
    their keys, and a delivery whose medals are in the fact adds none.
    """
    spark = source.medals.sparkSession
    path = lambda name: table_path(spark, schema, name)
    if first:
        load_replace(build_dim_country(source), path("dimcountry"))
        for name, dimension in DIMENSIONS.items():
            columns = f"{dimension.key} int, {', '.join(f'{c} {t}' for c, t in dimension.members(source).dtypes)}, delivery int"
            load_replace(spark.createDataFrame([], columns), path(name))
    grown = {name: grow_dimension(source, dimension, path(name), delivery) for name, dimension in DIMENSIONS.items()}
    dims = OlympicDims(read_current(spark, path("dimcountry")), *(grown[n] for n in ("dimtime", "dimathlete", "dimevent",
                                                                                     "dimhost")))
    medals = build_fact_medal_wins(source, dims).withColumn("delivery", F.lit(delivery))
    if first:
        load_replace(medals, path("factmedalwins"))
        return
    known = read_current(spark, path("factmedalwins"))
    if known.where(F.col("delivery") == delivery).isEmpty():
        last = known.agg(F.max("medal_win_id")).first()[0]
        load_append(medals.withColumn("medal_win_id", F.col("medal_win_id") + F.lit((-1 if last is None else last) + 1)),
                    path("factmedalwins"))


def member_medals(spark: SparkSession, schema: str) -> DataFrame:
    """Every member of the growing dimensions with the delivery that brought it and its number of medals."""
    fact, out = read_current(spark, table_path(spark, schema, "factmedalwins")), None
    for name, dimension in DIMENSIONS.items():
        medals = fact.groupBy(dimension.key).agg(F.count("*").alias("medals"))
        rows = read_current(spark, table_path(spark, schema, name)).join(medals, dimension.key, "left").select(
            F.lit(name).alias("table_name"), F.concat_ws("|", *dimension.natural).alias("member"),
            F.col(dimension.key).cast("long").alias("member_key"), "delivery",
            F.coalesce("medals", F.lit(0)).alias("medals"))
        out = rows if out is None else out.unionByName(rows)
    return out


def conform_country_names(medals: DataFrame, continents: DataFrame) -> DataFrame:
    """Medal countries missing from the country list, with the listed name that stands for them, and their medals.

    That is the listed name most used with the same country code, else the one that is equal but for case and blanks
    around it, else NULL; ties go to the smallest name.
    """
    listed = continents.where("country_name is not null").select("country_name").distinct()
    names = medals.groupBy("country_name", "country_code").agg(F.count("*").alias("medals"))
    known = names.join(listed, "country_name", "left_semi")
    unknown = names.join(listed, "country_name", "left_anti")
    by_code = known.groupBy("country_code").agg(F.min(F.struct((-F.col("medals")).alias("less"), "country_name"))[
        "country_name"].alias("by_code"))
    plain = lambda c: F.lower(F.trim(c))
    by_text = listed.groupBy(plain("country_name").alias("_plain")).agg(F.min("country_name").alias("by_text"))
    return (unknown.join(by_code, "country_code", "left").withColumn("_plain", plain("country_name"))
            .join(by_text, "_plain", "left")
            .select("country_name", "country_code", F.coalesce("by_code", "by_text").alias("listed_name"), "medals"))


def country_name_conforming(spark: SparkSession, root: str) -> DataFrame:
    """Listed names for medal countries spelt differently; stored as an alias table for later loads."""
    found = conform_country_names(table(spark, root, "medal_results"), table(spark, root, "country_continents"))
    return load_replace(found, table_path(spark, "olympics", "countryalias"))


def medal_cube(source: OlympicSources) -> Cube:
    """Medal facts by country (region, name) and time (season, year)."""
    return (Cube.create(medal_rows(source)).with_hierarchy("country", ["region", "country_name"])
            .with_hierarchy("time", ["game_season", "year"]).with_measure("medals", F.count(F.lit(1)))
            .with_measure("athletes", F.count_distinct("full_name", "gender"))
            .with_measure("events", F.count_distinct("discipline", "event_title"))
            .with_measure("game_location", single_value("game_location")))


def country_medals_by_games(spark: SparkSession, root: str) -> DataFrame:
    """Medals, athletes and events of each country and year, with the levels above both."""
    return medal_cube(OlympicSources.read(spark, root)).query(["medals", "athletes", "events", "game_location"],
                                                              ["country_name", "year"])
