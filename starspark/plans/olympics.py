"""Olympic medal warehouse: five dimensions, the medal fact, its rejects and the questions asked of it.

Source tables: ``medal_results`` (one row per medal, no id), ``games_hosts``, ``country_continents``,
``life_expectancy`` and ``country_indicators``. Dimensions get gap-free keys in a documented total order; the fact
looks keys up on full natural keys so a lookup can never fan out.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.functions.scalars import EVENT_GENDER_TO_ATHLETE, TEAM_EVENT, map_values
from starspark.operators.keys import lookup_table, surrogate_keys
from starspark.operators.quality import check_foreign_keys, fail_if_any, unmatched_values
from starspark.operators.ranking import rank_desc, top_n_with_ties, total_and_top
from starspark.session import reliable_checkpoint, table, table_path
from starspark.sources.writers import load_replace

PLACEHOLDER_NAME = "- -"
PLACEHOLDER_PATTERN = r"^-\s"


@dataclass
class OlympicSources:
    medals: DataFrame
    hosts: DataFrame
    continents: DataFrame
    life: DataFrame
    indicators: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "OlympicSources":
        return cls(table(spark, root, "medal_results"), table(spark, root, "games_hosts"),
                   table(spark, root, "country_continents"), table(spark, root, "life_expectancy"),
                   table(spark, root, "country_indicators"))


def athlete_gender(event_gender) -> "F.Column":
    """Men, Women and Mixed events give Male, Female and Mixed athletes; anything else is a team event."""
    return map_values(event_gender, EVENT_GENDER_TO_ATHLETE, TEAM_EVENT)


def build_dim_country(src: OlympicSources) -> DataFrame:
    """Listed countries with their smallest region and a 3-letter code from medals, else life expectancy, else
    indicators. Each source is reduced to one row per name before its join."""
    names = src.continents.groupBy("country_name").agg(F.min("region").alias("region"))
    from_medals = src.medals.groupBy("country_name").agg(F.min("country_3_letter_code").alias("_c1"))
    from_life = src.life.groupBy(F.col("entity").alias("country_name")).agg(F.min("country_3_letter_code").alias("_c2"))
    from_ind = src.indicators.groupBy("country_name").agg(F.min("country_3_letter_code").alias("_c3"))
    joined = (names.join(from_medals, "country_name", "left")
              .join(from_life, "country_name", "left")
              .join(from_ind, "country_name", "left"))
    dim = joined.select("country_name", F.coalesce("_c1", "_c2", "_c3").alias("country_code"), "region")
    keyed = surrogate_keys(dim, ["region", "country_name"], "country_id")
    return keyed.select(F.col("country_id").cast("int"), "country_name", "country_code", "region")


def build_dim_time(src: OlympicSources) -> DataFrame:
    """One row per (year, season) of the Games, keyed by year then season."""
    dim = src.hosts.select(F.col("game_year").alias("year"), "game_season").distinct()
    keyed = surrogate_keys(dim, ["year", "game_season"], "time_id")
    return keyed.select(F.col("time_id").cast("int"), F.col("year").cast("int"), "game_season")


def athlete_rows(medals: DataFrame) -> DataFrame:
    """Medal rows with the athlete gender derived from the event, placeholder and missing names removed."""
    named = medals.select(F.col("athlete_full_name").alias("full_name"),
                          athlete_gender(F.col("event_gender")).alias("gender"))
    return named.where(F.col("full_name").isNotNull() & (F.col("full_name") != PLACEHOLDER_NAME)
                       & ~F.col("full_name").rlike(PLACEHOLDER_PATTERN))


def build_dim_athlete(src: OlympicSources) -> DataFrame:
    """Distinct (name, gender) athletes keyed by gender then name; names compared exactly."""
    dim = athlete_rows(src.medals).distinct()
    keyed = surrogate_keys(dim, ["gender", "full_name"], "athlete_id")
    return keyed.select(F.col("athlete_id").cast("int"), "full_name", "gender")


def build_dim_event(src: OlympicSources) -> DataFrame:
    """Distinct (discipline, event title) pairs keyed by discipline then title."""
    dim = src.medals.select(F.col("discipline_title").alias("discipline"), "event_title").distinct()
    keyed = surrogate_keys(dim, ["discipline", "event_title"], "event_id")
    return keyed.select(F.col("event_id").cast("int"), "discipline", "event_title")


def build_dim_host(src: OlympicSources) -> DataFrame:
    """Distinct (slug, location) of the Games keyed by slug then location."""
    dim = src.hosts.select("game_slug", "game_location").distinct()
    keyed = surrogate_keys(dim, ["game_slug", "game_location"], "host_id")
    return keyed.select(F.col("host_id").cast("int"), "game_slug", "game_location")


@dataclass
class OlympicDims:
    country: DataFrame
    time: DataFrame
    athlete: DataFrame
    event: DataFrame
    host: DataFrame

    @classmethod
    def build(cls, src: OlympicSources) -> "OlympicDims":
        return cls(build_dim_country(src), build_dim_time(src), build_dim_athlete(src), build_dim_event(src),
                   build_dim_host(src))


def medal_lookups(src: OlympicSources, dims: OlympicDims) -> DataFrame:
    """Every medal row (repeats included) with its five keys looked up on full natural keys; misses are NULL.

    Each lookup is first reduced to one key per natural key, so no join can multiply medal rows. The small
    dimensions are broadcast by Spark's size check; a large athlete dimension falls back to a shuffle join.
    """
    m = src.medals.select(
        "discipline_title", "slug_game", "event_title", "event_gender", "athlete_full_name", "country_name",
        "medal_type", athlete_gender(F.col("event_gender")).alias("_gender"))
    country = lookup_table(dims.country, ["country_name"], "country_id")
    athlete = lookup_table(dims.athlete, ["full_name", "gender"], "athlete_id").withColumnsRenamed(
        {"full_name": "athlete_full_name", "gender": "_gender"})
    event = lookup_table(dims.event, ["discipline", "event_title"], "event_id").withColumnRenamed(
        "discipline", "discipline_title")
    games = src.hosts.groupBy(F.col("game_slug").alias("slug_game")).agg(
        F.max_by(F.struct("game_year", "game_season"), "host_id").alias("_g"))
    time = lookup_table(dims.time, ["year", "game_season"], "time_id")
    host = lookup_table(dims.host, ["game_slug"], "host_id").withColumnRenamed("game_slug", "slug_game")
    games_keys = (games.select("slug_game", F.col("_g.game_year").alias("year"), F.col("_g.game_season").alias("game_season"))
                  .join(time, ["year", "game_season"], "left")
                  .join(host, "slug_game", "left")
                  .select("slug_game", "time_id", "host_id"))
    return (m.join(country, "country_name", "left")
            .join(athlete, ["athlete_full_name", "_gender"], "left")
            .join(event, ["discipline_title", "event_title"], "left")
            .join(games_keys, "slug_game", "left"))


def build_fact_medal_wins(src: OlympicSources, dims: OlympicDims) -> DataFrame:
    """Medal rows whose five keys all resolve; ``medal_win_id`` is a distinct long per row."""
    looked = medal_lookups(src, dims)
    kept = looked.where(F.col("country_id").isNotNull() & F.col("athlete_id").isNotNull()
                        & F.col("event_id").isNotNull() & F.col("time_id").isNotNull() & F.col("host_id").isNotNull())
    return kept.select(F.monotonically_increasing_id().alias("medal_win_id"), F.col("country_id").cast("int"),
                       F.col("athlete_id").cast("int"), F.col("event_id").cast("int"), F.col("time_id").cast("int"),
                       F.col("host_id").cast("int"), "medal_type")


def build_medal_fact_rejects(src: OlympicSources, dims: "OlympicDims | None" = None) -> DataFrame:
    """Medal rows the fact drops, with the first lookup that failed: country, athlete, event, then games.

    A lookup fails exactly when its natural key has no dimension row: an unlisted country, a missing or placeholder
    athlete name, a missing discipline or title, or a slug naming no Games. Those conditions are checked directly,
    so no surrogate keys are needed (``dims`` is accepted for callers that have them).
    """
    countries = src.continents.select("country_name").distinct().withColumn("_c", F.lit(True))
    games = (src.hosts.where(F.col("game_year").isNotNull() & F.col("game_season").isNotNull())
             .select(F.col("game_slug").alias("slug_game")).distinct().withColumn("_g", F.lit(True)))
    m = src.medals.join(countries, "country_name", "left").join(games, "slug_game", "left")
    name = F.col("athlete_full_name")
    athlete_ok = name.isNotNull() & (name != PLACEHOLDER_NAME) & ~name.rlike(PLACEHOLDER_PATTERN)
    event_ok = F.col("discipline_title").isNotNull() & F.col("event_title").isNotNull()
    reason = (F.when(F.col("_c").isNull(), "country")
              .when(~F.coalesce(athlete_ok, F.lit(False)), "athlete")
              .when(~event_ok, "event")
              .when(F.col("_g").isNull(), "games"))
    return m.select("discipline_title", "slug_game", "event_title", "event_gender", "athlete_full_name",
                    "country_name", "medal_type", reason.alias("reason")).where(F.col("reason").isNotNull())


def medal_rows(src: OlympicSources) -> DataFrame:
    """The medal rows the fact keeps, with the attributes the questions use, found on natural keys alone.

    A medal row is kept exactly when its five lookups succeed: its country is listed, its athlete name is usable,
    its discipline and title are present and its slug names a Games. Checking those conditions directly gives the
    fact's rows and attributes without computing surrogate keys, so the questions need no checkpoints and read only
    the columns they use. The lookup tables hold one row per country or Games; Spark broadcasts them after its
    size check.
    """
    countries = src.continents.groupBy("country_name").agg(F.min("region").alias("region"))
    games = src.hosts.groupBy(F.col("game_slug")).agg(
        F.max_by(F.struct("game_year", "game_season"), "host_id").alias("_g"),
        F.max("game_location").alias("game_location"))
    games = games.select("game_slug", F.col("_g.game_year").cast("int").alias("year"),
                         F.col("_g.game_season").alias("game_season"), "game_location").where(
        F.col("year").isNotNull() & F.col("game_season").isNotNull())
    m = src.medals.select(
        F.col("discipline_title").alias("discipline"), "event_title", F.col("slug_game").alias("game_slug"),
        "country_name", "medal_type", F.col("athlete_full_name").alias("full_name"),
        athlete_gender(F.col("event_gender")).alias("gender"))
    m = m.where(F.col("full_name").isNotNull() & (F.col("full_name") != PLACEHOLDER_NAME)
                & ~F.col("full_name").rlike(PLACEHOLDER_PATTERN)
                & F.col("discipline").isNotNull() & F.col("event_title").isNotNull())
    return m.join(countries, "country_name").join(games, "game_slug")


def medal_facts(src: OlympicSources) -> DataFrame:
    """The fact joined to the dimension attributes the questions use. Dimensions are tiny next to the fact, and
    Spark broadcasts them after its size check."""
    dims = OlympicDims.build(src)
    fact = build_fact_medal_wins(src, dims)
    return (fact.join(dims.country, "country_id")
            .join(dims.event, "event_id")
            .join(dims.time, "time_id")
            .join(dims.host, "host_id")
            .join(dims.athlete, "athlete_id"))


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a folder of source tables: (spark, root) -> DataFrame


def _write_dim(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    load_replace(df, table_path(spark, "olympics", name))
    return df


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Build and write ``dimcountry``."""
    return _write_dim(spark, build_dim_country(OlympicSources.read(spark, root)), "dimcountry")


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Build and write ``dimtime``."""
    return _write_dim(spark, build_dim_time(OlympicSources.read(spark, root)), "dimtime")


def dim_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Build and write ``dimathlete``."""
    return _write_dim(spark, build_dim_athlete(OlympicSources.read(spark, root)), "dimathlete")


def dim_event(spark: SparkSession, root: str) -> DataFrame:
    """Build and write ``dimevent``."""
    return _write_dim(spark, build_dim_event(OlympicSources.read(spark, root)), "dimevent")


def dim_host(spark: SparkSession, root: str) -> DataFrame:
    """Build and write ``dimhost``."""
    return _write_dim(spark, build_dim_host(OlympicSources.read(spark, root)), "dimhost")


def build_warehouse(spark: SparkSession, src: OlympicSources, schema: str = "olympics") -> dict[str, DataFrame]:
    """Write the five dimensions, then the fact keyed against the dimensions as written, then the rejects.

    Every table is replaced, so a rerun (also after a stop part-way) yields the same tables. Fact keys are checked
    against the written dimensions before the fact is written.
    """
    builders = {"dimcountry": build_dim_country, "dimtime": build_dim_time, "dimathlete": build_dim_athlete,
                "dimevent": build_dim_event, "dimhost": build_dim_host}

    def write(name: str) -> DataFrame:
        return load_replace(builders[name](src), table_path(spark, schema, name))

    # The dimensions are independent: their jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        written = dict(zip(builders, pool.map(write, builders)))
    dims = OlympicDims(written["dimcountry"], written["dimtime"], written["dimathlete"], written["dimevent"],
                       written["dimhost"])
    fact = reliable_checkpoint(build_fact_medal_wins(src, dims))
    orphans = None
    for key, dim_name in (("country_id", "dimcountry"), ("athlete_id", "dimathlete"), ("event_id", "dimevent"),
                          ("time_id", "dimtime"), ("host_id", "dimhost")):
        one = check_foreign_keys(fact, [key], written[dim_name], [key], f"factmedalwins_{key}")
        orphans = one if orphans is None else orphans.unionByName(one)
    fail_if_any(orphans, "fact keys missing from their written dimensions")
    written["factmedalwins"] = load_replace(fact, table_path(spark, schema, "factmedalwins"))
    load_replace(build_medal_fact_rejects(src), table_path(spark, schema, "factmedalwins_rejects"))
    return written


def fact_medal_wins(spark: SparkSession, root: str) -> DataFrame:
    """Write the dimensions and the medal fact; return the fact as written."""
    return build_warehouse(spark, OlympicSources.read(spark, root))["factmedalwins"]


def medal_fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    return build_medal_fact_rejects(OlympicSources.read(spark, root))


def olympics_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Whole load: six tables written in dependency order; returns the row count of each written table."""
    written = build_warehouse(spark, OlympicSources.read(spark, root))
    counts = None
    for name in ("dimcountry", "dimtime", "dimathlete", "dimevent", "dimhost", "factmedalwins"):
        one = written[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def unmapped_values(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Medal values the warehouse lookups cannot map: country names, Games slugs and event genders.

    With ``fail=True`` the job raises ``DataQualityError`` listing the values when any exist.
    """
    src = OlympicSources.read(spark, root)
    out = (unmatched_values(src.medals, "country_name", src.continents, "country_name", "country")
           .unionByName(unmatched_values(src.medals, "slug_game", src.hosts, "game_slug", "games"))
           .unionByName(unmatched_values(src.medals, "event_gender", list(EVENT_GENDER_TO_ATHLETE), None, "gender")))
    if fail:
        fail_if_any(out, "unmapped medal values")
    return out


# ---------------------------------------------------------------------------------------------------------------
# Questions asked of the medal cube


def top_country_by_discipline(spark: SparkSession, root: str) -> DataFrame:
    """Per discipline: medal total and the country with most medals (ties to the smallest name)."""
    f = medal_rows(OlympicSources.read(spark, root))
    cells = f.groupBy("discipline", "country_name").agg(F.count(F.lit(1)).alias("n"))
    out = total_and_top(cells, ["discipline"], "country_name", "n", "medals", "top_country", "top_country_medals")
    return out.select("discipline", F.col("medals").cast("long"), "top_country",
                      F.col("top_country_medals").cast("long"))


def top_discipline_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region (NULL is a group): medal total and the discipline with most medals (ties to the smallest)."""
    f = medal_rows(OlympicSources.read(spark, root))
    cells = f.groupBy("region", "discipline").agg(F.count(F.lit(1)).alias("n"))
    out = total_and_top(cells, ["region"], "discipline", "n", "medals", "top_discipline", "top_discipline_medals")
    return out.select("region", F.col("medals").cast("long"), "top_discipline",
                      F.col("top_discipline_medals").cast("long"))


def country_ranking(spark: SparkSession, root: str, discipline: str = "Athletics") -> DataFrame:
    """Medals per country in one discipline, ranked with ties sharing a rank."""
    f = medal_rows(OlympicSources.read(spark, root)).where(F.col("discipline") == discipline)
    counts = f.groupBy("country_name").agg(F.count(F.lit(1)).alias("medals"))
    return rank_desc(counts, "medals", "medal_rank").select("country_name", "medals", "medal_rank")


def discipline_ranking(spark: SparkSession, root: str, region: str = "Europe") -> DataFrame:
    """Medals per discipline within one region, ranked with ties sharing a rank."""
    f = medal_rows(OlympicSources.read(spark, root)).where(F.col("region") == region)
    counts = f.groupBy("discipline").agg(F.count(F.lit(1)).alias("medals"))
    return rank_desc(counts, "medals", "medal_rank").select("discipline", "medals", "medal_rank")


def gender_mix_latest_games(spark: SparkSession, root: str, discipline: str = "Athletics", n: int = 3) -> DataFrame:
    """Medals by year and athlete gender over the ``n`` latest years in which the discipline awarded medals."""
    f = medal_rows(OlympicSources.read(spark, root)).where(F.col("discipline") == discipline)
    counts = f.groupBy("year", "gender").agg(F.count(F.lit(1)).alias("medals"))
    latest = counts.select("year").distinct().orderBy(F.col("year").desc()).limit(n)
    return counts.join(latest, "year", "left_semi").select(F.col("year").cast("int"), "gender", "medals")


def region_trend(spark: SparkSession, root: str, region: str = "Europe", discipline: str = "Athletics") -> DataFrame:
    """Medals per Games year for one region in one discipline."""
    f = medal_rows(OlympicSources.read(spark, root)).where(
        (F.col("region") == region) & (F.col("discipline") == discipline))
    return f.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("medals"))


def hosting_impact_country(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Per Games and country: medals there minus medals at all other Games; the top ``n`` values with ties."""
    f = medal_rows(OlympicSources.read(spark, root))
    tally = f.groupBy("game_slug", "country_name").agg(F.count(F.lit(1)).alias("tally"))
    overall = tally.groupBy("country_name").agg(F.sum("tally").alias("overall"))
    impact = tally.join(overall, "country_name").select(
        "game_slug", "country_name", F.col("tally").cast("long"), F.col("overall").cast("long"),
        (F.col("tally") - (F.col("overall") - F.col("tally"))).cast("long").alias("impact"))
    return top_n_with_ties(impact, "impact", n)


def hosting_impact_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region: medals won at Games a country hosted (location equals the country name), other medals, and
    the absolute difference."""
    f = medal_rows(OlympicSources.read(spark, root))
    host = F.coalesce(F.col("game_location") == F.col("country_name"), F.lit(False))
    out = f.groupBy("region").agg(F.count_if(host).alias("host_medals"), F.count_if(~host).alias("other_medals"))
    return out.select("region", F.col("host_medals").cast("long"), F.col("other_medals").cast("long"),
                      F.abs(F.col("host_medals") - F.col("other_medals")).cast("long").alias("difference"))


def most_versatile_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Athletes (name and gender) with medals in the largest number of distinct events, team entries excluded.

    Distinct events are counted on natural keys; only the winners are then looked up in the keyed athlete
    dimension for their ``athlete_id``.
    """
    src = OlympicSources.read(spark, root)
    f = medal_rows(src).where(F.col("gender") != TEAM_EVENT)
    per = f.groupBy("full_name", "gender").agg(
        F.count_distinct("discipline", "event_title").cast("long").alias("events"))
    best = top_n_with_ties(per, "events", 1)
    ids = build_dim_athlete(src)
    return best.join(ids, ["full_name", "gender"]).select("athlete_id", "full_name", "gender", "events")


def medal_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Medal counts rolled up region > country > medal type, with a ``level`` that tells a NULL member from ALL."""
    f = medal_rows(OlympicSources.read(spark, root))
    r = f.rollup("region", "country_name", "medal_type").agg(
        F.count(F.lit(1)).alias("medals"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return r.select(level.cast("int").alias("level"), "region", "country_name", "medal_type",
                    F.col("medals").cast("long"))


def medal_scoped_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per region: how many distinct per-country medal totals there are, and how many countries have medals."""
    f = medal_rows(OlympicSources.read(spark, root))
    per_country = f.groupBy("region", "country_name").agg(F.count(F.lit(1)).alias("total"))
    return per_country.groupBy("region").agg(F.count_distinct("total").cast("long").alias("distinct_totals"),
                                             F.count(F.lit(1)).cast("long").alias("countries"))


def approx_distinct_athletes_by_country(spark: SparkSession, root: str, lg_buckets: int = 16) -> DataFrame:
    """Estimated number of distinct athlete names per reported country. Each task sums its names up in sketches of at
    most 2 ** ``lg_buckets`` buckets, which stay small for countries with few names."""
    medals = table(spark, root, "medal_results")
    return medals.groupBy("country_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("athlete_full_name", lg_buckets)).cast("long").alias("athletes"))

