"""Official medal tables of the Games and the careers of their medallists, straight from the medal export.

Both count medals, not rows: the export repeats rows and lists a team's medal once for each member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.plans.olympics import PLACEHOLDER_NAME, PLACEHOLDER_PATTERN
from starspark.session import table

#: Result column of each medal type, in order of rank.
MEDALS = {"GOLD": "gold", "SILVER": "silver", "BRONZE": "bronze"}
TEAM = "GameTeam"
EVENT = ["slug_game", "discipline_title", "event_title", "event_gender", "medal_type"]


def medal_table(medals: DataFrame) -> DataFrame:
    """Per Games and country code: gold, silver and bronze medals and the rank among the countries of these Games.

    A team's medal counts once, whoever its members are; a medal without an athlete counts too. Countries rank by gold,
    then silver, then bronze, and ties share a rank.
    """
    member = lambda c: F.when(~F.col("participant_type").eqNullSafe(TEAM), F.col(c)).alias(c)
    won = medals.where(F.col("medal_type").isin(*MEDALS)).groupBy(
        *EVENT, "country_code", "participant_type", "participant_title", member("athlete_full_name"),
        member("athlete_url")).agg(F.min("country_name").alias("country_name"))
    counts = won.groupBy("slug_game", "country_code").agg(
        F.min("country_name").alias("country_name"),
        *(F.count_if(F.col("medal_type") == kind).alias(name) for kind, name in MEDALS.items()),
        F.count("*").alias("total"))
    order = Window.partitionBy("slug_game").orderBy(*(F.desc(name) for name in MEDALS.values()))
    return counts.withColumn("medal_rank", F.rank().over(order))


def games_medal_table(spark: SparkSession, root: str) -> DataFrame:
    return medal_table(table(spark, root, "medal_results"))


def careers(medals: DataFrame) -> DataFrame:
    """Every medallist as one person: medals by type, number of Games, first and last year.

    Rows with one profile address are one person, however the name is spelt. A row with a name only belongs to the one
    address that has this name elsewhere; if there is none or several, all such rows of a name are a person without an
    address. Rows with neither an address nor a real name are left out.
    """
    name = F.col("athlete_full_name")
    real = (name != PLACEHOLDER_NAME) & ~name.rlike(PLACEHOLDER_PATTERN)
    rows = medals.select("athlete_url", F.when(real, name).alias("name"), *EVENT)
    addressed = rows.where("athlete_url is not null").withColumn("namesake", F.lit(None).cast("string"))
    owners = addressed.where("name is not null").groupBy("name").agg(
        F.min("athlete_url").alias("owner"), F.max("athlete_url").alias("_last")).where("owner = _last").drop("_last")
    # Repeated rows go before the lookup, so that a name on very many of them is no burden.
    named = (rows.where("athlete_url is null and name is not null").drop("athlete_url").distinct()
             .join(owners, "name", "left")
             .select(F.col("owner").alias("athlete_url"), "name", *EVENT,
                     F.when(F.col("owner").isNull(), F.col("name")).alias("namesake")))
    person = ["athlete_url", "namesake"]
    won = addressed.unionByName(named).groupBy(*person, *EVENT).agg(F.min("name").alias("name"))
    at_games = won.groupBy(*person, "slug_game").agg(
        F.min("name").alias("name"),
        *(F.count_if(F.col("medal_type") == kind).alias(column) for kind, column in MEDALS.items()))
    digits = F.regexp_extract("slug_game", r"-([0-9]{4})\z", 1)
    year = F.when(digits != "", digits).cast("int")
    return at_games.groupBy(*person).agg(
        F.min("name").alias("full_name"), *(F.sum(column).alias(column) for column in MEDALS.values()),
        F.count("slug_game").alias("games"), F.min(year).alias("first_year"), F.max(year).alias("last_year")).drop("namesake")


def athlete_careers(spark: SparkSession, root: str) -> DataFrame:
    return careers(table(spark, root, "medal_results"))
