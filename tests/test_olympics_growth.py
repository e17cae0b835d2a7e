"""A warehouse that grows by deliveries keeps its keys, and a repeated delivery adds nothing."""

from dataclasses import replace

from pyspark.sql import functions as F

from support import data_root
from starspark.plans.olympics import OlympicSources
from starspark.plans.olympics_growth import conform_country_names, load_delivery, member_medals


def test_repeated_delivery_adds_nothing(spark):
    source = OlympicSources.read(spark, data_root("sf0.001"))
    recent = source.hosts.where("game_year >= 2000").select(F.col("game_slug").alias("slug_game"))
    older = replace(source, hosts=source.hosts.where("game_year < 2000"),
                    medals=source.medals.join(recent, "slug_game", "left_anti"))
    newer = replace(source, hosts=source.hosts.where("game_year >= 2000"),
                    medals=source.medals.join(recent, "slug_game", "left_semi"))
    members = lambda: {(r.table_name, r.member): tuple(r)[2:] for r in member_medals(spark, "growth_test").collect()}
    load_delivery(older, "growth_test", 1, first=True)
    before = members()
    load_delivery(newer, "growth_test", 2)
    after = members()
    assert {k: after[k][:2] for k in before} == {k: v[:2] for k, v in before.items()}
    assert len(after) > len(before)
    load_delivery(newer, "growth_test", 2)
    assert members() == after


def test_listed_names_for_other_spellings(spark):
    listed = spark.createDataFrame([("Aland",), ("Borduria",), ("Syldavia",)], "country_name string")
    medals = spark.createDataFrame([("Aland", "AA"), ("Kingdom of Aland", "AA"), ("Kingdom of Aland", "AA"),
                                    (" SYLDAVIA ", "SY"), ("Nowhere", "NO")], "country_name string, country_code string")
    assert sorted(tuple(r) for r in conform_country_names(medals, listed).collect()) == [
        (" SYLDAVIA ", "SY", "Syldavia", 1), ("Kingdom of Aland", "AA", "Aland", 2), ("Nowhere", "NO", None, 1)]
