"""Small made-up Olympic tables with the awkward cases: the warehouse must look keys up on full natural keys."""

import datetime as dt

import pytest
from starspark.plans.olympics import (OlympicDims, OlympicSources, build_dim_athlete, build_dim_country,
                                      build_dim_event, build_dim_time, build_fact_medal_wins,
                                      build_medal_fact_rejects)

MEDAL_COLS = ("discipline_title string, slug_game string, event_title string, event_gender string, "
              "medal_type string, participant_type string, participant_title string, athlete_url string, "
              "athlete_full_name string, country_name string, country_code string, country_3_letter_code string")


def medal(discipline, slug, title, gender, name, country, code=None):
    return (discipline, slug, title, gender, "GOLD", "Athlete", None, None, name, country, "XX", code)


@pytest.fixture(scope="module")
def src(spark):
    # All names and places are made up for the test.
    medals = [
        medal("Skiing", "alpha-1992", "Downhill men", "Men", "Ann Bee", "Aland", "ALA"),
        medal("Running", "beta-1992", "Sprint men", "Men", "Ann Bee", "Aland", None),
        medal("Running", "beta-1992", "Sprint women", "Women", "Ann Bee", "Aland", None),   # same name, two genders
        medal("Swimming", "beta-1992", "Sprint men", "Men", "Cid Dee", "Borduria", "BOR"),  # title in two disciplines
        medal("Running", "beta-1992", "Relay", "Open", None, "Borduria", None),            # team medal, no athlete
        medal("Running", "beta-1992", "Relay", "Mixed", "- -", "Borduria", None),           # placeholder
        medal("Running", "beta-1992", "Relay", "Mixed", "- X", "Borduria", None),           # placeholder
        medal("Running", "gamma-2000", "Relay", "Mixed", "Eve Fay", "Borduria", None),      # Games not listed
        medal("Running", "beta-1992", "Relay", "Mixed", "Eve Fay", "Nowhere", None),        # country not listed
        medal("Running", "beta-1992", "Sprint men", "Men", "Ann Bee", "Aland", "ALA"),      # repeated row
        medal("Running", "beta-1992", "Sprint men", "Men", "Ann Bee", "Aland", "ALA"),
    ]
    utc = dt.timezone.utc
    hosts = [(1, "alpha-1992", dt.datetime(1992, 2, 23, tzinfo=utc), dt.datetime(1992, 2, 8, tzinfo=utc), "Alpha",
              "Alpha 1992", "Winter", 1992),
             (2, "beta-1992", dt.datetime(1992, 8, 9, tzinfo=utc), dt.datetime(1992, 7, 25, tzinfo=utc), "Aland",
              "Beta 1992", "Summer", 1992)]
    continents = [("Aland", "Europe"), ("Aland", "Asia"), ("Borduria", None), ("Zembla", "Europe")]
    life = [(1, "Borduria", "BRD", 2000, None), (2, "Zembla", None, 2000, None)]
    indicators = [(1, 2013, "YR2013", "Zembla", "ZEM", None) + (None,) * 8]
    return OlympicSources(
        spark.createDataFrame(medals, MEDAL_COLS),
        spark.createDataFrame(hosts, "host_id int, game_slug string, game_end_date timestamp, game_start_date "
                                     "timestamp, game_location string, game_name string, game_season string, "
                                     "game_year int"),
        spark.createDataFrame(continents, "country_name string, region string"),
        spark.createDataFrame(life, "lifeexpectancy_id int, entity string, country_3_letter_code string, year int, "
                                    "period_life_expectancy_at_birth decimal(38,10)"),
        spark.createDataFrame(indicators, "economic_id int, time int, time_code string, country_name string, "
                                          "country_3_letter_code string, poverty_headcount_ratio string, "
                              + ", ".join(f"i{i} decimal(38,10)" for i in range(8))))


def test_country_codes_and_regions(src):
    got = {r.country_name: (r.country_id, r.country_code, r.region) for r in build_dim_country(src).collect()}
    # smallest region; code from medals, else life expectancy, else indicators; NULL region sorts last
    assert got == {"Aland": (1, "ALA", "Asia"), "Zembla": (2, "ZEM", "Europe"), "Borduria": (3, "BOR", None)}


def test_both_games_of_a_year_are_kept_apart(src):
    assert [(r.time_id, r.year, r.game_season) for r in build_dim_time(src).orderBy("time_id").collect()] == [
        (1, 1992, "Summer"), (2, 1992, "Winter")]
    dims = OlympicDims.build(src)
    fact = build_fact_medal_wins(src, dims)
    winter = fact.join(dims.event, "event_id").where("discipline = 'Skiing'").select("time_id").collect()
    assert [r.time_id for r in winter] == [2]


def test_athletes_and_events(src):
    athletes = sorted((r.full_name, r.gender) for r in build_dim_athlete(src).collect())
    assert athletes == [("Ann Bee", "Female"), ("Ann Bee", "Male"), ("Cid Dee", "Male"), ("Eve Fay", "Mixed")]
    events = sorted((r.discipline, r.event_title) for r in build_dim_event(src).collect())
    assert ("Running", "Sprint men") in events and ("Swimming", "Sprint men") in events


def test_fact_and_rejects_partition_the_medal_rows(src):
    dims = OlympicDims.build(src)
    fact = build_fact_medal_wins(src, dims)
    rejects = build_medal_fact_rejects(src)
    assert fact.count() + rejects.count() == src.medals.count()
    assert fact.count() == 6  # the repeated rows both count
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["athlete", "athlete", "athlete", "country", "games"]
