"""Medal tables and careers on small made-up medal rows."""

from starspark.plans.medal_standings import careers, medal_table

COLUMNS = ("slug_game string, discipline_title string, event_title string, event_gender string, medal_type string, "
           "country_code string, country_name string, participant_type string, participant_title string, "
           "athlete_full_name string, athlete_url string")


def medals(spark, *rows):
    return spark.createDataFrame([(game, "Rowing", event, "Open", kind, code, code.lower(), who, None, name, url)
                                  for game, event, kind, code, who, name, url in rows], COLUMNS)


def test_medal_table_counts_medals_not_rows(spark):
    found = medal_table(medals(
        spark, ("lund-1990", "Eight", "GOLD", "AA", "GameTeam", "Ada", "u/1"),
        ("lund-1990", "Eight", "GOLD", "AA", "GameTeam", "Bo", None), ("lund-1990", "Eight", "GOLD", "AA", "GameTeam", None, None),
        ("lund-1990", "Single", "SILVER", "BB", "Athlete", None, None), ("lund-1990", "Single", "SILVER", "BB", "Athlete", None, None),
        ("lund-1990", "Single", "GOLD", "BB", "Athlete", "Cy", None), ("lund-1990", "Pair", "GOLD", "CC", "Athlete", "Di", None),
        ("lund-1990", "Pair", "FOURTH", "DD", "Athlete", "Di", None), ("oslo-1994", "Pair", "BRONZE", "AA", None, "Di", None)))
    assert sorted(tuple(r) for r in found.select("slug_game", "country_code", "gold", "silver", "bronze", "total",
                                                 "medal_rank").collect()) == [
        ("lund-1990", "AA", 1, 0, 0, 1, 2), ("lund-1990", "BB", 1, 1, 0, 2, 1), ("lund-1990", "CC", 1, 0, 0, 1, 2),
        ("oslo-1994", "AA", 0, 0, 1, 1, 1)]


def test_careers_join_spellings_and_lone_names(spark):
    one = "Athlete"
    found = careers(medals(
        spark, ("lund-1990", "Single", "GOLD", "AA", one, "Ada B", "u/1"), ("lund-1990", "Single", "GOLD", "AA", one, "Ada B", "u/1"),
        ("oslo-1994", "Single", "SILVER", "AA", one, "ADA B", "u/1"), ("rome-1998", "Single", "GOLD", "AA", one, "Ada B", None),
        ("lund-1990", "Pair", "GOLD", "AA", one, "Cy", "u/2"), ("lund-1990", "Pair", "GOLD", "BB", one, "Cy", "u/3"),
        ("winter", "Pair", "BRONZE", "BB", one, "Cy", None), ("lund-1990", "Pair", "GOLD", "BB", one, "- -", None),
        ("lund-1990", "Pair", "GOLD", "BB", one, "- -", "u/4"), ("lund-1990", "Pair", "GOLD", "BB", one, None, None)))
    assert sorted((tuple(r) for r in found.collect()), key=str) == [
        ("u/1", "ADA B", 2, 1, 0, 3, 1990, 1998), ("u/2", "Cy", 1, 0, 0, 1, 1990, 1990), ("u/3", "Cy", 1, 0, 0, 1, 1990, 1990),
        ("u/4", None, 1, 0, 0, 1, 1990, 1990), (None, "Cy", 0, 0, 1, 1, None, None)]


def test_no_medals(spark):
    assert medal_table(medals(spark)).count() == careers(medals(spark)).count() == 0
