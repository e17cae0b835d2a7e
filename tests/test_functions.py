"""Scalar helpers, tree paths and XML field extraction."""

import datetime as dt

from pyspark.sql import functions as F

from starspark.functions.scalars import (age_years, date_key, fiscal_year, full_name, income_band, map_values,
                                         nullify_markers, strip_text, year_from_slug)
from starspark.functions.tree import org_levels
from starspark.functions.xml import CONTACT_SCHEMA, demographics_fields, first, parse_xml


def test_org_paths(spark):
    nodes = [None, "", "58", "5AC0", "6AC0", "7AC0", "7B40", "7BC0", "7C20", "7AE880", "FF"]
    df = spark.createDataFrame([(n,) for n in nodes], "node string")
    out = df.select("node", F.array_join(org_levels(F.col("node")), "/").alias("p")).collect()
    got = {r.node: r.p for r in out}
    assert got == {None: "", "": "", "58": "1", "5AC0": "1/1", "6AC0": "2/1", "7AC0": "3/1", "7B40": "3/2",
                   "7BC0": "3/3", "7C20": "3/4", "7AE880": "3/1/8", "FF": None}


def test_dates_and_bands(spark):
    df = spark.createDataFrame([(dt.datetime(2013, 7, 1), dt.date(1990, 7, 1)),
                                (dt.datetime(2013, 6, 30), dt.date(1990, 6, 30))], "ts timestamp_ntz, b date")
    out = df.select(fiscal_year("ts").alias("fy"), date_key("ts").alias("dk"),
                    age_years("b", dt.date(2014, 6, 30)).alias("age")).collect()
    assert [tuple(r) for r in out] == [(2014, 20130701, 23), (2013, 20130630, 24)]
    bands = spark.createDataFrame([(39999,), (40000,), (60000,), (60001,), (None,)], "y int")
    assert [r.b for r in bands.select(income_band("y").alias("b")).collect()] == [
        "Low", "Moderate", "Moderate", "High", "Moderate"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("\t a b \n", "- -", "tokyo-2020", "Men"), ("x", "- X", "nowhere", "Open")],
                               "s string, name string, slug string, g string")
    out = df.select(strip_text("s").alias("s"), nullify_markers("name", ("- -",), r"^-\s").alias("n"),
                    year_from_slug("slug").alias("y"), map_values("g", {"Men": "Male"}, "Team Event").alias("g"),
                    full_name(F.lit("A"), F.lit(None).cast("string"), F.lit("B")).alias("f")).collect()
    assert [tuple(r) for r in out] == [("a b", None, 2020, "Male", "A B"), ("x", None, None, "Team Event", "A B")]


def test_demographics_typed_and_malformed(spark):
    # Survey documents made up for the test; the second one is cut short on purpose.
    good = ('<IndividualSurvey xmlns="urn:s"><TotalPurchaseYTD>12.5</TotalPurchaseYTD>'
            '<BirthDate>1980-02-03Z</BirthDate><YearlyIncome>40000</YearlyIncome><Gender>F</Gender>'
            '<Education>Bachelors </Education><HomeOwnerFlag>0</HomeOwnerFlag></IndividualSurvey>')
    bad = '<IndividualSurvey xmlns="urn:s"><TotalPurchaseYTD>1</TotalPurchaseYTD><Birth'
    df = spark.createDataFrame([(1, good), (2, bad)], "id int, d string")
    rows = {r.id: r.x for r in df.select("id", demographics_fields("d").alias("x")).collect()}
    g = rows[1]
    assert (str(g.totalpurchaseytd), g.birthdate, g.yearlyincome, g.gender, g.education, g.homeownerflag,
            g.totalchildren) == ("12.5000", dt.date(1980, 2, 3), 40000, "F", "Bachelors ", False, None)
    assert all(v is None for v in rows[2])


def test_first_of_repeated_survey_elements_counts(spark):
    # Survey document made up for the test.
    doc = "<IndividualSurvey><Gender>F</Gender><YearlyIncome>1</YearlyIncome><Gender>M</Gender></IndividualSurvey>"
    df = spark.createDataFrame([(doc,)], "d string")
    found = df.select(demographics_fields("d").alias("x")).first().x
    assert (found.gender, found.yearlyincome, found.education) == ("F", 1, None)


def test_contact_first_elements(spark):
    # Contact document made up for the test.
    doc = ('<AdditionalContactInfo xmlns="urn:c" xmlns:act="urn:t"><act:telephoneNumber><act:number>1</act:number>'
           '<act:SpecialInstructions> call </act:SpecialInstructions></act:telephoneNumber>'
           '<act:telephoneNumber><act:number>2</act:number></act:telephoneNumber></AdditionalContactInfo>')
    df = spark.createDataFrame([(doc,), (None,)], "d string")
    out = df.select(first(parse_xml("d", CONTACT_SCHEMA)["telephoneNumber"]).alias("t")).collect()
    assert out[0].t.number == "1" and out[0].t.SpecialInstructions == " call "
    assert out[1].t is None


def test_explode_in_step_keeps_positions(spark):
    from starspark.functions.xml import explode_in_step

    df = spark.createDataFrame([(1, ["a", "b"], [10]), (2, None, None)], "id int, x array<string>, y array<int>")
    out = sorted(tuple(r) for r in explode_in_step(df, ["id"], {"x": F.col("x"), "y": F.col("y")}).collect()
                 if r.position is not None)
    assert out == [(1, 1, "a", 10), (1, 2, "b", None)]
