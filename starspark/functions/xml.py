"""Typed fields from XML columns.

Each document is parsed once by Spark's ``from_xml`` into a struct (namespaces ignored, so elements match by local
name, surrounding spaces kept, malformed documents giving an all-NULL struct) and typed with ``try_cast``. No
per-path re-parsing and no Python: the work stays in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starspark.functions.scalars import try_cast, xml_date

XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

# Person survey document (root IndividualSurvey).
DEMOGRAPHICS_SCHEMA = (
    "struct<TotalPurchaseYTD: array<string>, DateFirstPurchase: array<string>, BirthDate: array<string>, "
    "MaritalStatus: array<string>, YearlyIncome: array<string>, Gender: array<string>, TotalChildren: array<string>, "
    "NumberChildrenAtHome: array<string>, Education: array<string>, Occupation: array<string>, "
    "HomeOwnerFlag: array<string>, NumberCarsOwned: array<string>, CommuteDistance: array<string>>")

# Additional contact information (root AdditionalContactInfo); every element may repeat.
CONTACT_SCHEMA = (
    "struct<telephoneNumber: array<struct<number: string, SpecialInstructions: string>>, "
    "homePostalAddress: array<struct<Street: string, City: string, StateProvince: string, PostalCode: string, "
    "CountryRegion: string, SpecialInstructions: string>>, "
    "eMail: array<struct<eMailAddress: string, SpecialInstructions: string>>>")

_LOCATION = "struct<Location: array<struct<`Loc.CountryRegion`: string, `Loc.State`: string, `Loc.City`: string>>>"

# Job candidate resume (root Resume).
RESUME_SCHEMA = (
    "struct<Name: array<struct<`Name.Prefix`: string, `Name.First`: string, `Name.Middle`: string, "
    "`Name.Last`: string, `Name.Suffix`: string>>, Skills: array<string>, "
    "Employment: array<struct<`Emp.StartDate`: string, `Emp.EndDate`: string, `Emp.OrgName`: string, "
    "`Emp.JobTitle`: string, `Emp.Responsibility`: string, `Emp.FunctionCategory`: string, "
    f"`Emp.IndustryCategory`: string, `Emp.Location`: array<{_LOCATION}>>>, "
    "Education: array<struct<`Edu.Level`: string, `Edu.StartDate`: string, `Edu.EndDate`: string, "
    "`Edu.Degree`: string, `Edu.Major`: string, `Edu.Minor`: string, `Edu.GPA`: string, `Edu.GPAScale`: string, "
    f"`Edu.School`: string, `Edu.Location`: array<{_LOCATION}>>>, "
    f"Address: array<struct<`Addr.Type`: string, `Addr.Location`: array<{_LOCATION}>, `Addr.PostalCode`: string>>, "
    "EMail: array<string>, WebSite: array<string>>")

# Product model catalogue description (root ProductDescription).
CATALOG_SCHEMA = (
    "struct<Summary: array<string>, Manufacturer: array<struct<Name: string, Copyright: string, ProductURL: string>>, "
    "Features: array<struct<Warranty: array<struct<WarrantyPeriod: string, Description: string>>, "
    "Maintenance: array<struct<NoOfYears: string, Description: string>>>>, "
    "Picture: array<struct<Angle: string, Size: string, ProductPhotoID: string>>, "
    "Specifications: array<struct<Material: string, Color: string, RiderExperience: string, Style: string>>>")

# Manufacturing instructions (root with mixed text, Location elements with hour attributes and steps).
INSTRUCTIONS_SCHEMA = (
    "struct<_VALUE: array<string>, Location: array<struct<_LocationID: string, _SetupHours: string, "
    "_MachineHours: string, _LaborHours: string, _LotSize: string, _VALUE: array<string>, step: array<string>>>>")


def parse_xml(c: str | Column, schema: str) -> Column:
    return F.from_xml(F.col(c) if isinstance(c, str) else c, schema, XML_OPTIONS)


def first(arr: Column) -> Column:
    """First element of an array, NULL when the array is NULL or empty."""
    return F.get(arr, 0)


# Stands for an escaped "<" while markup is told from text; Unicode reserves this code point for internal use.
_LESS_THAN = "\ufdd0"


def hide_escaped_less_than(c: str | Column) -> Column:
    """The document with each escaped ``<`` of its text replaced, so that text inside kept markup stays text."""
    return F.regexp_replace(c, r"&(?:lt|#0*60|#x0*3[cC]);", _LESS_THAN)


def show_escaped_less_than(c: Column) -> Column:
    return F.translate(c, _LESS_THAN, "<")


def without_comments(c: str | Column) -> Column:
    return F.regexp_replace(c, r"(?s)<!--.*?-->", "")


def leading_text(document: Column, element: str = r"[\w.-]+") -> Column:
    """Raw text between the start tag of each ``element`` (a pattern; any, unless given) and whatever markup follows,
    in document order. The document holds no comments."""
    return F.regexp_extract_all(document, F.lit(
        rf"(?s)<(?:[\w.-]+:)?{element}(?=[\s/>])[^>]*>((?:[^<]++|<!\[CDATA\[.*?\]\]>)*+)"), F.lit(1))


def demographics_fields(c: str | Column) -> Column:
    """Typed person survey fields (lower-case names); a missing element or malformed document gives NULL, and the
    first of repeated elements counts."""
    d = parse_xml(c, DEMOGRAPHICS_SCHEMA)
    flag = first(d["HomeOwnerFlag"])
    return F.struct(
        try_cast(first(d["TotalPurchaseYTD"]), "decimal(19,4)").alias("totalpurchaseytd"),
        xml_date(first(d["DateFirstPurchase"])).alias("datefirstpurchase"),
        xml_date(first(d["BirthDate"])).alias("birthdate"),
        first(d["MaritalStatus"]).alias("maritalstatus"),
        try_cast(first(d["YearlyIncome"]), "int").alias("yearlyincome"),
        first(d["Gender"]).alias("gender"),
        try_cast(first(d["TotalChildren"]), "int").alias("totalchildren"),
        try_cast(first(d["NumberChildrenAtHome"]), "int").alias("numberchildrenathome"),
        first(d["Education"]).alias("education"),
        first(d["Occupation"]).alias("occupation"),
        F.when(flag == "1", True).when(flag == "0", False).otherwise(try_cast(flag, "boolean")).alias("homeownerflag"),
        try_cast(first(d["NumberCarsOwned"]), "int").alias("numbercarsowned"),
        first(d["CommuteDistance"]).alias("commutedistance"),
    )


def explode_in_step(df, keep: list[str], arrays: dict[str, Column]):
    """One row per position of several parallel arrays (for example the repeated values of several paths), the
    arrays zipped by position; a shorter array gives NULL at the positions it lacks, so values never shift."""
    zipped = F.arrays_zip(*[arr.alias(name) for name, arr in arrays.items()])
    out = df.select(*keep, F.posexplode_outer(zipped).alias("position", "_ss_z"))
    return out.select(*keep, (F.col("position") + 1).alias("position"),
                      *[F.col(f"_ss_z.{name}").alias(name) for name in arrays])
