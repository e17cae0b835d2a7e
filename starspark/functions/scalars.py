"""Column expressions used across the jobs. All are Spark built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes of the sales territories and their names.
COUNTRY_NAMES = {
    "US": "United States",
    "CA": "Canada",
    "FR": "France",
    "DE": "Germany",
    "AU": "Australia",
    "GB": "United Kingdom",
}

# Olympic event gender and the athlete gender it implies; anything else is a team event.
EVENT_GENDER_TO_ATHLETE = {"Men": "Male", "Women": "Female", "Mixed": "Mixed"}
TEAM_EVENT = "Team Event"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: str | Column, data_type: str) -> Column:
    """Cast that gives NULL instead of failing on a value that does not parse."""
    return _col(c).try_cast(data_type)


def map_values(c: str | Column, mapping: Mapping, default: Column | object | None = None) -> Column:
    """Dictionary recode where an unmapped value becomes NULL, then ``default`` if given."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.try_element_at(lookup, _col(c))
    if default is None:
        return mapped
    return F.coalesce(mapped, default if isinstance(default, Column) else F.lit(default))


def replace_values(c: str | Column, mapping: Mapping) -> Column:
    """Dictionary recode where an unmapped value is kept."""
    return map_values(c, mapping, _col(c))


def nullify_markers(c: str | Column, markers: tuple = (), pattern: str | None = None) -> Column:
    """NULL where the value equals one of ``markers`` or matches the regular expression ``pattern``."""
    cond = F.lit(False)
    if markers:
        cond = cond | _col(c).isin(*markers)
    if pattern:
        cond = cond | _col(c).rlike(pattern)
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(None)).otherwise(_col(c))


def strip_text(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` alone keeps tabs and newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(_col(c), F.lit(""))


def full_name(first: str | Column, middle: str | Column, last: str | Column) -> Column:
    """``first middle last``, or ``first last`` without a middle name; NULL first or last gives NULL."""
    return F.when(_col(middle).isNull(), F.concat(_col(first), F.lit(" "), _col(last))).otherwise(
        F.concat(_col(first), F.lit(" "), _col(middle), F.lit(" "), _col(last)))


def year_from_slug(c: str | Column) -> Column:
    """Year at the end of a slug such as ``tokyo-2020``; NULL when there is none."""
    return try_cast(F.nullif(F.regexp_extract(_col(c), r"-(\d{4})$", 1), F.lit("")), "int")


def date_key(c: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def fiscal_year(c: str | Column, start_month: int = 7) -> Column:
    """Fiscal year that starts in ``start_month``: the calendar year of the date moved forward accordingly."""
    return F.year(F.add_months(F.to_date(_col(c)), 13 - start_month)).cast("int")


def age_years(birth: str | Column, as_of: dt.date | str | Column) -> Column:
    """Whole years between ``birth`` and ``as_of``, one less before the birthday."""
    b = F.to_date(_col(birth))
    a = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def income_band(c: str | Column, low: int = 40000, high: int = 60000) -> Column:
    """``Low`` below ``low``, ``High`` above ``high``, otherwise (bounds and NULL too) ``Moderate``."""
    x = _col(c)
    return F.when(x < low, "Low").when(x > high, "High").otherwise("Moderate")


def threshold_flag(c: str | Column, threshold) -> Column:
    """1 when the value exceeds ``threshold``, else 0 (NULL gives 0)."""
    return F.when(_col(c) > threshold, 1).otherwise(0).cast("int")


def xml_date(c: str | Column) -> Column:
    """Date part of an XML date such as ``1990-03-27Z``."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def strip_markup(c: str | Column) -> Column:
    """Text of an XML fragment with its tags removed."""
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


def order_number(c: str | Column) -> Column:
    """Sales order number: ``SO`` followed by the order id."""
    return F.concat(F.lit("SO"), _col(c).cast("string"))
