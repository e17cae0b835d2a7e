"""Delimited files that come without a schema: column types found from all values, in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
#: The most digits of a decimal, and of a whole number that surely fits 64 bits.
DECIMAL_DIGITS, LONG_DIGITS = 38, 18


def read_text_columns(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """All columns of delimited text with a header line as strings, unchanged. Empty fields are NULL."""
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _candidates(value: Column) -> dict[str, Column]:
    """Whether ``value`` fits each type, in the order in which types are preferred."""
    return {"whole": value.rlike(WHOLE), "decimal": value.rlike(DECIMAL), "boolean": value.isin("true", "false"),
            "timestamp": F.when(value.isNotNull(), value.rlike(TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull())}


def find_types(text: DataFrame) -> DataFrame:
    """``position, column_name, value_type, filled, digits, scale``: per column the first type that fits all its values.

    Types are whole, decimal, boolean, timestamp and text, which is also the type of a column without values. ``digits``
    are the most before a decimal point and ``scale`` the most after one, for numbers.
    """
    measures = []
    for i, name in enumerate(text.columns):
        value = F.when(_quoted(name) != "", _quoted(name))
        fits = F.coalesce(*[F.when(F.bool_and(fit), t) for t, fit in _candidates(value).items()], F.lit("text"))
        before, after = (F.max(F.length(F.regexp_extract(value, r"^-?([0-9]+)\.?([0-9]*)$", part))) for part in (1, 2))
        measures.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), fits.alias("value_type"),
                                 F.count(value).alias("filled"), before.alias("digits"), after.alias("scale")))
    return text.agg(F.array(*measures).alias("found")).select(F.inline("found"))


def apply_types(text: DataFrame, types: DataFrame) -> DataFrame:
    """``text`` with its columns in the types found. Numbers too long for any number type stay text, so none is lost."""
    columns = []
    for t in types.orderBy("position").collect():  # one row per column
        value, target = F.when(_quoted(t.column_name) != "", _quoted(t.column_name)), "string"
        if t.value_type == "timestamp":
            target = "timestamp_ntz"
        elif t.value_type == "boolean":
            target = "boolean"
        elif t.value_type == "whole" and t.digits <= LONG_DIGITS:
            target = "bigint"
        elif t.value_type in ("whole", "decimal") and t.digits + t.scale <= DECIMAL_DIGITS:
            target = f"decimal({t.digits + t.scale},{t.scale})"
        columns.append(value.cast(target).alias(t.column_name))
    return text.select(*columns)
