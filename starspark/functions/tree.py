"""Hex-encoded organisation tree positions decoded into level values with Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One level of the bit string: a prefix, the value bits and a closing 1 bit. 01 + 2 bits holds 0-3,
# 100 + 2 bits holds 4-7, 101 + 3 bits holds 8-15.
LEVEL_PATTERN = "(01[01]{2}1|100[01]{2}1|101[01]{3}1)"


def hex_to_bits(c: Column) -> Column:
    """Bit string of a hex text, four bits per hex digit."""
    digits = F.split(F.upper(c), "")
    return F.array_join(F.transform(digits, lambda d: F.lpad(F.conv(d, 16, 2), 4, "0")), "")


def org_levels(node: Column) -> Column:
    """Level values of a hex tree position: empty for the root (NULL or empty node), NULL when undecodable."""
    bits = F.regexp_replace(hex_to_bits(F.coalesce(node, F.lit(""))), "0+$", "")
    valid = bits.rlike(f"^{LEVEL_PATTERN}*$")
    tokens = F.regexp_extract_all(bits, F.lit(LEVEL_PATTERN), 1)

    def value(t: Column) -> Column:
        return (F.when(F.startswith(t, F.lit("01")), F.conv(F.substring(t, 3, 2), 2, 10).cast("int"))
                .when(F.startswith(t, F.lit("100")), F.conv(F.substring(t, 4, 2), 2, 10).cast("int") + 4)
                .otherwise(F.conv(F.substring(t, 4, 3), 2, 10).cast("int") + 8))

    return F.when(bits == "", F.array().cast("array<int>")).when(valid, F.transform(tokens, value))


def level_path(levels: str | Column) -> Column:
    """Level values as a readable path: ``/`` for the root, ``/2/1/`` for a position below it; NULL stays NULL."""
    return F.concat(F.lit("/"), F.array_join(F.transform(levels, lambda v: F.concat(v.cast("string"), F.lit("/"))), ""))
