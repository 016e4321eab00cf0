"""Numeric codes as categorical text, and county names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# FIPS codes of the three counties and the names the segment recipe gives them.
COUNTY_NAMES: dict[int, str] = {6037: "LA_County", 6059: "Orange_County", 6111: "Ventura_County"}

# FIPS codes behind the 0/1 county indicators of the strict recipe.
COUNTY_INDICATORS: dict[str, int] = {"LA": 6037, "Orange": 6059, "Ventura": 6111}


def code_as_text(c: Column | str) -> Column:
    """A numeric code written as text without a decimal point or exponent.

    Whole numbers become plain digits (96051.0 gives '96051'); a value with a fraction gets
    its shortest plain decimal form ('12.5'); NULL and NaN give NULL. Doubles stored by the
    source for codes are whole numbers, so the first branch is the common one.
    """
    c = F.col(c) if isinstance(c, str) else c
    x = c.cast("double")
    whole = x == F.floor(x)
    plain_fraction = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ""
    )
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(whole & (F.abs(x) < F.lit(1e18)), x.cast("bigint").cast("string"))
        .when(whole & (F.abs(x) < F.lit(1e38)), x.cast("decimal(38,0)").cast("string"))
        .when(F.abs(x) < F.lit(1e20), plain_fraction)
        .otherwise(x.cast("string"))
    )


# A decimal number between white space of any kind (Unicode's, and the separators U+001C to U+001F).
_NUMBER = (r"^[\p{IsWhite_Space}\x1c-\x1f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
           r"[\p{IsWhite_Space}\x1c-\x1f]*$")


def text_as_number(c: Column | str) -> Column:
    """Text holding one decimal number as a double, NULL for any other text.

    A plain cast would also take words such as 'NaN' and a type letter after the digits ('010D').
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, _NUMBER, 1).try_cast("double")


def county_name(fips: Column | str) -> Column:
    """County name for the three known FIPS codes, the code's text for any other value."""
    fips = F.col(fips) if isinstance(fips, str) else fips
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for code, name in COUNTY_NAMES.items():
        expr = expr.when(fips == F.lit(float(code)), F.lit(name))
    return expr.otherwise(code_as_text(fips))


def county_indicator(fips: Column | str, code: int) -> Column:
    """1 where the FIPS code equals ``code``, else 0 (missing gives 0)."""
    fips = F.col(fips) if isinstance(fips, str) else fips
    return F.coalesce((fips == F.lit(float(code))).cast("int"), F.lit(0))


def label(prefix: str, c: Column | str) -> Column:
    """A readable label such as 'cluster 3' from a prefix and an id."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(prefix), c.cast("string"))
