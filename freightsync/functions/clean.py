"""Column cleaning rules applied while copying source rows into the replica.

Every rule is a built-in Spark expression, so cleaning runs inside whole-stage
code generation next to the scan and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The operational database stores "no date" as this value; the replica wants NULL.
ZERO_DATE = "1900-01-01 00:00:00"

# Every measure in the replica is numeric(13,2).
MEASURE_TYPE = DecimalType(13, 2)

# Rule names used by the load specs, with the Spark type each rule produces
# (None: the source type is kept).
RULE_TYPES = {
    "copy": None,
    "text": "string",
    "date": "timestamp_ntz",
    "num": "decimal(13,2)",
    "fill_text": "string",
    "fill_date": "timestamp_ntz",
    "serial": "bigint",
}


def zero_date() -> Column:
    """The zero date as a `timestamp_ntz` literal, immune to the session time zone."""
    return F.lit(ZERO_DATE).cast("timestamp_ntz")


def blank_to_null(c: Column) -> Column:
    """Empty or all-space text becomes NULL; any other text is returned untrimmed.

    Only U+0020 counts as a space, so a no-break space or a tab keeps the value.
    """
    return F.when(F.rtrim(c) != F.lit(""), c)


def zero_date_to_null(c: Column) -> Column:
    """The zero date becomes NULL; every other date-time is kept."""
    return F.when(c != zero_date(), c)


def null_to_blank(c: Column) -> Column:
    """NULL text becomes ''."""
    return F.coalesce(c, F.lit(""))


def null_to_zero_date(c: Column) -> Column:
    """A NULL date-time becomes the zero date."""
    return F.coalesce(c, zero_date())


# numeric(13,2) holds magnitudes below 10^11.
MEASURE_LIMIT = 10**11


def rounded_measure(c: Column) -> Column:
    """NULL becomes 0, then the value is rounded half away from zero to 2 places."""
    return F.round(F.coalesce(c, F.lit(0)), 2)


def to_measure(c: Column) -> Column:
    """The rounded measure in the target's type.

    A magnitude of 10^11 or more does not fit numeric(13,2) and fails the job
    instead of being truncated or nulled, whatever the session's ANSI setting.
    """
    rounded = rounded_measure(c)
    return F.when(
        F.abs(rounded) >= F.lit(MEASURE_LIMIT),
        F.raise_error(F.lit("measure does not fit numeric(13,2)")),
    ).otherwise(rounded.cast(MEASURE_TYPE))


def apply_rule(c: Column, rule: str) -> Column:
    """Apply one named cleaning rule to a column expression."""
    if rule == "copy":
        return c
    if rule == "text":
        return blank_to_null(c)
    if rule == "date":
        return zero_date_to_null(c.cast("timestamp_ntz"))
    if rule == "num":
        return to_measure(c)
    if rule == "fill_text":
        return null_to_blank(c)
    if rule == "fill_date":
        return null_to_zero_date(c.cast("timestamp_ntz"))
    raise ValueError(f"unknown cleaning rule {rule!r}")


def trimmed_key(c: Column) -> Column:
    """Join form of a text key: trailing spaces are ignored, case is kept."""
    return F.rtrim(c)
