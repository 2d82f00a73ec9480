"""String and path expressions shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that str.strip() removes from ASCII text ("trim" keeps \r).
WHITE_SPACE = " \t\n\r\f\v"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, including CR and tabs."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def drop_trailing_cr(c: Column) -> Column:
    """Remove one CR at the end of a line split at LF."""
    return F.regexp_replace(c, r"\r\z", "")


def base_name(c: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(c, "/", -1)


def parent_name(c: Column) -> Column:
    """The path segment before the base name, null for a single segment."""
    return F.try_element_at(F.split(c, "/"), F.lit(-2))


def as_long(c: Column) -> Column:
    """An optionally signed decimal integer as a long, null for anything else."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def as_non_negative_long(c: Column) -> Column:
    """Digits only, as a long; null for signs, spaces or other text."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def year_before_gz(key: Column) -> Column:
    """The four characters before a trailing '.gz' as an int, when all digits."""
    return F.regexp_extract(key, r"([0-9]{4})\.gz$", 1).try_cast("int")
