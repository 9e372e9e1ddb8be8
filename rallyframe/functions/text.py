"""Column helpers for scraped text: cleaning, safe typing and score parsing.

Everything here is a Column -> Column function composed from Spark built-ins,
so it stays inside whole-stage code generation.  Scraped text is never cast
with a throwing cast: the ``try_`` forms turn bad values into NULL, and the
quality checks report NULLs where a column is required.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "
NON_BREAKING_HYPHEN = "‑"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_(c), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Removes every single quote (even inside a name); an empty result becomes NULL.

    Double quotes and spaces stay.  Used on the quoted JavaScript strings of
    player profiles.
    """
    return empty_to_null(F.replace(col_(c), F.lit("'"), F.lit("")))


def clean_rank(c: Column | str) -> Column:
    """Rank text to int: trim spaces, drop both quote kinds, keep only all-digit values."""
    stripped = F.regexp_replace(F.trim(col_(c)), "['\"]", "")
    return F.when(stripped.rlike(r"^[0-9]+\z"), stripped.try_cast("int"))


def to_int(c: Column | str) -> Column:
    """Text to int, NULL when it is not an integer literal."""
    return col_(c).try_cast("int")


def parse_yyyymmdd(c: Column | str) -> Column:
    """An eight-digit ``yyyyMMdd`` text as a date, NULL unless it is exactly a valid date."""
    s = col_(c).cast("string")
    return F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, "yyyyMMdd"))


def underscores_to_spaces(c: Column | str) -> Column:
    return F.translate(col_(c), "_", " ")


def repair_spaces(c: Column | str) -> Column:
    """U+00A0 inside names becomes an ordinary space."""
    return F.translate(col_(c), NBSP, " ")


def repair_hyphens(c: Column | str) -> Column:
    """U+2011 (non-breaking hyphen) inside scores becomes '-'."""
    return F.translate(col_(c), NON_BREAKING_HYPHEN, "-")


def score_part(c: Column | str, n: int) -> Column:
    """Field ``n`` of an ``x-y`` score, split at '-' ('' past the end)."""
    return F.split_part(col_(c), F.lit("-"), F.lit(n))


def point_score_value(c: Column | str) -> Column:
    """A point score as a comparable integer; advantage ('AD') counts as 41."""
    return F.replace(col_(c), F.lit("AD"), F.lit("41")).try_cast("int")


def other_player(name: Column | str, one: Column | str, two: Column | str) -> Column:
    """The listed player who is not ``name``; NULL if ``name`` is neither."""
    name, one, two = col_(name), col_(one), col_(two)
    return F.when(name == one, two).when(name == two, one)


def concat_skip_nulls(*parts: Column | str) -> Column:
    """Concatenation that skips NULL parts (SQL ``concat`` of some databases)."""
    return F.concat_ws("", *[col_(p) for p in parts])
