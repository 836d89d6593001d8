"""Scalar column expressions for scraped text, all native Spark functions.

None of these needs a Python UDF: they compile into whole-stage code and run
over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, including the separator controls
# U+001C..U+001F that Python's str.strip() also removes; ``trim`` alone
# leaves tabs, newlines and no-break spaces behind.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
END_OF_PAGE_PATTERN = r"(?U)</html>[\s\x1c-\x1f]*\z"
# A plain decimal number: optional sign, digits with an optional point, or a
# point and digits, then an optional exponent.  Anything else (hex, 'nan',
# 'inf', digit groups, type suffixes) is text.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+\z"
# Two characters read as a number, surrounding spaces allowed.
SHORT_NUMBER_PATTERN = r"(?U)^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"
# The largest integer a double holds exactly.
MAX_EXACT_INTEGER = 2.0**53


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def clean_text(c) -> Column:
    """Strip whitespace, then remove every ASCII single and double quote."""
    return F.translate(strip_text(c), "'\"", "")


def first_token(c) -> Column:
    """Text before the first space character (the whole text if none)."""
    return F.substring_index(_col(c), " ", 1)


def slugify(c) -> Column:
    """Lower-case and turn each space into '-'; accents, dots and runs stay."""
    return F.translate(F.lower(_col(c)), " ", "-")


def digits_to_long(c) -> Column:
    """The text as a long when it is one or more ASCII digits, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("long"))


def record_part(c, index: int) -> Column:
    """Part ``index`` (1-based) of a 'W-L-D (W-L-D)' record, as a long or null."""
    return digits_to_long(F.split_part(first_token(c), F.lit("-"), F.lit(index)))


def percent_two_chars(c) -> Column:
    """A percentage read from the value's first two characters, divided by 100.

    This is the site's long-standing reading rule: '55%' gives 0.55, '100%'
    gives 0.1 and '7.5%' gives 0.07.  Null when those two characters are not
    a number (as in '5%').
    """
    head = F.substring(_col(c), 1, 2)
    return F.when(head.rlike(SHORT_NUMBER_PATTERN), strip_text(head).try_cast("double") / 100)


def percent_true_value(c) -> Column:
    """The number before the first '%', stripped, divided by 100; null if unreadable."""
    head = strip_text(F.substring_index(_col(c), "%", 1))
    return F.when(head.rlike(NUMBER_PATTERN), head.try_cast("double") / 100)


def is_missing(c) -> Column:
    """Null, '' and the text 'None' all mean a missing value."""
    return F.coalesce(_col(c), F.lit("")).isin("", "None")


def is_number_text(c) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def is_whole_number_text(c) -> Column:
    """A number text whose value is whole and no larger than 2^53 in size."""
    d = _col(c).try_cast("double")
    return is_number_text(c) & (d == F.floor(d)) & (F.abs(d) <= F.lit(MAX_EXACT_INTEGER))
