"""Column expressions for cleaning and typing text fields.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by `strip`: Unicode white space plus the separators 0x1C-0x1F,
# the same set as Python's str.strip().
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A number as text: optional sign, digits with an optional point and exponent,
# or inf / infinity / nan in any case.
NUMBER_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\z"

# An integer as text: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Text that counts as a true flag, compared in lower case.
TRUE_WORDS = ("true", "1", "yes", "t", "y")

INT_MIN = -2147483648
INT_MAX = 2147483647


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, including tab, CR and Unicode spaces."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Strip, then turn the empty string into NULL."""
    return F.nullif(strip(c), F.lit(""))


def parse_number(c: Column) -> Column:
    """Text that is a number, as a double (NaN and infinities kept); other text is NULL."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def int_from_number(c: Column) -> Column:
    """A number truncated toward zero as a 32-bit integer; NaN, junk and overflow are NULL."""
    d = parse_number(c)
    fits = (~F.isnan(d)) & (d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0))
    return F.when(fits, d.cast("int"))


def int_rejection(c: Column) -> Column:
    """Why a number in an integer column cannot be stored: 'infinite', 'out_of_range' or NULL."""
    d = parse_number(c)
    infinite = d.isin(float("inf"), float("-inf"))
    outside = (~F.isnan(d)) & ((d <= F.lit(INT_MIN - 1.0)) | (d >= F.lit(INT_MAX + 1.0)))
    return F.when(infinite, F.lit("infinite")).when(outside, F.lit("out_of_range"))


def flag(c: Column) -> Column:
    """True for true/1/yes/t/y in any case, false for any other text, NULL for NULL."""
    return F.when(c.isNotNull(), F.lower(c).isin(*TRUE_WORDS))


def compact_date(c: Column) -> Column:
    """Exactly eight digits forming a valid YYYYMMDD date, else NULL."""
    year, month, day = F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2)
    ok = c.rlike(r"^[0-9]{8}\z") & (year != F.lit("0000"))
    return F.when(ok, F.concat_ws("-", year, month, day).try_cast("date"))


def dashed_date(c: Column) -> Column:
    """Exactly YYYY-MM-DD forming a valid date, else NULL."""
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def prefix_date(c: Column) -> Column:
    """A date from the first 8 characters as YYYYMMDD, else the first 10 as YYYY-MM-DD."""
    return F.coalesce(compact_date(F.substring(c, 1, 8)), dashed_date(F.substring(c, 1, 10)))


def preview(c: Column, width: int = 100) -> Column:
    """The text if it has at most `width` characters, else its first `width` and '...'."""
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def line_count(c: Column) -> Column:
    """0 for empty text, else the number of LF characters plus one."""
    return F.when(F.length(c) == 0, F.lit(0)).otherwise(
        F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit(""))) + 1
    ).cast("bigint")
