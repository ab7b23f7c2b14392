"""Safe parsing of feed text into times and money.

Spark's own casts accept more forms than the warehouse does (signed or
five-digit years, zone suffixes, hour-only times, year 0000), so each cast is
gated by a pattern that admits exactly the accepted forms; the cast itself
then checks that the date and time of day are real.  Both stay inside
whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import MONEY

# Accepted time text: yyyy, yyyy-[m]m or yyyy-[m]m-[d]d, the last optionally
# followed by ' ' or 'T' and [h]h:[m]m, optional :[s]s and up to six fraction
# digits.  Missing parts take their first value.
TIME_PATTERN = r"^\d{4}(-\d{1,2}(-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,6})?)?)?)?)?$"

# Accepted money text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
MONEY_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip_white(c: Column | str) -> Column:
    """Drop leading and trailing white space (space, tab, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_time(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ; NULL for text that is not an accepted real time."""
    text = strip_white(c)
    accepted = text.rlike(TIME_PATTERN) & ~text.startswith("0000")
    return F.when(accepted, text.try_cast("timestamp_ntz"))


def parse_money(c: Column | str) -> Column:
    """Text to DECIMAL(10,2), rounded half away from zero.

    NULL when the text is not a decimal number or when the rounded amount does
    not fit ten digits (its absolute value reaches 100,000,000).
    """
    text = strip_white(c)
    # Casting a huge exponent writes out all its digits; such a value is zero or too large anyway.
    vast = text.rlike(r"[eE][+-]?0*[1-9]\d{2,}$")
    zero = text.rlike(r"[eE]-") | ~text.rlike(r"^[^eE]*[1-9]")
    amount = F.when(~vast, text.try_cast(MONEY)).when(zero, F.lit(0).cast(MONEY))
    return F.when(text.rlike(MONEY_PATTERN), amount)
