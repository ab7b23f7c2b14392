"""Text cleaning and width measurement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def clean_city(c: Column | str) -> Column:
    """City as silver stores it: spaces trimmed, then upper-cased (accents kept)."""
    return F.upper(trim_spaces(c))


def declared_length(c: Column | str) -> Column:
    """Length counted against a declared width: code points, trailing spaces dropped."""
    return F.length(F.rtrim(_col(c)))
