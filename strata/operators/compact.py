"""Joins and exchanges that move text ids in about half their bytes.

Ids are mostly hex digests, which the codecs of a shuffle leave at nearly full
length.  Packing keeps every text exactly: what is not lower-case hex travels as
it is, behind a byte that says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def text_ids(df: DataFrame) -> list[str]:
    """The text columns that hold ids, which their names tell."""
    return [f.name for f in df.schema.fields if f.name.endswith("_id") and isinstance(f.dataType, StringType)]


def packed(name: str) -> Column:
    """A text as bytes; equal for equal texts only."""
    digits = F.unhex(name)
    is_hex = F.lower(F.hex(digits)) == F.col(name)
    return F.when(is_hex, F.concat(F.expr("X'01'"), digits)).otherwise(F.concat(F.expr("X'00'"), F.col(name).cast("binary")))


def unpacked(name: str) -> Column:
    """The text that ``packed`` was given."""
    rest = F.substr(F.col(name), F.lit(2))
    return F.when(F.substring(name, 1, 1) == F.expr("X'01'"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def pack(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    return df.select([packed(c).alias(c) if c in ids else F.col(c) for c in df.columns])


def unpack(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    return df.select([unpacked(c).alias(c) if c in ids else F.col(c) for c in df.columns])


def compact_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` with the text ids of both sides packed on their way."""
    ids, more = text_ids(left), text_ids(right)
    # A key that is text on one side only is compared as Spark compares it.
    keys = [on] if isinstance(on, str) else list(on)
    mixed = {k for k in keys if (k in ids) != (k in more)}
    ids, more = [c for c in ids if c not in mixed], [c for c in more if c not in mixed]
    return unpack(pack(left, ids).join(pack(right, more), keys, how), {*ids, *more})


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` with text ids packed on their way."""
    ids = text_ids(df)
    return unpack(pack(df, ids).distinct(), ids)
