"""Checks that run before a table is replaced or appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import declared_length


class LoadRejected(Exception):
    """A batch broke a declared constraint; the target table was not touched."""


def bag_digest(df: DataFrame) -> tuple:
    """Row count and two order-free sums over hashes of all columns; equal for equal bags of rows.

    Nothing is shuffled.  Hashes skip NULLs, so which columns are NULL is hashed along.
    """
    nulls = [F.col(c).isNull() for c in df.columns]
    sums = [F.sum(F.xxhash64(F.lit(salt), *df.columns, *nulls).cast("decimal(20)")) for salt in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def length_violations(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row per (row, column) whose text exceeds the column's declared width.

    Columns: column_name, value, length.  Rows are first filtered on "any
    column too wide" (a plain predicate in the scan stage); only the rare rows
    that pass are unpivoted into cells, so the check never multiplies a feed
    by its column count.
    """
    cols = [c for c in widths if c in df.columns]
    any_too_wide = None
    for c in cols:
        cond = declared_length(c) > widths[c]
        any_too_wide = cond if any_too_wide is None else (any_too_wide | cond)
    cells = df.filter(any_too_wide).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        F.lit(widths[c]).alias("width"),
                    )
                    for c in cols
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    return (
        cells.withColumn("length", declared_length("value"))
        .filter(F.col("length") > F.col("width"))
        .select("column_name", "value", "length")
    )


def first_length_violation_in(frames: dict[str, tuple[DataFrame, dict[str, int]]]) -> str | None:
    """Describe one width violation across several frames, or None, in one Spark job.

    ``frames`` maps a label to a frame and its column widths.  The frames are
    scanned together (a union of their violating cells), so checking five
    feeds costs one job instead of five.
    """
    parts = []
    for label, (df, widths) in frames.items():
        cols = [c for c in widths if c in df.columns]
        if not cols:
            continue
        cells = length_violations(df, {c: widths[c] for c in cols})
        parts.append(cells.select(F.lit(label).alias("label"), "column_name", "length"))
    if not parts:
        return None
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    hit = union.limit(1).collect()
    if not hit:
        return None
    row = hit[0]
    width = frames[row["label"]][1][row["column_name"]]
    return (
        f"{row['label']}: column {row['column_name']} holds {row['length']} characters,"
        f" more than its width {width}"
    )


def first_duplicate_key(df: DataFrame, keys: list[str] | tuple[str, ...]) -> str | None:
    """Describe one key held by several rows (or a NULL key), or None.

    Equal keys have equal hashes, so the keys themselves are compared only
    where a hash occurs twice.
    """
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    hashes = df.select(F.xxhash64(*keys).alias("hash"), null_key.alias("is_null")).groupBy("hash")
    if hashes.agg(F.count(F.lit(1)).alias("copies"), F.max("is_null").alias("is_null")).filter("copies > 1 OR is_null").isEmpty():
        return None
    hit = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter((F.col("copies") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if not hit:
        return None
    row = hit[0]
    shown = ", ".join(f"{k}={row[k]!r}" for k in keys)
    return f"primary key violation: {shown} occurs {row['copies']} times"
