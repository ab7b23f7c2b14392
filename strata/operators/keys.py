"""Key operators: unseen-key anti joins, key-uniqueness checks, surrogate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.compact import compact_join, pack, text_ids, unpack


def any_null(keys: list[str] | tuple[str, ...]):
    """Whether any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose leading key is NULL (later key columns are not tested)."""
    return df.filter(F.col(key).isNotNull())


def upsert_rows(target: DataFrame, updates: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """The target with every row whose key appears in ``updates`` replaced by the update rows.

    Target rows with a NULL key part are kept as they are; the update rows are
    all added.  The result still reads ``target``, so a caller that writes it
    back to the same table must materialize it first.
    """
    keys = list(keys)
    kept = rows_with_unseen_keys(target, updates, keys)
    return kept.unionByName(updates.select(*target.columns))


def rows_with_unseen_keys(
    batch: DataFrame, target: DataFrame, keys: list[str] | tuple[str, ...], may_be_null: bool = True, compact: bool = False
) -> DataFrame:
    """Rows of ``batch`` whose key has no equal in ``target`` (SQL ``NOT EXISTS``).

    A NULL key part never equals anything, so such rows always survive.  They
    bypass the join: all NULL keys would otherwise hash to one shuffle
    partition and a feed with many of them would pile onto a single task.
    Repeated batch rows all survive; the target is reduced to its key columns.
    Where no batch key can be NULL, ``may_be_null=False`` saves the second pass
    over the batch that finds them.  ``compact`` packs the keys for the shuffle;
    a target bucketed by them is not shuffled, so it is better joined without.
    """
    keys, join = list(keys), compact_join if compact else DataFrame.join
    if not may_be_null:
        return join(batch, target.select(*keys), keys, "left_anti")
    null_keyed = batch.filter(any_null(keys))
    keyed = batch.filter(~any_null(keys))
    existing = target.select(*keys).filter(~any_null(keys))
    return join(keyed, existing, keys, "left_anti").unionByName(null_keyed)


# Rows that every executor can hold in memory.
FEW_ROWS = 500_000


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """The frame, to be broadcast if it has few rows, so that a large table joined with it is not shuffled.

    The rows are counted, which runs a job.
    """
    return F.broadcast(df) if df.count() <= FEW_ROWS else df


# Bits of the filter that tells which keys may occur: 16 MB, however many keys there are.
FILTER_BITS = 1 << 27


def possible_partners(df: DataFrame, keyed: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """The rows of ``df`` whose key is in ``keyed``, and a few others, picked where they lie.

    Each key sets the bit that its hash names, and the bits are broadcast.  An
    exact join must follow; it then shuffles few rows that have no partner.
    """
    if [df.schema[k].dataType for k in keys] != [keyed.schema[k].dataType for k in keys]:
        return df  # Equal values of different types have different hashes.
    bit = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    group, place = F.bitmap_bucket_number("_bit"), F.bitmap_bit_position("_bit")
    bits = keyed.select(bit.alias("_bit")).groupBy(group.alias("_group")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    placed = df.withColumn("_bit", bit).withColumns({"_group": group, "_place": place})
    eight = F.conv(F.hex(F.expr("substring(_bits, int(_place div 8) + 1, 1)")), 16, 10).cast("int")
    is_set = F.call_function("shiftright", eight, (F.col("_place") % 8).cast("int")).bitwiseAND(1) == 1
    return placed.join(F.broadcast(bits), "_group").filter(is_set).select(*df.columns)


def few_with_many(few: DataFrame, many: DataFrame, keys: list[str] | tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join by ``keys``, so prepared that most of a much larger side stays where it lies.

    The rows are counted, which runs jobs.
    """
    rows = few.count()
    if rows <= FEW_ROWS:
        return F.broadcast(few), many
    return few, possible_partners(many, few, keys) if 4 * rows <= many.count() else many


def delivered_rows_with_unseen_keys(
    batch: DataFrame, target: DataFrame, keys: list[str] | tuple[str, ...], may_be_null: bool = True, compact: bool = False
) -> DataFrame:
    """``rows_with_unseen_keys`` for a batch that may be much smaller than the target.

    The target's keys are then cut down to the batch's where they lie; for a
    batch too large to be broadcast, to those that it may hold.
    """
    delivered, existing = batch.select(*keys), target.select(*keys)
    rows = delivered.count()
    if rows <= FEW_ROWS:
        target = existing.join(F.broadcast(delivered), list(keys), "left_semi")
    elif compact and 4 * rows <= existing.count():
        target = possible_partners(existing, delivered, keys)
    return rows_with_unseen_keys(batch, target, keys, may_be_null, compact)


def unseen_keys(batch: DataFrame, target: DataFrame, keys: list[str] | tuple[str, ...], compact: bool = False) -> DataFrame:
    """The keys of ``batch`` without a NULL part that have no equal in ``target``; of both only the keys are moved."""
    delivered = batch.select(*keys).filter(~any_null(keys))
    return delivered_rows_with_unseen_keys(delivered, target, keys, may_be_null=False, compact=compact)


def rows_with_keys(batch: DataFrame, wanted: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows of ``batch`` whose key is in ``wanted`` or has a NULL part.

    Where few keys are wanted, the batch stays where it lies; where they are
    more but far fewer than its rows, most of it does.
    """
    wanted, keyed = few_with_many(wanted, batch.filter(~any_null(keys)), keys)
    return compact_join(keyed, wanted, keys, "left_semi").unionByName(batch.filter(any_null(keys)))


def duplicate_keys(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row, with their row count as ``copies``.

    The partial aggregation counts map-side, so a key with very many rows still
    sends one row per task through the shuffle.  NULL keys are included: a
    primary key forbids them too.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


# Rows are numbered bucket by bucket; a bucket is the first four hex digits of
# the MD5 of the first ordering column (65,536 buckets).
KEY_BUCKET_DIGITS = 4


def key_bucket(c: str):
    """Bucket of a row for numbering: a stable, portable hash prefix of one column."""
    return F.coalesce(F.substring(F.md5(F.col(c).cast("string")), 1, KEY_BUCKET_DIGITS), F.lit(""))


def assign_surrogate_keys(
    df: DataFrame,
    key_name: str,
    order_by: list[str] | tuple[str, ...],
    start_after: int = 0,
) -> DataFrame:
    """Number rows ``start_after + 1 .. start_after + n``, densely and repeatably.

    Rows are ranked by (bucket of the first ordering column, ordering
    columns): ``row_number`` runs within each bucket, the bucket sizes become
    running offsets in a table of at most 65,536 rows, and that table is
    broadcast back.  The rank depends only on the rows themselves, never on
    how the input is split, so a recomputed task after a lost executor gets
    the same numbers and no intermediate result has to be materialized.
    The input is read twice, for the bucket sizes and for the rows, so a costly
    one is best written out first.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    within = Window.partitionBy("_bucket").orderBy(*order)
    bucketed = df.withColumn("_bucket", key_bucket(order_by[0]))
    # Dealt out before the window asks for it, so that ids are whole again where rows are ordered by them.
    ids = text_ids(df)
    dealt = unpack(pack(bucketed, ids).repartition("_bucket"), ids)
    ranked = dealt.withColumn("_rank", F.row_number().over(within))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranked.join(F.broadcast(offsets), "_bucket")
    key = F.lit(start_after).cast("long") + F.col("_offset") + F.col("_rank").cast("long")
    return numbered.withColumn(key_name, key).drop("_bucket", "_rank", "_offset")
