"""Control tables: the per-layer watermark and the append-only run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import upsert_rows
from strata.schemas import RUN_LOG, WATERMARK
from strata.warehouse.catalog import Changes, Warehouse


class Clock:
    """Source of load times; the same value stamps every row of one insert."""

    def now(self) -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class FixedClock(Clock):
    """A clock that always reads the same time (repeatable runs and tests)."""

    def __init__(self, at: dt.datetime):
        self.at = at

    def now(self) -> dt.datetime:
        return self.at


def select_watermark(table: DataFrame, name: str | None = None) -> DataFrame:
    """The watermark rows named exactly ``name`` (case and spaces matter), or all rows."""
    table = table.select(*WATERMARK.columns)
    return table if name is None else table.filter(F.col("table_name") == F.lit(name))


def watermark_read(wh: Warehouse, name: str | None = None) -> DataFrame:
    """The watermark row of one layer in a warehouse, or the whole table."""
    return select_watermark(wh.table(WATERMARK), name)


def watermark_update(wh: Warehouse, name: str, loaded_at: dt.datetime, load_type: str, changes: Changes | None = None) -> int:
    """Upsert the layer's row: replace any row named ``name`` and keep the others.

    With ``changes`` the row becomes visible together with the tables it speaks of.
    """
    new_row = wh.spark.createDataFrame([(name, loaded_at, load_type)], WATERMARK.schema)
    rows = upsert_rows(wh.table(WATERMARK), new_row, WATERMARK.primary_key)
    return (changes or wh).write(WATERMARK, rows, overwrite=True)


def next_log_id(wh: Warehouse) -> int:
    top = wh.table(RUN_LOG).agg(F.max("log_id").alias("m")).first()["m"]
    return int(top or 0) + 1


def append_log(
    wh: Warehouse,
    pipeline_name: str,
    start: dt.datetime,
    end: dt.datetime,
    rows: int,
    status: str,
    error: str | None,
) -> int:
    """Append one run-log row with the next ``log_id``; returns that id."""
    log_id = next_log_id(wh)
    row = wh.spark.createDataFrame(
        [(log_id, pipeline_name, start, end, int(rows), status, error)], RUN_LOG.schema
    )
    wh.add_row(RUN_LOG, row)
    return log_id


def reset_control_tables(wh: Warehouse) -> dict[str, int]:
    """Empty both control tables, keeping their schemas and locations."""
    with wh.changes() as changes:
        for spec in (WATERMARK, RUN_LOG):
            changes.write(spec, wh.spark.createDataFrame([], spec.schema), overwrite=True)
    return {f"control.{spec.name}": wh.row_count(spec) for spec in (WATERMARK, RUN_LOG)}


def seed_control_tables(wh: Warehouse, watermark: DataFrame, run_log: DataFrame) -> None:
    """Start a warehouse from existing control-table contents."""
    wh.write(WATERMARK, watermark, overwrite=True)
    wh.write(RUN_LOG, run_log, overwrite=True)
