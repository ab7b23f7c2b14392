"""The three layer loads and the pipeline that runs them in order.

Every load takes a mode:

* ``snapshot`` replaces each table with its full recomputation;
* ``incremental`` appends only rows whose load key the table lacks.  Existing
  rows never change, rows with a NULL key part always append (NULL equals
  nothing), and gold numbers new rows on from the table's largest key.

The tables of a layer are first stored where no reader sees them, then checked
(text widths, primary keys) and made visible together, for bronze along with the
watermark.  A failed check or write logs a 'failed' row with 0 rows and a
message, leaves all of the layer's tables and the watermark as they were, and
raises.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import (
    any_null,
    assign_surrogate_keys,
    broadcast_if_few,
    delivered_rows_with_unseen_keys,
    few_with_many,
    rows_with_keys,
    unseen_keys,
)
from strata.operators.lineage import stamp_lineage
from strata.operators.validation import (
    LoadRejected,
    first_duplicate_key,
    first_length_violation_in,
)
from strata.plans import gold
from strata.plans.silver import CLEANERS
from strata.schemas import (
    BRONZE_TABLES,
    FEED_ORDER,
    GOLD_ORDER,
    GOLD_TABLES,
    LAYER_JOB_NAMES,
    SILVER_TABLES,
    TableSpec,
)
from strata.warehouse.catalog import Changes, Warehouse
from strata.warehouse.control import Clock, append_log, watermark_update
from strata.warehouse.parallel import for_each

MODES = ("snapshot", "incremental")


def parse_load_mode(text: object) -> str:
    """Accept 'snapshot' or 'incremental' in any letter case; reject anything else."""
    if isinstance(text, str) and text.lower() in MODES:
        return text.lower()
    raise ValueError(f"unknown load mode {text!r}: expected 'snapshot' or 'incremental'")


@dataclass
class TableLoad:
    table: str
    rows_inserted: int
    min_new_key: int | None = None
    max_new_key: int | None = None


@dataclass
class LayerResult:
    layer: str
    mode: str
    status: str = "success"
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    loads: list[TableLoad] = field(default_factory=list)
    error: str | None = None
    log_id: int | None = None

    @property
    def rows(self) -> int:
        return sum(t.rows_inserted for t in self.loads) if self.status == "success" else 0


class LayerFailed(RuntimeError):
    """A layer load failed; its log row has been written.

    ``result`` is the failed layer; ``run`` is set by ``run_pipeline`` to the
    layers of the run so far, the failed one included.
    """

    def __init__(self, result: LayerResult):
        super().__init__(f"{LAYER_JOB_NAMES[result.layer]} failed: {result.error}")
        self.result = result
        self.run: RunResult | None = None


def log_layer(wh: Warehouse, result: LayerResult, clock: Clock, error: Exception | None) -> LayerResult:
    """Append the layer's log row; raises ``LayerFailed`` if it ended with an error."""
    result.end = clock.now()
    if error is not None:
        result.status = "failed"
        result.error = f"{type(error).__name__}: {error}"
    result.log_id = append_log(
        wh,
        LAYER_JOB_NAMES[result.layer],
        result.start,
        result.end,
        result.rows,
        result.status,
        result.error,
    )
    if error is not None:
        raise LayerFailed(result) from error
    return result


def check_widths(changes: Changes, specs: list[TableSpec]) -> None:
    """Raise if a text just written is longer than its column's declared width."""
    problem = first_length_violation_in({s.qualified: (changes.written(s), s.widths) for s in specs})
    if problem:
        raise LoadRejected(problem)


def write_bronze(
    wh: Warehouse, changes: Changes, feeds: dict[str, DataFrame], mode: str, clock: Clock, source_system: str
) -> list[TableLoad]:
    """Store the given feeds' rows with lineage and check their widths.

    Incremental loads look only at rows they append, so a changed old row
    cannot block new ones.  A feed may come whole each time, mostly of known
    rows, so its new keys are found first and its rows then picked by them.
    """

    def store(spec: TableSpec, batch: DataFrame) -> TableLoad:
        rows = changes.write(spec, stamp_lineage(batch, clock.now(), source_system), overwrite=(mode == "snapshot"))
        return TableLoad(spec.qualified, rows)

    def write(name: str) -> TableLoad:
        spec, batch = BRONZE_TABLES[name], feeds[name]
        if mode == "snapshot":
            return store(spec, batch)
        with wh.staged(unseen_keys(batch, wh.table(spec), spec.load_key, not wh.bucket_columns(spec))) as new:
            return store(spec, rows_with_keys(batch, new, spec.load_key))

    names = [n for n in FEED_ORDER if n in feeds]
    loads = for_each(write, names)
    check_widths(changes, [BRONZE_TABLES[n] for n in names])
    return loads


def write_silver(wh: Warehouse, changes: Changes, names: Sequence[str], mode: str, clock: Clock) -> list[TableLoad]:
    """Store the cleaned rows of bronze tables and check their widths and primary keys.

    Bronze loads that an earlier run cleaned have all their keys in silver, so an
    incremental load takes only their rows with a NULL key part again.
    """

    def write(name: str) -> TableLoad:
        bronze, spec = BRONZE_TABLES[name], SILVER_TABLES[name]
        if mode == "incremental":
            rows, known = changes.unread(bronze, spec)
            # Rows with a NULL leading key are dropped by cleaning.
            if later_keys := bronze.load_key[1:]:
                rows = rows.unionByName(known.filter(any_null(later_keys)))
            clean, compact = CLEANERS[name](rows, clock.now()), not wh.bucket_columns(spec)
            batch = delivered_rows_with_unseen_keys(clean, wh.table(spec), spec.load_key, compact=compact)
        else:
            batch = CLEANERS[name](wh.table(bronze), clock.now())
        changes.take_up(spec, [bronze])
        load = TableLoad(spec.qualified, changes.write(spec, batch, overwrite=(mode == "snapshot")))
        check_primary_key(changes, spec)
        return load

    loads = for_each(write, names)
    check_widths(changes, [SILVER_TABLES[n] for n in names])
    return loads


def check_primary_key(changes: Changes, spec: TableSpec) -> None:
    """Raise if rows just written hold a declared primary key twice."""
    problem = first_duplicate_key(changes.written(spec), spec.primary_key) if spec.primary_key else None
    if problem:
        raise LoadRejected(f"{spec.qualified}: {problem}")


def load_bronze(
    wh: Warehouse,
    feeds: dict[str, DataFrame],
    mode: str,
    clock: Clock,
    source_system: str,
    run: str | None = None,
) -> LayerResult:
    """Land the five feeds with lineage; set the 'bronze' watermark; log the layer."""
    mode = parse_load_mode(mode)
    result = LayerResult("bronze", mode, start=clock.now())
    try:
        with wh.changes(run) as changes:
            result.loads = write_bronze(wh, changes, feeds, mode, clock, source_system)
            watermark_update(wh, "bronze", clock.now(), mode, changes)
    except Exception as exc:  # logged, then re-raised by log_layer
        return log_layer(wh, result, clock, exc)
    return log_layer(wh, result, clock, None)


def load_silver(wh: Warehouse, mode: str, clock: Clock, run: str | None = None) -> LayerResult:
    """Clean the whole of each bronze table into silver; log the layer."""
    mode = parse_load_mode(mode)
    result = LayerResult("silver", mode, start=clock.now())
    try:
        with wh.changes(run) as changes:
            result.loads = write_silver(wh, changes, FEED_ORDER, mode, clock)
    except Exception as exc:
        return log_layer(wh, result, clock, exc)
    return log_layer(wh, result, clock, None)


# The silver table and the dimension that each gold table is made from.
GOLD_INPUTS = {
    "dim_customers": ("customers", None),
    "dim_products": ("products", None),
    "fact_sales": ("order_items", "dim_products"),
    "fact_orders": ("orders", "dim_customers"),
}
GOLD_ROWS = {
    "dim_customers": gold.customer_members,
    "dim_products": gold.product_members,
    "fact_sales": gold.sales_lines,
    "fact_orders": gold.order_rows,
}


def write_gold_table(wh: Warehouse, changes: Changes, name: str, mode: str) -> TableLoad:
    """Store the rows that rebuild or extend one gold table, from silver and the dimension it needs.

    An incremental load looks at clean rows that are new, and for facts also at
    earlier ones whose dimension member is new.
    """
    spec = GOLD_TABLES[name]
    silver, dimension = GOLD_INPUTS[name]
    inputs = [SILVER_TABLES[silver]] + ([GOLD_TABLES[dimension]] if dimension else [])
    changes.take_up(spec, inputs)
    if mode == "snapshot":
        rows, *members_of = [changes.table(i) for i in inputs]
        members = GOLD_ROWS[name](rows, *map(broadcast_if_few, members_of))
        return write_numbered(wh, changes, name, members, 0, overwrite=True, stored=dimension is None)
    new, known = changes.unread(inputs[0], spec)
    if dimension:
        new_members, _ = changes.unread(inputs[1], spec)
        members = GOLD_ROWS[name](*few_with_many(new, changes.table(inputs[1]), inputs[1].load_key))
        new_members, known = few_with_many(new_members, known, inputs[1].load_key)
        members = members.unionByName(GOLD_ROWS[name](known, new_members))
    else:
        members = GOLD_ROWS[name](new)
    with wh.staged(members) as rows:
        compact = not wh.bucket_columns(spec)
        unseen = delivered_rows_with_unseen_keys(rows, wh.table(spec), spec.load_key, may_be_null=False, compact=compact)
        return write_numbered(wh, changes, name, unseen, largest_key(wh, spec), overwrite=False)


def largest_key(wh: Warehouse, spec: TableSpec) -> int:
    return int(wh.table(spec).agg(F.max(spec.surrogate_key)).first()[0] or 0)


def write_numbered(
    wh: Warehouse, changes: Changes, name: str, members: DataFrame, start_after: int, overwrite: bool, stored: bool = False
) -> TableLoad:
    """Store gold rows with surrogate keys from ``start_after + 1`` on.

    Numbering reads the rows twice, so they are written out first unless they
    are ``stored`` already, as plain columns of a table.
    """
    spec = GOLD_TABLES[name]
    with nullcontext(members) if stored else wh.staged(members) as batch:
        numbered = assign_surrogate_keys(batch, spec.surrogate_key, gold.KEY_ORDER[name], start_after)
        rows = changes.write(spec, numbered, overwrite)
    if rows == 0:
        return TableLoad(spec.qualified, 0)
    return TableLoad(spec.qualified, rows, start_after + 1, start_after + rows)


def load_gold(wh: Warehouse, mode: str, clock: Clock, run: str | None = None) -> LayerResult:
    """Dimensions first, then facts keyed by the dimensions just written; log the layer."""
    mode = parse_load_mode(mode)
    result = LayerResult("gold", mode, start=clock.now())
    try:
        with wh.changes(run) as changes:
            dimensions = [n for n in GOLD_ORDER if GOLD_INPUTS[n][1] is None]
            facts = [n for n in GOLD_ORDER if n not in dimensions]
            for names in (dimensions, facts):
                result.loads += for_each(lambda name: write_gold_table(wh, changes, name, mode), names)
            check_widths(changes, [GOLD_TABLES[n] for n in GOLD_ORDER])
    except Exception as exc:
        return log_layer(wh, result, clock, exc)
    return log_layer(wh, result, clock, None)


def load_table_from_feeds(
    wh: Warehouse, spec: TableSpec, feeds: dict[str, DataFrame], clock: Clock, source_system: str
) -> DataFrame:
    """Load one table from scratch, and before it only the tables it is made from; returns it.

    Other feeds are not read, so their bad rows cannot stop this table.
    """
    if spec.layer == "gold":
        name = next(n for n, s in GOLD_TABLES.items() if s == spec)
        silver, dimension = GOLD_INPUTS[name]
        for needed in (SILVER_TABLES[silver], GOLD_TABLES.get(dimension)):
            if needed:
                load_table_from_feeds(wh, needed, feeds, clock, source_system)
        with wh.changes() as changes:
            write_gold_table(wh, changes, name, "snapshot")
    elif spec.layer == "silver":
        name = next(n for n, s in SILVER_TABLES.items() if s == spec)
        load_table_from_feeds(wh, BRONZE_TABLES[name], feeds, clock, source_system)
        with wh.changes() as changes:
            write_silver(wh, changes, [name], "snapshot", clock)
    else:
        name = next(n for n, s in BRONZE_TABLES.items() if s == spec)
        with wh.changes() as changes:
            write_bronze(wh, changes, {name: feeds[name]}, "snapshot", clock, source_system)
    return wh.table(spec)


@dataclass
class RunResult:
    mode: str
    layers: list[LayerResult] = field(default_factory=list)

    @property
    def loads(self) -> list[TableLoad]:
        return [t for layer in self.layers for t in layer.loads]

    @property
    def total_rows(self) -> int:
        return sum(layer.rows for layer in self.layers)


def run_pipeline(
    wh: Warehouse,
    feeds: dict[str, DataFrame],
    mode: str,
    clock: Clock,
    source_system: str,
    layers: tuple[str, ...] = ("bronze", "silver", "gold"),
) -> RunResult:
    """Run bronze, silver and gold in order; the first failed layer stops the run.

    The mode is checked before anything is written.  A failed layer has
    already logged itself; ``LayerFailed`` carries the partial result.
    """
    mode = parse_load_mode(mode)
    run, run_id = RunResult(mode), uuid.uuid4().hex
    for layer in layers:
        try:
            if layer == "bronze":
                run.layers.append(load_bronze(wh, feeds, mode, clock, source_system, run_id))
            elif layer == "silver":
                run.layers.append(load_silver(wh, mode, clock, run_id))
            elif layer == "gold":
                run.layers.append(load_gold(wh, mode, clock, run_id))
            else:
                raise ValueError(f"unknown layer {layer!r}")
        except LayerFailed as failed:
            run.layers.append(failed.result)
            failed.run = run
            raise
    return run
