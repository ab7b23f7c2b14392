"""Deliveries that correct earlier rows, carried from bronze to gold for the keys they touch.

An incremental load never changes a row that is already there.  A refresh
replaces, in every table, all rows of each delivered load key, and adds new keys
and rows with a NULL key part.  Cleaning, key look-ups and checks run for touched
keys only; of the stored loads only those that hold such a key are written anew.
Afterwards silver and gold hold what a full snapshot of the bronze rows would
give, but customers and products keep their surrogate keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import broadcast_if_few, delivered_rows_with_unseen_keys
from strata.operators.lineage import stamp_lineage
from strata.plans.silver import CLEANERS
from strata.schemas import BRONZE_TABLES, FEED_ORDER, GOLD_TABLES, SILVER_TABLES
from strata.warehouse.catalog import Changes, Warehouse
from strata.warehouse.control import Clock, watermark_update
from strata.warehouse.loads import (
    GOLD_INPUTS,
    GOLD_ROWS,
    LayerFailed,
    LayerResult,
    RunResult,
    TableLoad,
    check_primary_key,
    check_widths,
    largest_key,
    log_layer,
    write_numbered,
)
from strata.warehouse.parallel import for_each

# For each dimension its key, and the fact that looks members up by it.
FACT_OF = {"dim_customers": ("customer_id", "fact_orders"), "dim_products": ("product_id", "fact_sales")}


def _refresh_bronze(wh: Warehouse, changes: Changes, feeds: dict[str, DataFrame], clock: Clock, source_system: str) -> list[TableLoad]:

    def write(name: str) -> TableLoad:
        spec = BRONZE_TABLES[name]
        return TableLoad(spec.qualified, changes.write(spec, stamp_lineage(feeds[name], clock.now(), source_system), overwrite=False))

    loads = for_each(write, FEED_ORDER)
    check_widths(changes, [BRONZE_TABLES[n] for n in FEED_ORDER])
    for_each(lambda name: changes.remove_keys(BRONZE_TABLES[name], feeds[name], BRONZE_TABLES[name].load_key), FEED_ORDER)
    watermark_update(wh, "bronze", clock.now(), "incremental", changes)
    return loads


def _refresh_silver(changes: Changes, feeds: dict[str, DataFrame], clock: Clock) -> tuple[list[TableLoad], dict[str, DataFrame]]:
    """Replace the clean rows of delivered keys; also returns the new rows per feed."""

    def write(name: str) -> TableLoad:
        spec = SILVER_TABLES[name]
        load = TableLoad(spec.qualified, changes.write(spec, CLEANERS[name](feeds[name], clock.now()), overwrite=False))
        check_primary_key(changes, spec)
        return load

    loads = for_each(write, FEED_ORDER)
    new = {name: changes.written(SILVER_TABLES[name]) for name in FEED_ORDER}
    check_widths(changes, [SILVER_TABLES[n] for n in FEED_ORDER])
    for_each(lambda name: changes.remove_keys(SILVER_TABLES[name], new[name], SILVER_TABLES[name].load_key), FEED_ORDER)
    return loads, new


def _refresh_gold(wh: Warehouse, changes: Changes, new: dict[str, DataFrame]) -> list[TableLoad]:
    def refresh(dimension: str) -> list[TableLoad]:
        key, fact = FACT_OF[dimension]
        dim, facts, surrogate = GOLD_TABLES[dimension], GOLD_TABLES[fact], GOLD_TABLES[dimension].surrogate_key
        members = GOLD_ROWS[dimension](new[GOLD_INPUTS[dimension][0]])
        held = wh.table(dim)
        unknown = delivered_rows_with_unseen_keys(members, held, [key], may_be_null=False)
        added = write_numbered(wh, changes, dimension, unknown, largest_key(wh, dim), overwrite=False)
        # Only new members were written so far.
        first_seen = broadcast_if_few(changes.written(dim).select(key))
        changed = changes.write(dim, broadcast_if_few(members).join(held.select(key, surrogate), key), overwrite=False)
        loads = [TableLoad(dim.qualified, added.rows_inserted + changed, added.min_new_key, added.max_new_key)]
        changes.remove_keys(dim, members, [key])

        # Facts change with their own rows, and where their member was missing until now.
        lines = GOLD_INPUTS[fact][0]
        clean = changes.table(SILVER_TABLES[lines])
        waiting = clean.join(first_seen, key, "left_semi").select("order_id")
        with wh.staged(new[lines].select("order_id").unionByName(waiting).distinct()) as touched:
            with wh.staged(clean.join(broadcast_if_few(touched), "order_id", "left_semi")) as their_lines:
                rows = GOLD_ROWS[fact](broadcast_if_few(their_lines), changes.table(dim))
                loads.append(write_numbered(wh, changes, fact, rows, largest_key(wh, facts), overwrite=False))
            changes.remove_keys(facts, touched, ["order_id"])
        return loads

    return [load for loads in for_each(refresh, FACT_OF) for load in loads]


def refresh_changed_rows(wh: Warehouse, feeds: dict[str, DataFrame], clock: Clock, source_system: str) -> RunResult:
    """Apply one delivery to all 14 tables, in one switch, and log each layer.

    Where a check or write fails, no table changes, the layer is logged as failed
    and ``LayerFailed`` is raised.
    """
    run = RunResult("incremental")
    layer = LayerResult("bronze", run.mode, start=clock.now())
    try:
        with wh.changes(uuid.uuid4().hex) as changes:
            layer.loads = _refresh_bronze(wh, changes, feeds, clock, source_system)
            run.layers.append(layer)
            layer = LayerResult("silver", run.mode, start=clock.now())
            layer.loads, new = _refresh_silver(changes, feeds, clock)
            run.layers.append(layer)
            layer = LayerResult("gold", run.mode, start=clock.now())
            layer.loads = _refresh_gold(wh, changes, new)
            check_widths(changes, [GOLD_TABLES[n] for n in FACT_OF])
            run.layers.append(layer)
    except Exception as error:
        try:
            log_layer(wh, layer, clock, error)
        except LayerFailed as failed:
            failed.run = RunResult(run.mode, [layer])
            raise
    for layer in run.layers:
        log_layer(wh, layer, clock, None)
    return run
