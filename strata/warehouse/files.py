"""From delivered feed files to the star schema in one run."""

from __future__ import annotations

from strata.schemas import FEED_ORDER, SOURCE_TABLES
from strata.sources.csv_files import ingest_feed_files
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import Clock
from strata.warehouse.loads import RunResult, parse_load_mode, run_pipeline


def load_from_files(wh: Warehouse, folder: str, mode: str, clock: Clock, source_system: str) -> RunResult:
    """Replace the source tables from ``<folder>/<feed>.csv``, then run all three layers on them.

    A file with another header or a malformed field stops the load before any
    table changes.
    """
    mode = parse_load_mode(mode)
    ingest_feed_files(wh, {feed: f"{folder.rstrip('/')}/{feed}.csv" for feed in FEED_ORDER})
    feeds = {feed: wh.table(SOURCE_TABLES[feed]) for feed in FEED_ORDER}
    return run_pipeline(wh, feeds, mode, clock, source_system)
