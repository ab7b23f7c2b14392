"""Merging the small files that many small loads leave behind."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from strata.operators.validation import bag_digest
from strata.schemas import TableSpec
from strata.warehouse.catalog import LOAD, Warehouse
from strata.warehouse.parallel import for_each

FILE_BYTES = 256 << 20


@dataclass
class Compacted:
    table: str
    rows: int
    files_before: int
    files_after: int


def compact_tables(wh: Warehouse, specs: list[TableSpec], file_bytes: int = FILE_BYTES) -> list[Compacted]:
    """Rewrite each table's loads of small files as one load of larger files.

    Loads whose files are at least half of ``file_bytes`` on average stay as they
    are.  The copies are compared with the old rows before all tables switch to
    them at once; a stop before that changes nothing.  A compaction counts as part
    of the run before it, so taking that run back still works.
    """
    with wh.changes(wh.versions.latest().run) as changes:

        def merge(spec: TableSpec) -> int:
            stored = wh.stored(spec)
            before = len(stored.inputFiles())
            small, size, files = set(), 0, 0
            for load in wh.versions.latest().loads.get(spec.qualified, []):
                n, length = wh.load_size(spec, load)
                if length < n * file_bytes / 2:
                    small, size, files = small | {load}, size + length, files + n
            wanted = max(-(-size // file_bytes), wh.buckets if wh.bucket_columns(spec) else 1)
            if files > wanted:
                old = stored.filter(F.col(LOAD).isin(sorted(small))).select(*spec.columns)
                changes.write(spec, old.coalesce(int(wanted)), overwrite=False)
                if bag_digest(changes.written(spec)) != bag_digest(old):
                    raise RuntimeError(f"{spec.qualified}: the merged files differ from the old ones")
                changes.drop_loads(spec, small)
            return before

        counted = for_each(merge, specs)
    return [Compacted(s.qualified, wh.row_count(s), before, len(wh.table(s).inputFiles())) for s, before in zip(specs, counted)]
