"""The warehouse: five catalog databases of Parquet tables under one root folder.

Each write of a table is one stored load, a partition in a folder of its own.
``Warehouse.changes`` collects writes of several tables and makes them visible
together; a failure before that leaves every table as it was.  Which loads make
up a table is recorded under the root (see ``versions``), so a later session (or
another cluster) that points at the same root sees the same rows and can
continue incrementally.  The namespace prefixes the database names, which lets
several warehouses share one session catalog.

Loads that a later version no longer lists keep their files, for readers still at
work and for ``undo_last_run``; ``superseded_folders`` names them for clean-up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.views import create_catalog_views
from strata.operators.keys import broadcast_if_few, rows_with_unseen_keys
from strata.operators.lineage import apply_column_defaults
from strata.schemas import AUDIT_DEFAULTS, LAYERS, RUN_LOG, SILVER_TABLES, TableSpec, all_tables
from strata.session import ensure_checkpoint_dir, scratch_location
from strata.warehouse.versions import Version, VersionLog

# The partition column of every table; no table shows it to its readers.
LOAD = "load_id"
# Nearly halves files of random keys, which Spark's default leaves at full size.
COMPRESSION = "zstd"
BUCKETED_LAYERS = ("bronze", "silver", "gold")


def _ddl(spec: TableSpec) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)



class Warehouse:
    """Handle on one warehouse: its root folder and catalog namespace."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = "", buckets: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.versions = VersionLog(spark, f"{self.root}/versions")
        self._registered: dict[str, set[str]] = {}
        self._seen = -1
        # Streams add their batches from several threads.
        self._catalog = Lock()
        if buckets is None:
            configured = spark.conf.get("spark.strata.buckets", None)
            buckets = int(configured) if configured is not None else None
        recorded = self._recorded_buckets()
        if None not in (recorded, buckets) and recorded != buckets:
            raise ValueError(f"{self.root} was created with {recorded} buckets, not {buckets}")
        self.buckets = recorded if recorded is not None else buckets or 0

    def _recorded_buckets(self) -> int | None:
        """The bucket count the warehouse was created with; None before its creation.

        Files written with one count must never be read with another, so the
        count is kept beside the tables and no session setting overrides it.
        """
        jvm = self.spark.sparkContext._jvm
        layout = jvm.org.apache.hadoop.fs.Path(f"{self.root}/layout")
        if not layout.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(layout):
            return None
        return self.spark.read.schema("buckets int").json(layout.toString()).first()[0]

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, buckets: int | None = None) -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared root."""
        wh = cls(spark, scratch_location(spark, label), f"w{uuid.uuid4().hex[:10]}_", buckets)
        wh.create()
        return wh

    def bucket_columns(self, spec: TableSpec) -> tuple[str, ...]:
        """The columns a table is bucketed by (empty when it is not bucketed).

        Dimensions never are: a lookup that shuffles both sides lets Spark
        split the partition of a member with very many facts.
        """
        if self.buckets and spec.layer in BUCKETED_LAYERS and spec.load_key and not spec.name.startswith("dim_"):
            return spec.load_key
        return ()

    # names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def name(self, spec: TableSpec) -> str:
        return f"{self.database(spec.layer)}.{spec.name}"

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    # setup -------------------------------------------------------------
    def create(self) -> "Warehouse":
        """Create the databases, every table and the three gold views (idempotent)."""
        ensure_checkpoint_dir(self.spark)
        if self._recorded_buckets() is None:
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.json(f"{self.root}/layout")
            self.versions.create()
        elif not self.versions.exists():
            raise ValueError(f"{self.root} holds tables without versions, which this release can't read")
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                f"LOCATION '{self.root}/{layer}'"
            )
        for spec in all_tables():
            self._create_table(spec, self.name(spec), f"{_ddl(spec)}, {LOAD} string", self.path(spec), f"PARTITIONED BY ({LOAD})")
            rows = self.spark.sql(f"SHOW PARTITIONS {self.name(spec)}").collect()
            self._registered[spec.qualified] = {r[0].split("=", 1)[1] for r in rows}
        self._follow(self.versions.latest())
        create_catalog_views(
            self.spark,
            self.database("gold"),
            {k: self.name(v) for k, v in SILVER_TABLES.items()},
        )
        return self

    def _create_table(self, spec: TableSpec, name: str, columns: str, location: str, partitioned: str = "") -> None:
        cols = self.bucket_columns(spec)
        clustered = f"CLUSTERED BY ({', '.join(cols)}) INTO {self.buckets} BUCKETS" if cols else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS (compression '{COMPRESSION}') {partitioned} {clustered} LOCATION '{location}'")

    # versions ----------------------------------------------------------
    def load_path(self, spec: TableSpec, load: str) -> str:
        return f"{self.path(spec)}/{LOAD}={load}"

    def _follow(self, version: Version) -> None:
        """Make the session's catalog list exactly the loads of a version."""
        with self._catalog:
            if version.number >= self._seen:
                self._list_loads(version)

    def _list_loads(self, version: Version) -> None:
        for spec in all_tables():
            wanted, listed = set(version.loads.get(spec.qualified, [])), self._registered[spec.qualified]
            for action, loads in (("ADD IF NOT EXISTS", wanted - listed), ("DROP IF EXISTS", listed - wanted)):
                if loads:
                    adding = action.startswith("ADD")
                    parts = [f"PARTITION ({LOAD}='{i}')" + (f" LOCATION '{self.load_path(spec, i)}'" if adding else "") for i in sorted(loads)]
                    self.spark.sql(f"ALTER TABLE {self.name(spec)} {action} {(' ' if adding else ', ').join(parts)}")
            self._registered[spec.qualified] = wanted
        self._seen = version.number

    def _refresh(self, spec: TableSpec) -> None:
        if self.versions.latest_number() != self._seen:
            self._follow(self.versions.latest())
        self.spark.catalog.refreshTable(self.name(spec))

    @contextmanager
    def changes(self, run: str | None = None) -> Iterator["Changes"]:
        """Writes of several tables that become visible together when the block ends without an error.

        ``run`` groups the changes that ``undo_last_run`` takes back at once.
        """
        pending = Changes(self)
        try:
            yield pending
            version = self.versions.publish(pending.apply, run or uuid.uuid4().hex)
        except BaseException:
            pending.discard()
            raise
        finally:
            pending.close()
        self._follow(version)

    def undo_last_run(self) -> None:
        """Every table but the run log as it was before the newest run; one switch, so it is done or not done."""
        self._follow(self.versions.undo({RUN_LOG.qualified}))

    def superseded_folders(self) -> list[str]:
        """Folders of loads that no table holds any more; without them older runs can't be taken back."""
        now, old = self.versions.latest(), set()
        for number in range(now.number):
            for table, loads in self.versions.read(number).loads.items():
                old |= {(table, load) for load in loads} - {(table, load) for load in now.loads.get(table, [])}
        specs = {s.qualified: s for s in all_tables()}
        return sorted(self.load_path(specs[table], load) for table, load in old)

    # reads and writes --------------------------------------------------
    def stored(self, spec: TableSpec) -> DataFrame:
        """The table as it is now, with the load that each row belongs to."""
        self._refresh(spec)
        return self.spark.table(self.name(spec))

    def table(self, spec: TableSpec) -> DataFrame:
        """The table as it is now (the file listing is refreshed on every call)."""
        return self.stored(spec).select(*spec.columns)

    def view(self, name: str) -> DataFrame:
        for spec in SILVER_TABLES.values():
            self._refresh(spec)
        return self.spark.table(f"{self.database('gold')}.{name}")

    def conform(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Columns in the table's order and types (inserts bind by position).

        An omitted audit column takes its declared default.
        """
        defaults = {c: F.expr(e) for c, e in AUDIT_DEFAULTS.items() if c in spec.columns}
        df = apply_column_defaults(df, defaults)
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def write(self, spec: TableSpec, df: DataFrame, overwrite: bool) -> int:
        """Replace or append to one table; returns the number of rows written."""
        with self.changes() as changes:
            return changes.write(spec, df, overwrite)

    def add_row(self, spec: TableSpec, row: DataFrame) -> None:
        """Append a small row to the table's newest load, so that single rows make no loads of their own."""
        loads = self.versions.latest().loads.get(spec.qualified)
        if loads:
            self.conform(spec, row).coalesce(1).write.mode("append").parquet(self.load_path(spec, loads[-1]))
        else:
            self.write(spec, row, overwrite=False)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """The rows written once under the root, for steps that read them more than once.

        The written copy survives lost executors; its folder is removed when the block ends.
        """
        folder = f"{self.root}/staged-{uuid.uuid4().hex}"
        try:
            df.write.parquet(folder, compression=COMPRESSION)
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            self._remove(folder)

    def _remove(self, folder: str) -> None:
        """Remove a folder that this object has just made."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def load_size(self, spec: TableSpec, load: str) -> tuple[int, int]:
        """Data files of one stored load, and their bytes."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.load_path(spec, load))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        sizes = [f.getLen() for f in files if f.getPath().getName()[0] not in "._"]
        return len(sizes), sum(sizes)

    def row_count(self, spec: TableSpec) -> int:
        return self.table(spec).count()


class Changes:
    """Table writes that are stored but not yet visible; see ``Warehouse.changes``."""

    def __init__(self, warehouse: Warehouse):
        self._wh = warehouse
        self._written: list[tuple[TableSpec, str, str]] = []
        self._dropped: dict[str, set[str] | None] = {}
        self._batch: tuple[str, int] | None = None
        self._start = warehouse.versions.latest()
        self._taken: dict[str, set[str]] = {}

    def write(self, spec: TableSpec, df: DataFrame, overwrite: bool) -> int:
        """Store rows that replace or extend a table; returns their number.

        The count is taken by an observation on the write itself, so no second
        pass over the data is needed.
        """
        wh, load = self._wh, uuid.uuid4().hex
        name = f"{wh.database(spec.layer)}.{spec.name}_{load}"
        obs = Observation(f"rows_{load}")
        rows = wh.conform(spec, df)
        cols = wh.bucket_columns(spec)
        if cols:
            # Rows travel to their bucket's task, so each bucket gets few files.
            # The rebalance hint lets AQE split a bucket holding an outsized
            # share of rows (one hot key, or the many rows with a NULL key)
            # over several tasks and files, and merge small ones.
            rows = rows.hint("rebalance", wh.buckets, *cols)
        wh._create_table(spec, name, _ddl(spec), wh.load_path(spec, load))
        self._written.append((spec, load, name))
        if overwrite:
            self._dropped[spec.qualified] = None
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
        return int(obs.get.get("rows", 0) or 0)

    def drop_loads(self, spec: TableSpec, loads: set[str]) -> None:
        """Leave out some of the table's loads, whose rows were written anew or are not wanted."""
        self._dropped[spec.qualified] = (self._dropped.get(spec.qualified) or set()) | loads

    def remove_keys(self, spec: TableSpec, keyed: DataFrame, on: Sequence[str]) -> None:
        """Leave out the rows that the table held before these changes under a key that ``keyed`` has.

        Only loads that hold such a key are written anew.  A NULL key part equals nothing.
        """
        keys, stored = broadcast_if_few(keyed.select(*on)), self._wh.stored(spec)
        hit = {r[0] for r in stored.join(keys, list(on), "left_semi").select(LOAD).distinct().collect()}
        if hit:
            rows = stored.filter(F.col(LOAD).isin(sorted(hit))).select(*spec.columns)
            self.write(spec, rows_with_unseen_keys(rows, keys, on), overwrite=False)
            self.drop_loads(spec, hit)

    def once(self, stream: str, batch: int) -> None:
        """Nothing becomes visible if this stream's batch, or a later one, already did."""
        self._batch = (stream, batch)

    def written(self, spec: TableSpec) -> DataFrame:
        """The rows written to a table so far."""
        frames = [self._wh.spark.table(name) for s, _, name in self._written if s == spec]
        return reduce(DataFrame.unionByName, frames)

    def table(self, spec: TableSpec) -> DataFrame:
        """The table as it will be."""
        if not any(s == spec for s, _, _ in self._written):
            return self._wh.table(spec)
        if spec.qualified in self._dropped and self._dropped[spec.qualified] is None:
            return self.written(spec)
        kept = self._wh.stored(spec).filter(~F.col(LOAD).isin(sorted(self._dropped.get(spec.qualified, set()))))
        return kept.select(*spec.columns).unionByName(self.written(spec))

    def take_up(self, spec: TableSpec, sources: Sequence[TableSpec]) -> None:
        """Record that the table will hold all that the sources' rows, as they will be, give it."""
        stored = {load for s in sources for load in self._start.loads.get(s.qualified, [])}
        self._taken[spec.qualified] = stored | {load for s, load, _ in self._written if s in sources}

    def unread(self, source: TableSpec, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        """The rows of a source table that ``spec`` has not taken up yet, and those it has.

        For changes that only extend the source table.
        """
        taken = F.col(LOAD).isin(self._start.taken.get(spec.qualified, []))
        stored = self._wh.stored(source)
        new = stored.filter(~taken).select(*source.columns)
        if any(s == source for s, _, _ in self._written):
            new = new.unionByName(self.written(source))
        return new, stored.filter(taken).select(*source.columns)

    def _taken_with(self, now: Version, loads: dict[str, list[str]]) -> dict[str, list[str]]:
        """What each table has taken up once these changes are on top; a table that lost loads starts anew."""
        taken = {table: set(ids) for table, ids in now.taken.items() if table not in self._dropped}
        for table, ids in self._taken.items():
            # If another run replaced rows meanwhile, these changes were compared with rows that are gone.
            if table in self._dropped or set(self._start.loads.get(table, [])) <= set(now.loads.get(table, [])):
                taken[table] = taken.get(table, set()) | ids
        listed = {load for ids in loads.values() for load in ids}
        return {table: sorted(ids & listed) for table, ids in taken.items()}

    def apply(self, now: Version) -> Version | None:
        """A version with these changes on top."""
        batches = dict(now.batches)
        if self._batch:
            stream, batch = self._batch
            if batches.get(stream, -1) >= batch:
                self.discard()
                return None
            batches[stream] = batch
        if not self._written and not self._dropped and not self._batch:
            return None
        loads = {table: list(ids) for table, ids in now.loads.items()}
        for table, gone in self._dropped.items():
            loads[table] = [] if gone is None else [i for i in loads.get(table, []) if i not in gone]
        for spec, load, _ in self._written:
            loads.setdefault(spec.qualified, []).append(load)
        return replace(now, loads=loads, batches=batches, taken=self._taken_with(now, loads))

    def discard(self) -> None:
        """Remove what was stored."""
        for spec, load, _ in self._written:
            self._wh._remove(self._wh.load_path(spec, load))

    def close(self) -> None:
        """Forget the names under which the new rows could be read before they became visible."""
        for _, _, name in self._written:
            self._wh.spark.sql(f"DROP TABLE IF EXISTS {name}")
