"""The warehouse: an entity table and a measurement table stored as Parquet.

Layout under `root`:

- `<entity_table>/vNNNNNN-<load>/`: complete snapshots of the entity table.
  Readers use the highest version that Spark committed (`_SUCCESS`), so a
  new version becomes visible only once it is whole.
- `<data_table>/vNNNNNN-<load>/date=YYYY-MM-DD/`: the measurement table,
  partitioned by month.  An upsert rewrites only the months the batch touches,
  including their untouched rows, with a dynamic partition overwrite.
- `_loads/<load>/measurements/`: the merged rows of the touched months, staged
  before the overwrite.  If a load stops part-way, the next load replays the
  staged copy first, so no month is lost or doubled.

- `_ADOPTED`, `_CHECKED`: the tables last taken over from elsewhere, and those whose
  measurements have since been checked for missing entities.

Dropping a table starts a new, empty version; earlier versions are kept.
Loads are single-writer.  Counts are taken before any write, since
DataFrames are lazy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.config import DEFAULT_WAREHOUSE, Warehouse
from feedsmith.operators import warehouse as W
from feedsmith.session import new_work_dir
from feedsmith.sources.storage import Storage

StageHook = Callable[[str], None]


class LoadRefused(RuntimeError):
    """A batch broke a key or the foreign key; nothing was written."""


@dataclass
class LoadReport:
    summary: DataFrame          # table_role, new_rows, updated_rows, rows_after
    stats: DataFrame
    preview: DataFrame
    load_id: str


class IndexWarehouse:
    def __init__(self, spark: SparkSession, root: str, model: Warehouse = DEFAULT_WAREHOUSE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model = model
        self.fs = Storage(spark)
        self.entity_dir = f"{self.root}/{model.items}"
        self.data_dir = f"{self.root}/{model.measurements}"
        self.loads_dir = f"{self.root}/_loads"

    # -- schemas and versions --------------------------------------------------

    @property
    def entity_schema(self) -> T.StructType:
        return _schema(self.model.stored("item", "attribute"))

    @property
    def measurement_schema(self) -> T.StructType:
        return _schema(self.model.stored("month", "item", "measure"))

    def _versions(self, table_dir: str) -> list[str]:
        done = [n for n in self.fs.children(table_dir)
                if n.startswith("v") and self.fs.exists(f"{table_dir}/{n}/_SUCCESS")]
        return sorted(done, key=_version_number)

    def _current(self, table_dir: str) -> str | None:
        v = self._versions(table_dir)
        return f"{table_dir}/{v[-1]}" if v else None

    def _next_version(self, table_dir: str, load_id: str) -> str:
        numbers = [_version_number(n) for n in self.fs.children(table_dir) if n.startswith("v")]
        return f"{table_dir}/v{(max(numbers) + 1 if numbers else 1):06d}-{load_id}"

    def has_entities(self) -> bool:
        return self._current(self.entity_dir) is not None

    def has_measurements(self) -> bool:
        return self._current(self.data_dir) is not None

    # -- reads -------------------------------------------------------------------

    def entities(self) -> DataFrame:
        path = self._current(self.entity_dir)
        if path is None:
            raise LookupError(f"entity table {self.model.items} does not exist")
        return self.spark.read.schema(self.entity_schema).parquet(path).select(*self.entity_schema.names)

    def measurements(self) -> DataFrame:
        path = self._current(self.data_dir)
        if path is None:
            raise LookupError(f"measurement table {self.model.measurements} does not exist")
        return self.spark.read.schema(self.measurement_schema).parquet(path).select(*self.measurement_schema.names)

    # -- writes ------------------------------------------------------------------

    def _write_entities(self, df: DataFrame, load_id: str) -> str:
        path = self._next_version(self.entity_dir, load_id)
        W.conform_entities(df, self.model).write.mode("errorifexists").parquet(path)
        return path

    def _write_measurements_version(self, df: DataFrame, load_id: str) -> str:
        path = self._next_version(self.data_dir, load_id)
        (W.conform_measurements(df, self.model)
         .repartitionByRange(self.model.month, self.model.item)
         .write.mode("errorifexists").partitionBy(self.model.month).parquet(path))
        return path

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def ensure_tables(self, force_recreate: bool = False) -> DataFrame:
        """Create missing tables empty; with `force_recreate` start both anew,
        measurements first.  One row per table: table_role, created, rows."""
        load_id = _new_id()
        created = {}
        if force_recreate:
            self._write_measurements_version(self._empty(self.measurement_schema), load_id)
            self._write_entities(self._empty(self.entity_schema), load_id)
            created = {"entity": True, "measurement": True}
        else:
            created["entity"] = not self.has_entities()
            if created["entity"]:
                self._write_entities(self._empty(self.entity_schema), load_id)
            created["measurement"] = not self.has_measurements()
            if created["measurement"]:
                self._write_measurements_version(self._empty(self.measurement_schema), load_id)
        e = self.entities().select(F.lit("entity").alias("table_role"), F.lit(created["entity"]).alias("created"))
        m = self.measurements().select(F.lit("measurement").alias("table_role"),
                                       F.lit(created["measurement"]).alias("created"))
        roles = self.spark.createDataFrame(
            [("entity", created["entity"]), ("measurement", created["measurement"])],
            "table_role string, created boolean")
        counts = e.unionByName(m).groupBy("table_role").agg(F.count(F.lit(1)).alias("rows"))
        return roles.join(counts, "table_role", "left").select(
            "table_role", "created", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

    def adopt(self, entities: DataFrame, measurements: DataFrame) -> None:
        """Register existing tables as the first versions of this warehouse."""
        load_id = _new_id()
        self.fs.write_marker(f"{self.root}/_ADOPTED", load_id)
        self._write_entities(entities, load_id)
        self._write_measurements_version(measurements, load_id)

    def has_unchecked_rows(self) -> bool:
        """Whether adopted rows still await their foreign-key check, also after a restart."""
        adopted, checked = f"{self.root}/_ADOPTED", f"{self.root}/_CHECKED"
        return self.fs.exists(adopted) and not (
            self.fs.exists(checked) and self.fs.read_marker(checked) == self.fs.read_marker(adopted))

    # -- loads ---------------------------------------------------------------------

    def recover(self) -> list[str]:
        """Replay staged measurement copies of loads that stopped before finishing.

        A copy belongs to the table version it was staged for; after the tables
        were recreated it is left alone, so dropped rows stay dropped.
        """
        replayed = []
        current = self._current(self.data_dir)
        for load in self.fs.children(self.loads_dir):
            staged = f"{self.loads_dir}/{load}/measurements"
            if self.fs.exists(f"{staged}/_SUCCESS") and not self.fs.exists(f"{self.loads_dir}/{load}/_APPLIED"):
                if self.fs.read_marker(f"{self.loads_dir}/{load}/_TABLE") != current.rsplit("/", 1)[-1]:
                    continue
                self._apply_staged(staged)
                self.fs.write_marker(f"{self.loads_dir}/{load}/_APPLIED", load)
                replayed.append(load)
        return replayed

    def _apply_staged(self, staged: str) -> None:
        target = self._current(self.data_dir)
        rows = self.spark.read.schema(self.measurement_schema).parquet(staged)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.model.month).parquet(target))

    def load(self, batch_entities: DataFrame, batch_measurements: DataFrame,
             on_stage: StageHook | None = None) -> LoadReport:
        """Upsert a batch: check keys and orphans, count changes, write entities
        then measurements, report.  Raises `LoadRefused` before any write when
        the batch repeats a key, has a null key or names an unknown item."""
        m = self.model
        hook = on_stage or (lambda stage: None)
        self.ensure_tables()
        self.recover()
        load_id = _new_id()
        # The batch is staged once: every check, count and write below reads
        # the same rows, and its lineage is computed only once.
        batch_dir = f"{self.loads_dir}/{load_id}/batch"
        W.conform_entities(batch_entities, m).write.parquet(f"{batch_dir}/entities")
        W.conform_measurements(batch_measurements, m).write.parquet(f"{batch_dir}/measurements")
        ents = self.spark.read.schema(self.entity_schema).parquet(f"{batch_dir}/entities")
        meas = self.spark.read.schema(self.measurement_schema).parquet(f"{batch_dir}/measurements")
        id_keys, m_keys = m.item_key, m.measurement_key

        bad = W.key_violations(ents, id_keys, m.items, m.month, m.item).unionByName(
            W.key_violations(meas, m_keys, m.measurements, m.month, m.item))
        if not bad.isEmpty():
            raise LoadRefused("batch keys repeat or are null")
        current_e = self.entities()
        current_m = self.measurements()
        entities_after = W.upsert_frame(current_e, ents, id_keys)
        # Entities are never deleted, so rows loaded earlier keep their item.
        # Rows adopted from elsewhere are checked with the first batch.
        adopted = self.has_unchecked_rows()
        unchecked = meas.unionByName(current_m) if adopted else meas
        if not W.orphan_measurements(unchecked, entities_after, m).isEmpty():
            raise LoadRefused("measurements name items missing from the entity table")
        hook("checked")

        # The touched months are bounded by the calendar, so broadcasting them
        # is safe; the semi join prunes the measurement table to those months
        # (dynamic partition pruning), for the counts and for the merge.
        months = F.broadcast(meas.select(m.month).distinct())
        old = current_m.join(months, m.month, "left_semi")
        e_counts = W.load_counts(current_e, ents, id_keys, W.entity_changed(m)).first()
        m_counts = W.load_counts(old, meas, m_keys, W.measurement_changed(m)).first()

        self._write_entities(entities_after, load_id)
        if adopted:  # only now: the check counted on the batch's entities
            self.fs.write_marker(f"{self.root}/_CHECKED", self.fs.read_marker(f"{self.root}/_ADOPTED"))
        hook("entities")

        merged = W.upsert_frame(old, meas, m_keys)
        self.fs.write_marker(f"{self.loads_dir}/{load_id}/_TABLE", self._current(self.data_dir).rsplit("/", 1)[-1])
        staged = f"{self.loads_dir}/{load_id}/measurements"
        # Dealt out by month, each month has few files, and the rows are merged only once.
        (merged.hint("rebalance", m.month)
         .write.mode("errorifexists").partitionBy(m.month).parquet(staged))
        hook("staged")
        self._apply_staged(staged)
        self.fs.write_marker(f"{self.loads_dir}/{load_id}/_APPLIED", load_id)
        hook("measurements")

        after_e, after_m = self.entities(), self.measurements()
        stats = W.table_stats(after_e, after_m, m)
        s = stats.first()
        summary = self.spark.createDataFrame(
            [("entity", e_counts["new_rows"], e_counts["updated_rows"], s["entity_rows"]),
             ("measurement", m_counts["new_rows"], m_counts["updated_rows"], s["measurement_rows"])],
            "table_role string, new_rows bigint, updated_rows bigint, rows_after bigint")
        return LoadReport(summary, stats, W.preview_tables(after_e, after_m, 5, m), load_id)

    def load_rows(self, rows: DataFrame, order: Sequence[Column | str] | None = None,
                  on_stage: StageHook | None = None) -> LoadReport:
        """Upsert a caller's own frame that holds entity and measurement columns side by side.

        `order` says which row of a repeated key counts: the first, for example
        `[F.desc("delivered_at"), "line"]`.  Its columns may be any of `rows`.  Without
        an order a frame with repeated keys is refused, since any choice would be chance.
        An entity takes its attributes from its remaining row with the latest date.
        """
        if order is not None:
            rows = W.first_of_each_key(rows, self.model.measurement_key, order)
        path = new_work_dir(self.spark, "rows-to-load")
        rows.write.parquet(path)
        rows = self.spark.read.schema(rows.schema).parquet(path)
        return self.load(W.batch_entities(rows, self.model), W.batch_measurements(rows, self.model), on_stage)


def _schema(columns: dict[str, str]) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def _version_number(name: str) -> int:
    """The number in a version folder's name, `v<number>-<load>`."""
    return int(name[1:].split("-")[0])


def _new_id() -> str:
    return uuid.uuid4().hex[:12]
