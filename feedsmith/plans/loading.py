"""The load stage: clean rows -> entity and measurement tables.

Query functions here take (spark, tables_dir).  Those that write start a
fresh warehouse under the shared work folder and register the directory's
`stored_items` / `stored_index` as its existing tables, then run the real
load against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_PROCESSOR, DEFAULT_WAREHOUSE, MappedColumn, Warehouse
from feedsmith.functions.values import yyyymm_to_date
from feedsmith.operators import warehouse as W
from feedsmith.operators.quality import valid_rows
from feedsmith.plans.processing import FeedRun
from feedsmith.plans.warehouse import IndexWarehouse
from feedsmith.session import new_work_dir
from feedsmith.sources.tables import FeedTables


class Batch:
    """The batch of one processing run and the stored tables it is loaded into."""

    def __init__(self, spark: SparkSession, tables_dir: str, model: Warehouse = DEFAULT_WAREHOUSE,
                 run: FeedRun | None = None, materialize: bool = False):
        """`materialize` writes the clean rows once to the shared work folder, for loads
        and reports that derive several tables from them, so that the feed is read once."""
        self.spark = spark
        self.model = model
        self.tables = FeedTables(spark, tables_dir)
        self.run = run or FeedRun(spark, tables_dir)
        self.clean = self.run.clean
        if materialize:
            path = new_work_dir(spark, "clean-rows")
            self.clean.write.parquet(path)
            self.clean = spark.read.parquet(path)
        self.items = W.batch_entities(self.clean, model)
        self.measurements = W.batch_measurements(self.clean, model)

    @property
    def stored_items(self) -> DataFrame:
        return W.conform_entities(self.tables.stored_items, self.model)

    @property
    def stored_index(self) -> DataFrame:
        return W.conform_measurements(self.tables.stored_index, self.model)

    def items_after(self) -> DataFrame:
        return W.upsert_frame(self.stored_items, self.items, self.model.item_key)

    def measurements_after(self) -> DataFrame:
        return W.upsert_frame(self.stored_index, self.measurements, self.model.measurement_key)

    def warehouse(self, adopt: bool = True) -> IndexWarehouse:
        wh = IndexWarehouse(self.spark, new_work_dir(self.spark, "warehouse"), self.model)
        if adopt:
            wh.adopt(self.stored_items, self.stored_index)
        return wh


def batch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's entity rows: each item's description from its latest month."""
    return Batch(spark, tables_dir).items


def batch_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's measurement rows in the stored table's types."""
    return Batch(spark, tables_dir).measurements


def count_changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored items whose description the batch changes (exact text, nulls not counted)."""
    b = Batch(spark, tables_dir)
    return W.count_changed_entities(b.stored_items, b.items)


def count_changed_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored measurements the batch changes beyond the tolerance."""
    b = Batch(spark, tables_dir)
    return W.count_changed_measurements(b.stored_index, b.measurements)


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored measurement the batch revises, old and new value, and whether it is counted."""
    b = Batch(spark, tables_dir)
    return W.revision_report(b.stored_index, b.measurements)


def item_desc_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose description changes, telling case-only and white-space-only edits apart."""
    b = Batch(spark, tables_dir)
    return W.item_desc_changes(b.stored_items, b.items)


def items_missing_from_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored items the batch no longer carries, with their last stored month."""
    b = Batch(spark, tables_dir)
    return W.items_missing_from_batch(b.stored_items, b.stored_index, b.items)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or null keys in the stored and batch tables."""
    b = Batch(spark, tables_dir, materialize=True)
    return (W.key_violations(b.stored_items, ["item_id"], "stored_items")
            .unionByName(W.key_violations(b.items, ["item_id"], "batch_items"))
            .unionByName(W.key_violations(b.stored_index, ["date", "item_id"], "stored_index"))
            .unionByName(W.key_violations(b.measurements, ["date", "item_id"], "batch_measurements")))


def check_orphan_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of the upserted table whose item the upserted entities lack."""
    b = Batch(spark, tables_dir, materialize=True)
    return W.orphan_measurements(b.measurements_after(), b.items_after())


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: rows the load adds and existing rows it materially changes."""
    b, m = Batch(spark, tables_dir, materialize=True), DEFAULT_WAREHOUSE
    e = W.load_counts(b.stored_items, b.items, m.item_key, W.entity_changed(m))
    x = W.load_counts(b.stored_index, b.measurements, m.measurement_key, W.measurement_changed(m))
    return (e.select(F.lit("entity").alias("table_role"), "new_rows", "updated_rows")
            .unionByName(x.select(F.lit("measurement").alias("table_role"), "new_rows", "updated_rows")))


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and measurement date range of the upserted tables."""
    b = Batch(spark, tables_dir, materialize=True)
    return W.table_stats(b.items_after(), b.measurements_after())


def preview_stored_tables(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    """The first rows of each upserted table in key order."""
    b = Batch(spark, tables_dir, materialize=True)
    return W.preview_tables(b.items_after(), b.measurements_after(), limit)


def month_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months inside each item's measured span that have no value."""
    return W.month_coverage_gaps(Batch(spark, tables_dir, materialize=True).measurements_after())


def ensure_index_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create missing tables (none here: the stored tables exist) and report their rows."""
    return Batch(spark, tables_dir).warehouse().ensure_tables(force_recreate=False)


def load_index_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load against the stored tables: counts per table and rows after."""
    b = Batch(spark, tables_dir, materialize=True)
    return b.warehouse().load(b.items, b.measurements).summary


def upsert_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity table after loading the batch."""
    b = Batch(spark, tables_dir, materialize=True)
    wh = b.warehouse()
    wh.load(b.items, b.measurements)
    return wh.entities()


def upsert_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table after loading the batch."""
    b = Batch(spark, tables_dir, materialize=True)
    wh = b.warehouse()
    wh.load(b.items, b.measurements)
    return wh.measurements()


def load_newest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table after loading every valid line of all deliveries, repeated months and items included.

    Of the lines for one month and item, that of the newest file counts, then the
    smallest file id, then the first line.
    """
    b = Batch(spark, tables_dir)
    delivered = b.tables.landed_files.groupBy("file_id").agg(F.max("modified_at").alias("modified_at"))
    lines = valid_rows(b.run.tagged).join(delivered, "file_id").select(
        yyyymm_to_date(F.col("date")).alias("date"), "item_id", "item_desc", "item_index", "modified_at", "file_id", "row_num")
    wh = b.warehouse()
    wh.load_rows(lines, order=[F.desc("modified_at"), "file_id", "row_num"])
    return wh.measurements()


def recreate_index_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop and recreate both tables empty (measurements first), then load."""
    b = Batch(spark, tables_dir, materialize=True)
    wh = b.warehouse()
    wh.ensure_tables(force_recreate=True)
    wh.load(b.items, b.measurements)
    return wh.measurements()


# The custom table model: item weight and COICOP id carried from the files.
CUSTOM_COLUMNS = (
    MappedColumn("ITEM_WEIGHT", "item_weight", "int", required=False, role="measure"),
    MappedColumn("COICOP_ID", "coicop_id", "string", required=False, role="attribute"),
)


def load_custom_table_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load into empty tables with extra typed entity and measurement columns."""
    config = DEFAULT_PROCESSOR.with_columns(*CUSTOM_COLUMNS)
    run = FeedRun(spark, tables_dir, config)
    b = Batch(spark, tables_dir, Warehouse(config.mapping), run=run, materialize=True)
    wh = b.warehouse(adopt=False)
    wh.load(b.items, b.measurements)
    return wh.measurements()


def backfill_releases_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-month load report of replaying the clean rows oldest month first.

    Each month's batch holds only that month's keys, so its measurement counts
    depend on the stored table alone; an item's description before a month is
    its latest earlier batch description, else the stored one.  Both follow
    from one join and one window per item (an item has at most one row per
    month), so no month waits for the previous one to be written.
    """
    b = Batch(spark, tables_dir, materialize=True)
    m = DEFAULT_WAREHOUSE
    meas = W.measurement_pairs(b.stored_index, b.measurements, m)
    per_month_meas = (
        b.measurements.join(meas.select("date", "item_id", W.measurement_changed(m).alias("changed")),
                            ["date", "item_id"], "left")
        .groupBy("date").agg(F.count_if(F.col("changed").isNull()).alias("new_measurements"),
                             F.count_if(F.coalesce("changed", F.lit(False))).alias("updated_measurements"))
    )
    rows = b.clean.select("date", "item_id", "item_desc")
    stored = b.stored_items.select("item_id", F.col("item_desc").alias("stored_desc"), F.lit(True).alias("known"))
    w = Window.partitionBy("item_id").orderBy("date")
    hist = (rows.join(stored, "item_id", "left")
            .withColumn("prev_rank", F.row_number().over(w))
            .withColumn("prev_desc", F.lag("item_desc").over(w)))
    before = F.when(F.col("prev_rank") > 1, F.col("prev_desc")).otherwise(F.col("stored_desc"))
    existed = (F.col("prev_rank") > 1) | F.col("known").isNotNull()
    per_month_items = hist.groupBy("date").agg(
        F.count_if(~existed).alias("new_items"),
        F.count_if(existed & F.coalesce(before != F.col("item_desc"), F.lit(False))).alias("updated_items"))
    return (per_month_items.join(per_month_meas, "date")
            .select(F.col("date").alias("month"), "new_items", "updated_items",
                    "new_measurements", "updated_measurements"))
