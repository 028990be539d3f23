"""Streaming ingest: file lines arriving as Parquet files, kept clean as they land.

`StreamingIngest` runs a Structured Streaming query over a folder of
`file_rows` files, with `landed_files` as a static table.  Each micro-batch
is staged and validated like a batch run and folded into state tables under
`state_dir`:

- `lines/batch_id=N/`: the tagged lines of micro-batch N.  A replayed batch
  overwrites only its own partition, so no line is counted twice.
- `first/batch_id=N/`: the earliest valid line of each (date, item_id) seen so
  far, by (source_file, row_num), for the months that batch N touches; merging
  takes the minimum, so late-arriving earlier lines give the same state as one
  batch run.  `months/batch_id=N/` then names, for every month, the batch that
  wrote it last, so a batch writes its months once and stops nowhere half-way.
- `items_staged/batch_id=N/` (with a warehouse): each item's latest month and
  description after batch N, used for entity upserts.
- `counts/batch_id=N/`: running quarantine counts per reason after batch N,
  computed from the snapshot before N plus batch N.  Duplicates are valid
  lines minus distinct valid keys, so a line shadowed by a later-arriving
  earlier line moves to 'Duplicate entries' automatically.

With a warehouse, each batch also upserts the keys whose kept line changed:
entities first, then measurements.  Progress is checkpointed by Spark;
restarting with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_PROCESSOR, DUPLICATE_REASON, ProcessorConfig
from feedsmith.operators import ingest, quality
from feedsmith.operators import warehouse as W
from feedsmith.plans.warehouse import IndexWarehouse
from feedsmith.sources.storage import Storage

FILE_ROWS_SCHEMA = "file_id bigint, row_num bigint, cells array<string>"
# `since` is the batch that brought the kept line, `version` the one that wrote the row.
FIRST_SCHEMA = ("date bigint, item_id string, kept_file string, kept_row_num bigint, "
                "item_desc string, item_index double, since bigint, version bigint")


class StreamingIngest:
    def __init__(self, spark: SparkSession, landed_files: DataFrame, state_dir: str,
                 cfg: ProcessorConfig = DEFAULT_PROCESSOR, warehouse: IndexWarehouse | None = None):
        self.spark = spark
        self.landed = landed_files
        self.state = state_dir.rstrip("/")
        self.cfg = cfg
        self.warehouse = warehouse
        self.fs = Storage(spark)

    # -- paths and state reads ---------------------------------------------------

    @property
    def lines_dir(self) -> str:
        return f"{self.state}/lines"

    @property
    def first_dir(self) -> str:
        return f"{self.state}/first"

    @property
    def counts_dir(self) -> str:
        return f"{self.state}/counts"

    @property
    def months_dir(self) -> str:
        return f"{self.state}/months"

    def first_state(self, before: int | None = None) -> DataFrame:
        """The kept line of each key, after the last batch or the last one `before` a given one."""
        latest = self._latest(self.months_dir, before)
        months = self.spark.read.parquet(latest) if latest else None
        versions = [] if months is None else [row.version for row in months.select("version").distinct().collect()]
        if not versions:
            return self.spark.createDataFrame([], FIRST_SCHEMA)
        rows = self.spark.read.schema(FIRST_SCHEMA).parquet(*[f"{self.first_dir}/batch_id={v}" for v in versions])
        return rows.join(F.broadcast(months), ["date", "version"], "left_semi")  # bounded by the calendar

    def clean_rows(self) -> DataFrame:
        """The clean rows so far: one per key, the earliest valid line."""
        return quality.clean_rows(self.first_state(), self.cfg).select(
            "date", "item_id", "item_desc", "item_index", "source_file", "row_num")

    def quarantine(self) -> DataFrame:
        """Every rejected line so far, each once, with its reason."""
        lines = self.spark.read.parquet(self.lines_dir)
        first = self.first_state()
        rejected = lines.filter(F.col("reason").isNotNull()).select(
            "source_file", "row_num", "reason", "date", "item_id", "item_desc", "item_index")
        valid = lines.filter(F.col("reason").isNull())
        kept = first.select(F.col("date").alias("kept_date"), F.col("item_id").alias("kept_item"), "kept_file",
                            "kept_row_num")
        same_key = F.col("date").eqNullSafe(F.col("kept_date")) & F.col("item_id").eqNullSafe(F.col("kept_item"))
        dups = valid.join(kept, same_key).filter(
            (F.col("source_file") != F.col("kept_file")) | (F.col("row_num") != F.col("kept_row_num"))).select(
            "source_file", "row_num", F.lit(DUPLICATE_REASON).alias("reason"), "date", "item_id", "item_desc",
            "item_index")
        return rejected.unionByName(dups)

    def counts(self) -> DataFrame:
        """Quarantine counts per reason after the last committed batch."""
        latest = self._latest(self.counts_dir)
        if latest is None:
            return self.spark.createDataFrame([], "reason string, rows bigint")
        return self.spark.read.parquet(latest).filter(
            ~F.col("reason").startswith("#") & (F.col("rows") > 0)).select("reason", "rows")

    def _latest(self, folder: str, before: int | None = None) -> str | None:
        """The newest complete snapshot in a folder with one for each batch."""
        ids = []
        for name in self.fs.children(folder):
            if name.startswith("batch_id=") and self.fs.exists(f"{folder}/{name}/_SUCCESS"):
                n = int(name.split("=", 1)[1])
                if before is None or n < before:
                    ids.append(n)
        return f"{folder}/batch_id={max(ids)}" if ids else None

    # -- one micro-batch ---------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        cfg = self.cfg
        tagged = quality.tag_rows(ingest.stage_file_rows(self.landed, batch, cfg), cfg)
        lines_path = f"{self.lines_dir}/batch_id={batch_id}"
        # Every output of a batch is written once; a replay of the batch (same
        # input files) reuses what a previous attempt completed.
        if not self.fs.exists(f"{lines_path}/_SUCCESS"):
            tagged.drop("cell_count", "header_len").write.mode("overwrite").parquet(lines_path)
        lines = self.spark.read.parquet(lines_path)

        self._merge_first(lines, batch_id)
        self._write_counts(lines, batch_id)
        if self.warehouse is not None:
            merged = self.spark.read.schema(FIRST_SCHEMA).parquet(f"{self.first_dir}/batch_id={batch_id}")
            self._upsert(merged.filter(F.col("since") == batch_id), batch_id)

    def _merge_first(self, lines: DataFrame, batch_id: int) -> None:
        """Merge the batch's first occurrences with the earlier ones of the months it touches."""
        months_path = f"{self.months_dir}/batch_id={batch_id}"
        if self.fs.exists(f"{months_path}/_SUCCESS"):
            return
        months = quality.valid_rows(lines).select("date").distinct()
        old = self.first_state(batch_id).join(F.broadcast(months), "date", "left_semi")
        line = ["kept_file", "kept_row_num", "item_desc", "item_index"]
        new = quality.first_occurrences(lines, self.cfg).withColumn("since", F.lit(batch_id).cast("bigint"))
        merged = (old.select("date", "item_id", F.struct(*line, "since").alias("old"))
                  .join(new.select("date", "item_id", F.struct(*line, "since").alias("new")), ["date", "item_id"], "full")
                  .select("date", "item_id", F.least("old", "new").alias("first")))
        (merged.select("date", "item_id", "first.*", F.lit(batch_id).cast("bigint").alias("version"))
         .write.mode("overwrite").parquet(f"{self.first_dir}/batch_id={batch_id}"))
        owners = months.withColumn("version", F.lit(batch_id).cast("bigint"))
        if latest := self._latest(self.months_dir, batch_id):
            owners = self.spark.read.parquet(latest).join(months, "date", "left_anti").unionByName(owners)
        owners.coalesce(1).write.mode("overwrite").parquet(months_path)

    def _write_counts(self, lines: DataFrame, batch_id: int) -> None:
        """Running counts: the previous snapshot plus this batch; '#valid' and
        '#keys' carry the totals that give the duplicate count."""
        if self.fs.exists(f"{self.counts_dir}/batch_id={batch_id}/_SUCCESS"):
            return
        batch_counts = lines.groupBy(F.coalesce("reason", F.lit("#valid")).alias("reason")).agg(
            F.count(F.lit(1)).alias("rows"))
        prev = self._latest(self.counts_dir, batch_id)
        base = (self.spark.read.parquet(prev).filter(
            (F.col("reason") != DUPLICATE_REASON) & (F.col("reason") != "#keys"))
            if prev else self.spark.createDataFrame([], "reason string, rows bigint"))
        running = base.unionByName(batch_counts).groupBy("reason").agg(F.sum("rows").cast("bigint").alias("rows"))
        keys = self.first_state(batch_id + 1).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("#keys").alias("reason"), "rows")
        totals = running.unionByName(keys)
        valid = F.sum(F.when(F.col("reason") == "#valid", F.col("rows")).otherwise(0))
        nkeys = F.sum(F.when(F.col("reason") == "#keys", F.col("rows")).otherwise(0))
        dups = totals.agg((valid - nkeys).cast("bigint").alias("rows")).select(
            F.lit(DUPLICATE_REASON).alias("reason"), "rows")
        (totals.unionByName(dups).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.counts_dir}/batch_id={batch_id}"))

    def _upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Upsert keys whose kept line changed: the entity rows of their items
        (description of each item's latest month so far), then measurements.

        The latest month per item is kept in its own small state, merged with
        the changed keys, so no micro-batch rescans the key state.
        """
        if changed.isEmpty():
            return
        staged = f"{self.state}/items_staged/batch_id={batch_id}"
        if not self.fs.exists(f"{staged}/_SUCCESS"):
            cand = changed.select("item_id", "date", F.lit(1).alias("prio"), "item_desc")
            current = (self.fs.read_marker(f"{self.state}/items_current")
                       if self.fs.exists(f"{self.state}/items_current") else None)
            if current is not None:
                old = self.spark.read.parquet(current).select(
                    "item_id", "date", F.lit(0).alias("prio"), "item_desc")
                cand = old.unionByName(cand)
            latest = cand.groupBy("item_id").agg(F.max(F.struct("date", "prio", "item_desc")).alias("m"))
            latest.select("item_id", "m.date", "m.item_desc").write.mode("overwrite").parquet(staged)
        items = self.spark.read.parquet(staged)
        self.fs.write_marker(f"{self.state}/items_current", staged)
        touched = items.join(changed.select("item_id").distinct(), "item_id", "left_semi")
        entities = W.conform_entities(touched, self.warehouse.model)
        measurements = W.batch_measurements(quality.clean_rows(changed, self.cfg), self.warehouse.model)
        self.warehouse.load(entities, measurements)

    # -- running the stream --------------------------------------------------------

    def _writer(self, source_dir: str, checkpoint_dir: str, files_per_batch: int):
        stream = (self.spark.readStream.schema(FILE_ROWS_SCHEMA)
                  .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint_dir))

    def start(self, source_dir: str, checkpoint_dir: str, interval: str = "1 minute",
              files_per_batch: int = 100):
        """Run continuously, one micro-batch per interval; returns the StreamingQuery."""
        return (self._writer(source_dir, checkpoint_dir, files_per_batch)
                .trigger(processingTime=interval).start())

    def run_available(self, source_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
        """Consume every file now in `source_dir`, then stop; resumes from the checkpoint."""
        query = self._writer(source_dir, checkpoint_dir, files_per_batch).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
