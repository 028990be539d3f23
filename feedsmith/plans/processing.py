"""The processing stage: landed files -> clean rows, quarantine, errors, summary.

`FeedRun` wires the ingest and quality operators over one tables directory;
each property is a lazy DataFrame.  `process_landed_files` is the whole job: it
stages and tags every line once, writes that table to the shared work folder
(so clean rows, quarantine and summary come from one reading of the input and
a lost executor recomputes from the written table, not from the raw lines),
then writes the reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_PROCESSOR, ProcessorConfig, Rule
from feedsmith.functions.values import has_edge_white_space
from feedsmith.operators import ingest, profiling, quality
from feedsmith.session import new_work_dir
from feedsmith.sources import landing
from feedsmith.sources.sinks import run_stamp, write_file_errors, write_quarantine
from feedsmith.sources.tables import FeedTables


class FeedRun:
    """Lazy stage DataFrames of one processing run."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: ProcessorConfig = DEFAULT_PROCESSOR,
                 tagged: DataFrame | None = None, first: DataFrame | None = None, materialize: bool = False):
        """`tagged` and `first` reuse tables a job already wrote; `materialize`
        writes the tagged lines once to the shared work folder, for queries
        that read them several times."""
        self.spark = spark
        self.tables = FeedTables(spark, tables_dir)
        self.cfg = cfg
        self._tagged = tagged
        self._first = first
        self._materialize = materialize

    @cached_property
    def files(self) -> DataFrame:
        return ingest.discover_data_files(self.tables.landed_files, self.cfg)

    @cached_property
    def headers(self) -> DataFrame:
        return ingest.map_file_headers(self.tables.landed_files, self.cfg)

    @cached_property
    def errors(self) -> DataFrame:
        return ingest.file_errors(self.tables.landed_files, self.cfg)

    @cached_property
    def staged(self) -> DataFrame:
        return ingest.stage_file_rows(self.tables.landed_files, self.tables.file_rows, self.cfg)

    @cached_property
    def tagged(self) -> DataFrame:
        if self._tagged is not None:
            return self._tagged
        tagged = quality.tag_rows(self.staged, self.cfg)
        if not self._materialize:
            return tagged
        path = new_work_dir(self.spark, "tagged-lines")
        tagged.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def first(self) -> DataFrame:
        if self._first is not None:
            return self._first
        return quality.first_occurrences(self.tagged, self.cfg)

    @cached_property
    def clean(self) -> DataFrame:
        return quality.clean_rows(self.first, self.cfg)

    @cached_property
    def duplicates(self) -> DataFrame:
        return quality.duplicate_rows(self.tagged, self.first, self.cfg)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_rows(self.tagged, self.duplicates, self.cfg)

    @cached_property
    def summary(self) -> DataFrame:
        return quality.processing_summary(self.files, self.errors, self.tagged, self.first)


@dataclass
class ProcessResult:
    clean: DataFrame
    quarantine: DataFrame
    errors: DataFrame
    summary: DataFrame
    quarantine_path: str | None
    errors_path: str | None
    lines_path: str


def process_landed_files_job(spark: SparkSession, tables_dir: str, output_dir: str,
                             cfg: ProcessorConfig = DEFAULT_PROCESSOR,
                             archive_errors: DataFrame | None = None) -> ProcessResult:
    """Read all landed data files, standardize, validate, deduplicate, report.

    The lines are read and tagged once and written; the first occurrence of
    each key is aggregated once and written; the summary, clean rows,
    quarantine and file errors are all derived from those two tables.
    `archive_errors` (source_file, kind, error) joins the report of file errors.
    Raises when no data file exists; bad files and bad lines never stop it.
    """
    out = output_dir.rstrip("/")
    run = FeedRun(spark, tables_dir, cfg)
    ingest.require_data_files(run.files)
    run.tagged.write.mode("errorifexists").parquet(f"{out}/tagged_lines")
    tagged = spark.read.parquet(f"{out}/tagged_lines")
    quality.first_occurrences(tagged, cfg).write.mode("errorifexists").parquet(f"{out}/first_occurrences")
    done = FeedRun(spark, tables_dir, cfg, tagged=tagged, first=spark.read.parquet(f"{out}/first_occurrences"))
    summary = spark.createDataFrame([done.summary.first()], done.summary.schema)
    counts = summary.first()
    stamp = run_stamp()
    summary.write.mode("errorifexists").json(f"{out}/processing_summary_{stamp}")
    q_path = write_quarantine(done.quarantine, out, stamp, cfg.value_columns, counts["rows_quarantined"])
    errors = done.errors if archive_errors is None else done.errors.unionByName(archive_errors)
    e_path = write_file_errors(errors, out, stamp, counts["files_failed"] if archive_errors is None else None)
    return ProcessResult(done.clean, done.quarantine, errors, summary, q_path, e_path, f"{out}/tagged_lines")


def process_raw_files_job(files: DataFrame, output_dir: str, cfg: ProcessorConfig = DEFAULT_PROCESSOR,
                          encoding: str = landing.DEFAULT_ENCODING) -> ProcessResult:
    """From real files (path, content, modified_at) to clean rows and reports.

    The files are decoded once into the landed tables, written below
    `output_dir`, and processed from there.  Archives that cannot be opened and
    damaged members are file errors; everything else counts fully.
    """
    spark = files.sparkSession
    out = output_dir.rstrip("/")
    landing.decode_files(files, encoding).write.mode("errorifexists").parquet(f"{out}/decoded")
    landed, lines = landing.landed_tables(spark.read.parquet(f"{out}/decoded"))
    landed.write.mode("errorifexists").parquet(f"{out}/landed_files.parquet")
    lines.write.mode("errorifexists").parquet(f"{out}/file_rows.parquet")
    unopened = spark.read.parquet(f"{out}/landed_files.parquet").where(
        F.col("error").isNotNull() & F.lower("path").endswith(".zip"))
    return process_landed_files_job(spark, out, out, cfg, unopened.select(
        F.col("path").alias("source_file"), F.lit("unreadable").alias("kind"), "error"))


CLEAN_COLUMNS = ["date", "item_id", "item_desc", "item_index", "source_file", "row_num"]


# -- query functions: (spark, tables_dir) -> DataFrame -------------------------

def discover_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files to ingest; fails when there are none."""
    return ingest.require_data_files(FeedRun(spark, tables_dir).files)


def map_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell positions of the mapped columns and the missing ones, per data file with a header."""
    h = FeedRun(spark, tables_dir).headers
    return h.select("file_id", "path", "date_pos", "item_id_pos", "item_desc_pos", "item_index_pos", "missing")


def file_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that cannot be ingested; written as JSON lines when there are any."""
    errors = FeedRun(spark, tables_dir).errors
    write_file_errors(errors, new_work_dir(spark, "file-errors"), run_stamp())
    return errors


def stage_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed standardized rows, one per line of every readable data file."""
    return FeedRun(spark, tables_dir).staged.select(*ingest.staged_columns())


def malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose cell count differs from their header, quarantined as malformed."""
    return ingest.malformed_rows(FeedRun(spark, tables_dir).staged)


def validate_index_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing rule of every well-formed line (null when valid)."""
    return quality.validate_rows(FeedRun(spark, tables_dir).staged)


def rule_failure_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many well-formed lines fail each rule on its own, and how many also fail an earlier one."""
    return quality.rule_failure_matrix(FeedRun(spark, tables_dir).staged)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines repeating the key of an earlier valid line, with the line that is kept."""
    return FeedRun(spark, tables_dir, materialize=True).duplicates.select(
        "source_file", "row_num", "date", "item_id", "kept_file", "kept_row_num", "same_values")


def clean_index_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows: first valid line of each (date, item_id), the month as a date."""
    return FeedRun(spark, tables_dir).clean.select(*CLEAN_COLUMNS)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line once; written as JSON lines ({row, reason}) when any."""
    run = FeedRun(spark, tables_dir, materialize=True)
    path = new_work_dir(spark, "rejected-lines")
    run.quarantine.write.parquet(path)  # found once, for the report and the result
    rejected = spark.read.parquet(path)
    write_quarantine(rejected, new_work_dir(spark, "quarantine"), run_stamp(), run.cfg.value_columns)
    return rejected.select("source_file", "row_num", "reason", "date", "item_id", "item_desc", "item_index")


def problem_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per reason."""
    return quality.problem_counts(FeedRun(spark, tables_dir, materialize=True).quarantine)


def processing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files seen, succeeded and failed; lines read, retained and quarantined."""
    return FeedRun(spark, tables_dir, materialize=True).summary


def entry_clean_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After cleaning the feed: how many items and measurements, over what dates."""
    clean = FeedRun(spark, tables_dir).clean
    return clean.agg(
        F.count_distinct("item_id").alias("entities"),
        F.count(F.lit(1)).alias("measurements"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# Two rules added to the defaults: finite index values, and descriptions
# without surrounding white space.
EXTRA_RULES = (
    Rule("item_index", lambda c: ~(F.isnan(c) | c.isin(float("inf"), float("-inf"))), "Index not finite"),
    Rule("item_desc", lambda c: ~has_edge_white_space(c), "Description has surrounding white space"),
)


def validate_with_custom_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules are configuration: the defaults plus two more, then keep-first."""
    cfg = DEFAULT_PROCESSOR.with_rules(*EXTRA_RULES)
    run = FeedRun(spark, tables_dir, cfg, materialize=True)
    tagged = run.tagged.filter(~F.col("malformed"))
    dups = run.duplicates.select("source_file", "row_num", F.lit(True).alias("dup"))
    return (
        tagged.join(dups, ["source_file", "row_num"], "left")
        .select("source_file", "row_num",
                F.coalesce("reason", F.when(F.col("dup"), F.lit("Duplicate entries"))).alias("reason"))
    )


def process_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole processing job; reports go to a fresh folder under the shared folder."""
    result = process_landed_files_job(spark, tables_dir, new_work_dir(spark, "process"))
    return result.clean.select(*CLEAN_COLUMNS)


def process_raw_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows straight from the bytes of CSV, XLSX and ZIP files, with all reports written."""
    files = FeedTables(spark, tables_dir).read("raw_files").select("path", "content", "modified_at")
    return process_raw_files_job(files, new_work_dir(spark, "process-raw")).clean.select(*CLEAN_COLUMNS)


def approx_distinct_items_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct items per delivered month value (exact below 100)."""
    return profiling.approx_items_per_month(FeedRun(spark, tables_dir).staged)


def approx_distinct_keys_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, its line count and a sketch estimate of distinct (date, item) keys."""
    return profiling.approx_keys_per_file(FeedRun(spark, tables_dir).staged)


def cross_file_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered with different index values, and the value keep-first retains."""
    return profiling.cross_file_conflicts(FeedRun(spark, tables_dir).tagged)


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly files carrying valid rows for earlier months."""
    run = FeedRun(spark, tables_dir)
    return profiling.late_rows_by_file(run.tagged, run.tables.landed_files, run.errors)


def quarantine_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file: lines read, quarantined and duplicated, and the quarantine rate."""
    run = FeedRun(spark, tables_dir, materialize=True)
    return profiling.quarantine_rate_by_file(run.tagged, run.duplicates)
