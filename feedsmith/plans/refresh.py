"""The whole refresh: catalog, process, load, then record what was taken.

Stages run in order and a failed stage raises, so later stages never run:
in particular the ledger changes only after the load has succeeded, and a
rerun after a failure offers the same files again.  Every landed data file
is re-read in full on each run; the warehouse upsert makes that idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedsmith.config import DEFAULT_LINKS, DEFAULT_PROCESSOR, LinkConfig, ProcessorConfig
from feedsmith.operators import warehouse as W
from feedsmith.plans.cataloging import CatalogResult, catalog_job
from feedsmith.plans.processing import ProcessResult, process_landed_files_job
from feedsmith.plans.warehouse import IndexWarehouse, LoadReport
from feedsmith.session import new_work_dir
from feedsmith.sources.storage import Storage

LEDGER_SCHEMA = "file_name string, archive_name string, recorded_at timestamp"


@dataclass
class RefreshResult:
    catalog: CatalogResult
    processing: ProcessResult
    load: LoadReport
    ledger_appended: int


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    if not Storage(spark).exists(ledger_dir):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def refresh_release(spark: SparkSession, tables_dir: str, warehouse: IndexWarehouse, ledger_dir: str,
                    output_dir: str, links: LinkConfig = DEFAULT_LINKS,
                    processor: ProcessorConfig = DEFAULT_PROCESSOR) -> RefreshResult:
    """Catalog links, process every landed file, load the tables, append the ledger."""
    ledger = read_ledger(spark, ledger_dir)
    catalog = catalog_job(spark, tables_dir, f"{output_dir}/catalog", links, ledger=ledger)
    processed = process_landed_files_job(spark, tables_dir, f"{output_dir}/processing", processor)
    model = warehouse.model
    report = warehouse.load(W.batch_entities(processed.clean, model), W.batch_measurements(processed.clean, model))
    additions = catalog.ledger_additions.select("file_name", "archive_name", "recorded_at")
    staged = f"{output_dir}/ledger_additions"
    additions.write.mode("errorifexists").parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(ledger_dir)
    return RefreshResult(catalog, processed, report, appended.count())


def refresh_release_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refresh against a fresh warehouse and ledger seeded from the tables."""
    from feedsmith.plans.loading import Batch

    work = new_work_dir(spark, "refresh")
    ledger_dir = f"{work}/ledger"
    Batch(spark, tables_dir).tables.file_ledger.select("file_name", "archive_name", "recorded_at").write.parquet(
        ledger_dir)
    wh = Batch(spark, tables_dir).warehouse()
    refresh_release(spark, tables_dir, wh, ledger_dir, f"{work}/run")
    return wh.measurements()
