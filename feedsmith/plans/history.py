"""What happened to the feed's values over time, and what old warehouse copies may go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.functions.values import yyyymm_to_date
from feedsmith.operators.quality import valid_rows
from feedsmith.plans.processing import FeedRun


def value_periods(values: DataFrame) -> DataFrame:
    """When each value of a (date, item_id) held, from valid rows with file_id, row_num and modified_at.

    Files of one moment form a delivery, whose value is that of its first row by file, then
    line.  A delivery that repeats the value before it adds nothing.  Rows are reduced to one
    per key and delivery before they are put in order, so a busy key stays small.
    """
    deliveries = values.groupBy("date", "item_id", "modified_at").agg(
        F.min(F.struct("file_id", "row_num", "item_index")).alias("first"))
    by_time = Window.partitionBy("date", "item_id").orderBy("modified_at")
    changes = (deliveries.select("date", "item_id", F.col("modified_at").alias("valid_from"), "first.item_index",
                                 F.row_number().over(by_time).alias("n"),
                                 F.lag("first.item_index").over(by_time).alias("before"))
               .where((F.col("n") == 1) | ~F.col("item_index").eqNullSafe(F.col("before"))))
    in_order = Window.partitionBy("date", "item_id").orderBy("n")
    return changes.select("date", "item_id", F.row_number().over(in_order).alias("revision"), "item_index", "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which index value was published for each month and item, from which delivery until which."""
    run = FeedRun(spark, tables_dir)
    times = run.tables.landed_files.select("file_id", "modified_at")
    values = valid_rows(run.tagged).select("file_id", "row_num", "date", "item_id", "item_index").join(times, "file_id")
    return value_periods(values).withColumn("date", yyyymm_to_date(F.col("date")))


def removable_copies(copies: DataFrame) -> DataFrame:
    """Entity versions that a newer complete one replaces, and load copies already taken into a version.

    A table without a complete version keeps all its copies.  Nothing is removed here.
    """
    current = copies.where("kind = 'version' and complete").groupBy("table_path").agg(
        F.max("version_num").alias("current"))
    reason = (F.when(F.expr("kind = 'version' and table_role = 'entity' and version_num < current"), "superseded version")
              .when(F.expr("kind = 'load' and applied_version <= current"), "applied load"))
    return (copies.join(current, "table_path").withColumn("reason", reason).where("reason is not null")
            .select("copy_id", "table_path", "path", "size_bytes", "reason"))


def vacuum_warehouse_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse copies that a maintenance job may remove, and why."""
    return removable_copies(spark.read.parquet(f"{tables_dir.rstrip('/')}/warehouse_copies.parquet"))
