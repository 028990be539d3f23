"""Profiling of a feed: distinct-count estimates, revisions across files,
late rows and bad deliveries.  All are grouped aggregations with map-side
combining, so one hot file or key stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.periods import is_monthly_key, period_key

# Relative standard deviation of the HyperLogLog++ sketches; estimates stay
# well inside 5% of the exact count.
SKETCH_RSD = 0.01
# Groups whose count is below this are counted exactly.
EXACT_BELOW = 100


def approx_distinct(df: DataFrame, group: list[str], value: Column, name: str,
                    rsd: float = SKETCH_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per group, its `rows` and a sketch estimate of distinct `value`s, exact for small groups.

    One sketch aggregation covers every group.  Groups whose estimate is below
    twice `exact_below` (far above the sketch error there) are counted again
    exactly; only their rows take part in that second, small aggregation.
    """
    keyed = df.select(*group, value.alias("_v"))
    est = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("_v", rsd).alias("_approx"))
    small = est.filter(F.col("_approx") < 2 * exact_below).select(*group)
    exact = (keyed.join(small, group, "left_semi").distinct()
             .groupBy(*group).agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, group, "left").select(
        *group, "rows", F.coalesce("_exact", "_approx").cast("bigint").alias(name))


def approx_items_per_month(staged: DataFrame) -> DataFrame:
    rows = staged.filter(F.col("date").isNotNull() & F.col("item_id").isNotNull())
    return approx_distinct(rows, ["date"], F.col("item_id"), "approx_items").drop("rows")


def approx_keys_per_file(staged: DataFrame) -> DataFrame:
    rows = staged.filter(F.col("date").isNotNull() & F.col("item_id").isNotNull())
    return approx_distinct(rows, ["source_file"], F.struct("date", "item_id"), "approx_keys")


def cross_file_conflicts(tagged: DataFrame) -> DataFrame:
    """Keys of valid rows delivered with at least two distinct index values."""
    valid = tagged.filter(F.col("reason").isNull())
    not_nan = F.when(~F.isnan("item_index"), F.col("item_index"))
    grouped = valid.groupBy("date", "item_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("item_index").alias("distinct_values"),
        F.min(not_nan).alias("min_index"),
        F.max(not_nan).alias("max_index"),
        F.min(F.struct("source_file", "row_num", "item_index")).alias("kept"),
    )
    return grouped.filter(F.col("distinct_values") >= 2).select(
        "date", "item_id", "files", "occurrences", "distinct_values", "min_index", "max_index",
        F.col("kept.item_index").alias("kept_index"))


def late_rows_by_file(tagged: DataFrame, landed: DataFrame, errors: DataFrame) -> DataFrame:
    """Monthly files carrying valid rows for months before their own."""
    key = period_key(F.col("file_name"))
    monthly = (landed.select("file_id", "path", key.alias("period_key"))
               .filter(is_monthly_key(F.col("period_key")))
               .join(errors.select(F.col("source_file").alias("path")), "path", "left_anti")
               .select("file_id", "period_key", F.col("period_key").cast("bigint").alias("_month")))
    valid = tagged.filter(F.col("reason").isNull()).select("file_id", "source_file", "date")
    per_file = valid.join(monthly, "file_id").groupBy("source_file", "period_key").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.col("date") < F.col("_month")).alias("late_rows"),
        F.min("date").alias("earliest_date"))
    return per_file.filter(F.col("late_rows") > 0)


def quarantine_rate_by_file(tagged: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Per file: lines read, quarantined (duplicates included) and duplicated."""
    lines = tagged.select("source_file", F.lit(1).alias("r"),
                          F.col("reason").isNotNull().cast("int").alias("q"), F.lit(0).alias("d"))
    dups = duplicates.select("source_file", F.lit(0).alias("r"), F.lit(1).alias("q"), F.lit(1).alias("d"))
    per_file = lines.unionByName(dups).groupBy("source_file").agg(
        F.sum("r").cast("bigint").alias("rows_read"),
        F.sum("q").cast("bigint").alias("rows_quarantined"),
        F.sum("d").cast("bigint").alias("rows_duplicate"))
    return per_file.filter(F.col("rows_read") > 0).select(
        "source_file", "rows_read", "rows_quarantined", "rows_duplicate",
        (F.col("rows_quarantined") / F.col("rows_read")).alias("quarantine_rate"))

