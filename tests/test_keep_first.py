"""The lines of a long file are dealt to several tasks before each task sorts its own."""

import re

from pyspark.sql import functions as F

from feedsmith.operators import quality

COLUMNS = ("source_file string, row_num bigint, date bigint, item_id string, item_desc string, item_index double, "
           "reason string")


def test_lines_are_dealt_out_before_they_are_sorted(spark):
    rows = [("b.csv", 1, 202401, "1", "TEA", 2.0, None), ("a.csv", 7, 202401, "1", "TEA", 3.0, None),
            ("a.csv", 2, 202401, "1", "TEA", 0.0, "Invalid index value"), ("b.csv", 2, 202402, "1", "TEA", 4.0, None)]
    first = quality.first_occurrences(spark.createDataFrame(rows, COLUMNS).coalesce(1))
    assert {(r.date, r.kept_file, r.kept_row_num, r.item_index) for r in first.collect()} == {
        (202401, "a.csv", 7, 3.0), (202402, "b.csv", 2, 4.0)}

    steps = re.findall(r"\b(Exchange|Sort) ", spark.createDataFrame(rows, COLUMNS).coalesce(1).transform(
        quality.first_occurrences)._jdf.queryExecution().executedPlan().toString())
    assert steps[-1] == "Exchange"  # the plan is printed from the result down to the input


def test_many_tasks_sort_the_lines_even_of_a_single_key(spark):
    """Their number holds where the session has few shuffle partitions, so that none gets a large part of the lines."""
    lines = spark.range(20_000).select(
        F.lit("a.csv").alias("source_file"), F.col("id").alias("row_num"), (202401 + F.col("id") % 2).alias("date"),
        F.when(F.col("id") % 2 == 0, "tea").otherwise(F.col("id").cast("string")).alias("item_id"), F.lit("TEA").alias("item_desc"),
        F.lit(1.0).alias("item_index"), F.lit(None).cast("string").alias("reason"))
    first = quality.first_occurrences(lines)
    tasks = first.groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 10_001
    assert len(tasks) == quality.PARTS > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert first.where("item_id = 'tea'").first().kept_row_num == 0
