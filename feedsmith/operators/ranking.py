"""Dense global numbering without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[str], name: str = "pos") -> DataFrame:
    """Number rows 1..n in `order` (unique), spread over range partitions.

    Rows are range-partitioned and numbered within each partition; the small
    table of per-partition counts (one row per partition) turns into offsets.
    """
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce("_off", F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_off"))
