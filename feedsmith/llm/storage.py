"""Intermediate tables written to the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedsmith.session import new_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet under the shared folder and read it back."""
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
