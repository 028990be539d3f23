"""Report sinks: quarantine and file errors as JSON Lines, one folder per run.

Reports are written only when they have rows.  Null fields are kept, since
they are often what explains a rejection.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d_%H%M%S")


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_quarantine(quarantine: DataFrame, output_dir: str, stamp: str,
                     value_columns: tuple[str, ...], rows: int | None = None) -> str | None:
    """Write `{row: {...}, reason}` records; returns the folder, or None when empty.

    `rows`, when the caller already knows the count, saves the emptiness check.
    """
    if rows == 0 or (rows is None and quarantine.isEmpty()):
        return None
    path = f"{output_dir.rstrip('/')}/validation_problems_{stamp}"
    row = F.struct("source_file", "row_num", *value_columns).alias("row")
    write_json_lines(quarantine.select(row, "reason"), path)
    return path


def write_file_errors(errors: DataFrame, output_dir: str, stamp: str, rows: int | None = None) -> str | None:
    """Write `{path, error}` records; returns the folder, or None when empty."""
    if rows == 0 or (rows is None and errors.isEmpty()):
        return None
    path = f"{output_dir.rstrip('/')}/file_errors_{stamp}"
    write_json_lines(errors.select(F.col("source_file").alias("path"), "error"), path)
    return path
