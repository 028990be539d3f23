"""Ingest: from landed files and their lines to typed, standardized rows.

Files are described by `landed_files` (one row per loose file or ZIP member,
with the header of each readable data file) and their data lines by
`file_rows` (cells in header order).  Headers are resolved once per file into
cell positions, and every line is then typed in one pass over `file_rows`,
joined to the small per-file position table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_PROCESSOR, ProcessorConfig
from feedsmith.functions.values import parse_cell


def _has_data_suffix(file_name: Column, cfg: ProcessorConfig) -> Column:
    name = F.lower(file_name)
    out = F.lit(False)
    for ext in cfg.extensions:
        out = out | name.endswith(ext.lower())
    return out


def data_files(landed: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Loose files and archive members whose name ends with a data suffix, any case."""
    return landed.filter(_has_data_suffix(F.col("file_name"), cfg))


def discover_data_files(landed: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """The data files the ingest stage must read, with their format."""
    return data_files(landed, cfg).select(
        "file_id",
        "path",
        "file_name",
        F.lower(F.substring_index("file_name", ".", -1)).alias("extension"),
        F.col("archive_path").isNotNull().alias("in_archive"),
    )


def require_data_files(files: DataFrame) -> DataFrame:
    """Fail the job when there is nothing to ingest."""
    if files.isEmpty():
        raise ValueError("No valid data files found")
    return files


def _last_position(lower_header: Column, name: str) -> Column:
    """1-based position of the last header equal to `name` (lower-case), or null."""
    rev = F.array_position(F.reverse(lower_header), F.lit(name.lower()))
    return F.when(rev > 0, (F.size(lower_header) - rev + 1).cast("int"))


def map_file_headers(landed: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Cell positions of the mapped columns for each data file with a header.

    Header names match ignoring case but not surrounding white space; when a
    name occurs several times the last position wins.  `missing` lists the
    absent required source names in mapping order.
    """
    lower = F.transform("header", lambda h: F.lower(h))
    files = data_files(landed, cfg).filter(F.col("header").isNotNull())
    positions = [_last_position(lower, m.source).alias(f"{m.target}_pos") for m in cfg.mapping]
    mapped = files.select("file_id", "path", F.size("header").alias("header_len"), *positions)
    missing = F.filter(
        F.array(*[F.when(F.col(f"{m.target}_pos").isNull(), F.lit(m.source.upper())) for m in cfg.required]),
        lambda x: x.isNotNull(),
    )
    return mapped.withColumn("missing", missing)


def file_errors(landed: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Data files that cannot be ingested, with a message; the others still load.

    Where `landed` has an `error` column, as decoded folders do, it gives the reason.
    """
    files = data_files(landed, cfg)
    reason = F.lit("no header row")
    if "error" in landed.columns:
        reason = F.coalesce("error", reason)
    unreadable = files.filter(F.col("header").isNull()).select(
        F.col("path").alias("source_file"),
        F.lit("unreadable").alias("kind"),
        F.concat(F.lit("File could not be read: "), reason).alias("error"),
    )
    quoted = F.transform("missing", lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    incomplete = map_file_headers(landed, cfg).filter(F.size("missing") > 0).select(
        F.col("path").alias("source_file"),
        F.lit("missing_columns").alias("kind"),
        F.concat(F.lit("Missing required columns: ["), F.array_join(quoted, ", "), F.lit("]")).alias("error"),
    )
    return unreadable.unionByName(incomplete)


def readable_files(landed: DataFrame, cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Position table of the files that pass the header checks."""
    return map_file_headers(landed, cfg).filter(F.size("missing") == 0).drop("missing")


def stage_file_rows(landed: DataFrame, file_rows: DataFrame,
                    cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> DataFrame:
    """Typed standardized rows, one per line of every readable data file.

    A line whose cell count differs from its header length is `malformed` and
    carries null values.  Text columns keep the cell unchanged; numbers that do
    not parse become null.  The small position table is broadcast when its
    size allows, so the large line table is never shuffled here.
    """
    files = readable_files(landed, cfg).withColumnRenamed("path", "source_file")
    lines = file_rows.select("file_id", "row_num", "cells").join(files, "file_id")
    malformed = F.size("cells") != F.col("header_len")
    values = [
        F.when(~malformed, parse_cell(F.try_element_at("cells", F.col(f"{m.target}_pos")), m.dtype))
        .cast(m.dtype).alias(m.target)
        for m in cfg.mapping
    ]
    return lines.select(
        "file_id", "source_file", "row_num", *values,
        malformed.alias("malformed"),
        F.size("cells").cast("int").alias("cell_count"),
        F.col("header_len").cast("int").alias("header_len"),
    )


def staged_columns(cfg: ProcessorConfig = DEFAULT_PROCESSOR) -> list[str]:
    return ["source_file", "row_num", *cfg.value_columns, "malformed"]


def malformed_rows(staged: DataFrame) -> DataFrame:
    """Lines whose cell count differs from their file's header length."""
    return staged.filter("malformed").select(
        "source_file",
        "row_num",
        F.col("header_len").alias("expected"),
        F.col("cell_count").alias("actual"),
        F.lit("Malformed row").alias("reason"),
    )
