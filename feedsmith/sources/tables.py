"""Readers for the feed's tables.

A tables directory holds one Parquet dataset per table, named `<table>.parquet`:

- release_pages (page_id, url, fetched_at, html): stored web pages.
- landed_files (file_id, path, file_name, archive_path, member_pos,
  size_bytes, modified_at, header): loose files and ZIP members on disk, with
  the header row of each readable data file.
- file_rows (file_id, row_num, cells): data lines of the landed files.
- file_ledger (file_name, archive_name, recorded_at): names already taken.
- stored_items (item_id, item_desc) and stored_index (date, item_id,
  item_index): the current entity and measurement tables.

Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "release_pages",
    "landed_files",
    "file_rows",
    "file_ledger",
    "stored_items",
    "stored_index",
)


class FeedTables:
    """Lazy access to the tables of one feed directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def release_pages(self) -> DataFrame:
        return self.read("release_pages")

    @property
    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    @property
    def file_rows(self) -> DataFrame:
        return self.read("file_rows")

    @property
    def file_ledger(self) -> DataFrame:
        return self.read("file_ledger")

    @property
    def stored_items(self) -> DataFrame:
        return self.read("stored_items")

    @property
    def stored_index(self) -> DataFrame:
        return self.read("stored_index")
