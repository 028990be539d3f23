"""Documents of flat token files: fixed-width ids without an index, each document closed by a separator id.

Files are cut into blocks.  Every block is searched for separators at once, and
reports where its documents end; a running count and a running last end over the
blocks of a file (a prefix scan over one short row for each block) then give the
number and start of documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored
from feedsmith.llm.words import binary_column
from feedsmith.session import ship_package

BLOCK_BYTES = 4 << 20


def read_token_files(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, block, tokens): the files at `path` in blocks; `block_bytes` must hold whole ids.

    Spark reads a file as one value, so a single file may have 2 GB at most.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    count = F.ceil(F.length("content") / block_bytes).cast("int")
    blocks = files.where("length > 0").select(
        F.col("path").alias("file"), "content", F.explode(F.sequence(F.lit(0), count - 1)).alias("block"))
    return blocks.select("file", F.col("block").cast("long"),
                         F.substring("content", F.col("block") * block_bytes + 1, F.lit(block_bytes)).alias("tokens"))


def count_tokens(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """(file, document, first_token, n_tokens, closed): the documents of each file in order.

    `n_tokens` leaves out the separator; documents may be empty.  Tokens after a file's
    last separator form a document that is not `closed`.  Blocks are whole ids of
    `id_bytes` little-endian bytes; missing or null blocks count as empty.  Other columns
    are ignored, and no blocks give no documents.
    """
    ship_package(blocks.sparkSession)
    kind = np.dtype(f"<u{id_bytes}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(t.as_buffer() if t.is_valid else b"", dtype=kind) for t in batch.column(2)]
            ends = [np.flatnonzero(t == separator).astype(np.int32) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(t) for t in tokens], pa.int64()),
                 pa.array([len(e) for e in ends], pa.int64()),
                 pa.array([int(e[-1]) if len(e) else None for e in ends], pa.int64()), binary_column(ends)],
                ["file", "block", "n", "n_ends", "last_end", "ends"])

    found = stored(blocks.select("file", "block", "tokens").mapInArrow(
        search, "file string, block long, n long, n_ends long, last_end long, ends binary"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (found.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("last_end", F.col("offset") + F.col("last_end"))
              .withColumn("start", F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)))
              .withColumn("document", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
              .withColumn("is_last", F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.frombuffer(row["ends"], dtype=np.int32) + row["offset"]
                starts = np.r_[row["start"], ends + 1].astype(np.int64)
                rest = row["offset"] + row["n"] - starts[-1] if row["is_last"] else 0
                lengths = np.r_[ends - starts[:-1], [rest] if rest else []].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(lengths), pa.string()),
                     pa.array(row["document"] + np.arange(len(lengths))), pa.array(starts[: len(lengths)]),
                     pa.array(lengths), pa.array(np.arange(len(lengths)) < len(ends))],
                    ["file", "document", "first_token", "n_tokens", "closed"])

    return placed.select("file", "n", "ends", "offset", "start", "document", "is_last").mapInArrow(
        documents, "file string, document long, first_token long, n_tokens long, closed boolean")
