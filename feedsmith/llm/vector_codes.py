"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so every machine and every partitioning gives the same codes.
Distances need dot products of many vectors with few entries, which a matrix product in
float64 does fastest.  Float64 is exact only below 2^53; the integers are therefore split
into limbs small enough for each product to stay below it, and the products of the limbs
are put together again as 64-bit integers.

Each round of training is one pass over the vectors.  Tasks send only the sums and counts of
their parts for each entry, so neither shuffles nor the codebooks grow with the data.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.session import ship_package

LIMB_BITS = 14
BLOCK_VALUES = 1 << 20  # components handled at once


def limb_products(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact dot products of the rows of two int64 matrices, by float64 products of limbs."""
    columns = entries.T.astype(np.float64)
    low, high = values & ((1 << LIMB_BITS) - 1), values >> LIMB_BITS
    return ((high.astype(np.float64) @ columns).astype(np.int64) << LIMB_BITS) + (low.astype(np.float64) @ columns).astype(np.int64)


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `values` the first of the nearest `entries`, and its squared distance."""
    distances = (values**2).sum(axis=1)[:, None] - 2 * limb_products(values, entries) + (entries**2).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(values)), nearest]


def largest_component(dims: int) -> int:
    """Components up to this size keep the squared distance of two vectors below 2^63."""
    return isqrt((2**63 - 1) // dims) // 2


def _integer_blocks(vectors: pa.Array, dims: int, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, values): where the usable vectors are in the column, and their components as integers."""
    size = max(1, BLOCK_VALUES // dims)
    for first in range(0, len(vectors), size):
        column = vectors.slice(first, size)
        whole = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False)
        values = column.filter(whole).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
        with np.errstate(invalid="ignore"):
            values *= scale
            usable = (np.abs(values) <= largest_component(dims)).all(axis=1)  # false for nan and infinity
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))[usable]
        yield first + rows, np.floor(values[usable]).astype(np.int64)


class Codebooks:
    """For each part of a vector its entries, as an integer array (parts, entries, components of a part)."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries = entries
        self.scale = scale

    @property
    def dims(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components as comma-joined decimals, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def train_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 8, entries: int = 16,
                    rounds: int = 6, scale: int = 4096) -> Codebooks | None:
    """Codebooks learned from every usable vector; None if there is none.

    A component x counts as floor(scale * x).  The first entries are the parts of the vectors
    with the smallest ids (of equal ids, the smallest vectors).  In each round every part joins
    its nearest entry, the first of equally near ones, and each entry becomes the floor of the
    mean of its parts; entries without parts stay.  Usable are vectors as long as that with
    the smallest id, without null, infinite or NaN components, and small enough for their
    distances to fit 64 bits (see `largest_component`).
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    def within(limit: float) -> DataFrame:
        fits = lambda x: F.coalesce(F.abs(x * scale) <= limit, F.lit(False))
        return vectors.where((F.size("vector") > 0) & F.forall("vector", fits)).orderBy("id", "vector")

    first = within(sys.float_info.max).first()
    if first is None:
        return None
    dims = len(first["vector"])
    if dims % parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} equal parts")
    seeds = within(largest_component(dims)).where(F.size("vector") == dims).limit(entries).collect()
    if not seeds:
        return None
    seeds = np.floor(np.array([row["vector"] for row in seeds]) * scale).astype(np.int64)
    books = Codebooks(np.stack(np.split(seeds, parts, axis=1)), scale)
    for _ in range(rounds):
        books = Codebooks(_moved(vectors, books), scale)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round over all vectors."""
    parts, size, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, size), dtype=np.int64)
        sums = np.zeros(books.entries.shape, dtype=np.int64)
        for batch in batches:
            for _, values in _integer_blocks(batch.column(0), books.dims, books.scale):
                for part, piece in enumerate(np.split(values, parts, axis=1)):
                    nearest, _ = nearest_entries(piece, books.entries[part])
                    counts[part] += np.bincount(nearest, minlength=size)
                    np.add.at(sums[part], nearest, piece)
        numbers = pa.array(np.arange(parts * size, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [numbers, pa.array(counts.ravel()), pa.array(list(sums.reshape(-1, width)), pa.list_(pa.int64()))],
            ["entry", "parts", "sums"])

    total = lambda column: F.sum(column.cast("decimal(38,0)"))
    found = (vectors.select("vector").mapInArrow(add_up, "entry int, parts long, sums array<long>").groupBy("entry")
             .agg(F.sum("parts").alias("parts"), F.array(*[total(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
             .where("parts > 0").collect())
    moved = books.entries.reshape(-1, width).copy()
    for row in found:
        moved[row["entry"]] = [int(value) // row["parts"] for value in row["sums"]]
    return moved.reshape(books.entries.shape)


def encode_vectors(vectors: DataFrame, books: Codebooks | None, vector_col: str, carry: Sequence[str]) -> DataFrame:
    """(row, code, error) for every row; `row` is a struct of the columns `carry`.

    `code` holds two hex digits for each part, `error` the squared distance between the
    vector and its entries, in scaled integers.  Both are null for vectors that are not
    usable (see `train_codebooks`).
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.struct(*carry).alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    nothing = rows.select("row", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if books is None:
        return nothing
    parts = len(books.entries)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.full(batch.num_rows, None, dtype=object)
            errors, coded = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=bool)
            for rows, values in _integer_blocks(batch.column(1), books.dims, books.scale):
                found = np.empty((len(rows), parts), dtype=np.uint8)
                for part, piece in enumerate(np.split(values, parts, axis=1)):
                    found[:, part], distance = nearest_entries(piece, books.entries[part])
                    errors[rows] += distance
                codes[rows], coded[rows] = [row.tobytes().hex() for row in found], True
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.string()), pa.array(errors, mask=~coded)],
                                             ["row", "code", "error"])

    return rows.mapInArrow(encode, nothing.schema)
