"""Shards of near-equal size whose documents are alike: a k-d tree over document metadata.

Starting from all documents, a part is split along the dimension in which it is
widest, at the weighted median of document sizes, until every part is one shard.
Medians are found by histograms: one aggregation counts bytes in a fixed number of
bins for all parts at once, and the bin holding a median is divided again.  Only
these counts reach the driver, never documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored

ROW_OVERHEAD = 16  # bytes a document takes besides its text
BINS = 512
TOLERANCE = 0.005  # of a shard's size, by which a cut may miss the median to keep equal texts together
DIMENSION_BITS, TEXT_BITS, ROW_BITS = 22, 20, 21  # of a row's place along a dimension


@dataclass
class Part:
    """A node of the tree: `shards` leaves from number `first` on."""

    first: int
    shards: int


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                  class_col: str = "lang") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of `docs`.

    A row's size is the UTF-8 length of its text plus ROW_OVERHEAD.  Dimensions are the
    text's length, its bytes per character and the value of `class_col`; where copies of a text
    have several values, one of them counts for all.  Equal texts thus share a place in every
    dimension, so they stay in one shard unless together they are too heavy for near-equal sizes.  `slot` numbers a shard's rows from 0.

    Null text counts as empty with a null checksum of 0; null ids and classes, repeated
    rows and ties are allowed.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (size + ROW_OVERHEAD).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(F.log2(size + 1.0).alias("length"),
                 (size / F.greatest(F.char_length(text), F.lit(1))).alias("density"),
                 (F.pmod(F.xxhash64(F.col(class_col)), F.lit(1 << 20)) / (1 << 20)).alias("kind")).alias("at"),
        F.xxhash64(text).alias("text_id"),
        F.pmod(F.xxhash64(text), F.lit(1 << TEXT_BITS)).alias("text_key"),
        F.pmod(F.xxhash64(F.col(id_col), F.monotonically_increasing_id()), F.lit(1 << ROW_BITS)).alias("row_key"))
    rows = stored(_one_kind_for_copies(stored(rows, "shard-rows")).withColumn("part", F.lit(0)), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return _numbered(rows)
    parts = [Part(0, shards)]
    scale = _ranges(rows)[0]
    while any(p.shards > 1 for p in parts):
        split = [p for p in parts if p.shards > 1]
        places = _places(rows, [p.first for p in split], scale)
        cuts = _cuts(places, {p.first: (p.shards // 2) / p.shards for p in split}, TOLERANCE * total / shards)
        rows = stored(_divided(places, rows, split, cuts), "shard-rows")
        parts = [q for p in parts for q in (
            [Part(p.first, p.shards // 2), Part(p.first + p.shards // 2, p.shards - p.shards // 2)]
            if p.shards > 1 else [p])]
    return _numbered(rows)


def _one_kind_for_copies(rows: DataFrame) -> DataFrame:
    """Give the copies of a text the smallest of their kinds."""
    kinds = rows.groupBy("text_id").agg(F.min("at.kind").alias("kind"), F.max("at.kind").alias("highest"))
    rows = rows.join(kinds.where("kind < highest").drop("highest"), "text_id", "left")
    return rows.withColumn("at", F.col("at").withField("kind", F.coalesce("kind", "at.kind"))).drop("kind", "text_id")


DIMENSIONS = ["length", "density", "kind"]


def _ranges(rows: DataFrame) -> dict[int, dict[str, tuple[float, float]]]:
    """Lowest and highest value of each dimension, by part."""
    found = rows.groupBy("part").agg(*[f(f"at.{d}").alias(f"{f.__name__}_{d}") for d in DIMENSIONS for f in (F.min, F.max)])
    return {r["part"]: {d: (r[f"min_{d}"], r[f"max_{d}"]) for d in DIMENSIONS} for r in found.collect()}


def _by_part(values: dict[int, object]) -> Column:
    """A column looking up a value for each of the (at most `shards`) parts."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("part"))


def _places(rows: DataFrame, parts: list[int], scale: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows of the parts to split, with `place`: their order along the part's widest dimension, ties by text, then row."""
    widths = {p: {d: (high - low) / ((scale[d][1] - scale[d][0]) or 1.0) for d, (low, high) in r.items()}
              for p, r in _ranges(rows).items() if p in parts}
    widest = {p: max(DIMENSIONS, key=w.get) for p, w in widths.items()}
    value = F.lit(0.0)
    for d in DIMENSIONS:
        low, high = scale[d]
        value = F.when(_by_part(widest) == d, (F.col(f"at.{d}") - low) / ((high - low) or 1.0)).otherwise(value)
    place = F.shiftleft(F.floor(value * ((1 << DIMENSION_BITS) - 1)).cast("long"), TEXT_BITS + ROW_BITS)
    return (rows.where(F.col("part").isin(list(widest)))
            .withColumn("place", place + F.col("text_key") * (1 << ROW_BITS) + F.col("row_key")))


def _cuts(places: DataFrame, shares: dict[int, float], tolerance: float) -> dict[int, int]:
    """For each part the place from which rows go right, leaving about the given share of its bytes left."""
    whole = DIMENSION_BITS + TEXT_BITS + ROW_BITS
    ranges = {p: (0, 1 << whole) for p in shares}  # where the cut lies
    left = dict.fromkeys(shares, 0)  # bytes before the range
    wanted: dict[int, float] = {}
    cuts: dict[int, int] = {}
    while ranges:
        low = _by_part({p: r[0] for p, r in ranges.items()})
        width = _by_part({p: max(1, (r[1] - r[0]) // BINS) for p, r in ranges.items()})
        end = _by_part({p: r[1] - 1 for p, r in ranges.items()})
        inside = places.where(F.col("part").isin(list(ranges)) & F.col("place").between(low, end))
        counted = inside.groupBy("part", F.floor((F.col("place") - low) / width).cast("long").alias("bin")).agg(
            F.sum("size").alias("size"))
        bins: dict[int, list[tuple[int, int]]] = {}
        for row in counted.collect():
            bins.setdefault(row["part"], []).append((row["bin"], row["size"]))
        for part, (start, stop) in list(ranges.items()):
            step, before = max(1, (stop - start) // BINS), left[part]
            found = sorted(bins.get(part, []))
            wanted.setdefault(part, shares[part] * sum(size for _, size in found))
            cuts[part] = stop
            del ranges[part]
            for number, size in found:
                if before + size >= wanted[part]:
                    begin = start + number * step
                    if size <= tolerance or step == 1:
                        nearer_end = before + size - wanted[part] < wanted[part] - before
                        cuts[part] = begin + step if nearer_end else begin
                    else:
                        ranges[part], left[part] = (begin, min(begin + step, stop)), before
                    break
                before += size
    return cuts


def _divided(places: DataFrame, rows: DataFrame, split: list[Part], cuts: dict[int, int]) -> DataFrame:
    """All rows with the part they belong to after the cuts."""
    found = [p for p in split if p.first in cuts]
    right = _by_part({p.first: p.first + p.shards // 2 for p in found})
    moved = places.withColumn("part", F.when(F.col("place") >= _by_part(cuts), right).otherwise(F.col("part")))
    return moved.drop("place").unionByName(rows.where(~F.col("part").isin([p.first for p in split])))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0: by task first, then shifted by the counts of earlier tasks."""
    spread = (rows.repartitionByRange("part", "text_key", "row_key").sortWithinPartitions("part", "text_key", "row_key")
              .select("doc_id", "size", "text_crc32", F.col("part").alias("shard"), F.spark_partition_id().alias("task"),
                      F.monotonically_increasing_id().alias("number")))
    spread = stored(spread, "shard-numbers")
    runs = spread.groupBy("shard", "task").agg(F.min("number").alias("begin"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"))
    return (spread.join(runs, ["shard", "task"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("shift")).alias("slot")))
