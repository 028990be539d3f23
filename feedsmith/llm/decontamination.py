"""Benchmark decontamination by phrase search in a positional inverted index.

The corpus is indexed once, in segments of bounded size: for every term its
positions in the segment, written as one row to the shared folder.  Test items are
then searched in blocks of bounded size, each sent to all segments.  A window of an
item is matched from its rarest term: that term's postings, moved back by its
offset, are the possible starts, and the postings of the next rarest terms are
intersected with them until the phrase is confirmed or ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored
from feedsmith.llm.words import ALPHANUMERIC, Block, binary_column, find_words, hash_words, text_blocks
from feedsmith.session import ship_package

SEGMENT_BYTES = 4 << 20  # text bytes indexed together
GAP = 64  # unused positions between documents, so that no match crosses them
BLOCK_TERMS = 1 << 20  # words of test items searched, and broadcast, at a time

INDEX_SCHEMA = "segment string, doc_ids binary, n_words binary, terms binary, lengths binary, steps binary"
MATCH_SCHEMA = "segment string, ordinal int, item_id string, first int, last int, near boolean"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional postings of every word of every text, stored under the shared folder.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z folded.
    `terms` are the sorted word hashes of a segment, `lengths` their numbers of
    postings, `steps` the position differences within each posting list.
    """
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column(1), SEGMENT_BYTES):
                yield _segment(f"{part}-{number}", batch.column(0).slice(block.first, block.size), block)
                number += 1

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return stored(rows.mapInArrow(index, INDEX_SCHEMA), "positional-index")


def _segment(name: str, doc_ids: pa.Array, block: Block) -> pa.RecordBatch:
    words = find_words(block, ALPHANUMERIC)
    counts = words.counts()
    terms = hash_words(block, words, ALPHANUMERIC, lower=True)
    positions = np.arange(len(terms)) + np.repeat(np.arange(block.size) * GAP, counts)
    order = np.argsort(terms, kind="stable")
    terms, positions = terms[order], positions[order]
    starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.empty(0, np.int64)
    steps = np.diff(positions, prepend=0)
    steps[starts] = positions[starts]
    values = [doc_ids.is_valid().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy()]
    lengths = np.diff(np.r_[starts, len(terms)]).astype(np.int32)
    columns = [np.concatenate([values[1], values[0].astype(np.int64)]), counts.astype(np.int32), terms[starts],
               lengths, steps.astype(np.int32)]
    return pa.RecordBatch.from_arrays(
        [pa.array([name]), *[binary_column([c]) for c in columns]],
        ["segment", "doc_ids", "n_words", "terms", "lengths", "steps"])


class Phrases:
    """The distinct windows of a block of test items, grouped by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        column = pa.array([text for _, text in items], pa.large_string())
        found: dict[int, dict[bytes, set[str]]] = {}
        for block in text_blocks(column):
            words = find_words(block, ALPHANUMERIC)
            hashes = hash_words(block, words, ALPHANUMERIC, lower=True)
            for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                size = min(window, b - a)
                for i in range(a, b - size + 1) if size else ():
                    found.setdefault(size, {}).setdefault(hashes[i : i + size].tobytes(), set()).add(
                        items[block.first + k][0])
        self.groups = [
            (np.frombuffer(b"".join(windows), dtype=np.uint64).reshape(-1, size), [sorted(v) for v in windows.values()])
            for size, windows in sorted(found.items())]
        self.terms = np.unique(np.concatenate([g.ravel() for g, _ in self.groups] or [np.empty(0, np.uint64)]))


class Postings:
    """One segment's posting lists of the terms being searched."""

    def __init__(self, searched: np.ndarray, terms: np.ndarray, lengths: np.ndarray, steps: np.ndarray):
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        at = np.minimum(np.searchsorted(terms, searched), max(len(terms) - 1, 0))
        known = terms[at] == searched if len(terms) else np.zeros(len(searched), dtype=bool)
        self.lengths = np.where(known, lengths[at], 0) if len(terms) else np.zeros(len(searched), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        begin = np.repeat(np.where(known, starts[at], 0) if len(terms) else self.starts, self.lengths)
        places = begin + np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)
        totals = np.r_[0, np.cumsum(steps, dtype=np.int64)]
        self.positions = totals[places + 1] - totals[begin]
        self.span = int(self.positions.max(initial=0)) + 2 * GAP
        self.keys = np.repeat(np.arange(len(searched)), self.lengths) * self.span + self.positions

    def find(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) where every term of the window stands at its offset, give or take `slop` words."""
        lengths = self.lengths[windows]
        possible = np.flatnonzero((lengths > 0).all(axis=1))
        order = np.argsort(lengths[possible], axis=1, kind="stable")  # offsets by rarity
        rarest = windows[possible, order[:, 0]]
        sizes = self.lengths[rarest]
        row = np.repeat(np.arange(len(possible)), sizes)
        place = np.repeat(self.starts[rarest], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = self.positions[place] - order[row, 0]
        for k in range(1, windows.shape[1]):
            offset = order[row, k]
            wanted = windows[possible[row], offset] * self.span + np.maximum(start + offset, slop)
            near = np.minimum(np.searchsorted(self.keys, wanted - slop), len(self.keys) - 1)
            hit = (self.keys[near] >= wanted - slop) & (self.keys[near] <= wanted + slop)
            row, start = row[hit], start[hit]
        return possible[row], start


def search_index(index: DataFrame, items: DataFrame, window: int = 13, slop: int = 2, item_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """Every occurrence of an item's windows in the indexed texts.

    `first` and `last` are word positions in the document.  Rows with `near` are
    proximity matches: all words of a window, each within `slop` words of its place.
    An item of fewer words than `window`, but not none, is one window.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for block in _item_blocks(items.select(F.col(item_col).cast("string"), F.col(text_col)), window):
        found = found.unionByName(index.mapInArrow(_searcher(spark.sparkContext.broadcast(block), slop), MATCH_SCHEMA))
    return found


def _item_blocks(items: DataFrame, window: int) -> Iterator[Phrases]:
    held, size = [], 0
    for item_id, text in items.where("item_id is not null and text is not null").toLocalIterator():
        held.append((item_id, text))
        size += len(text) // 2 + 1
        if size >= BLOCK_TERMS:
            yield Phrases(held, window)
            held, size = [], 0
    if held:
        yield Phrases(held, window)


def _searcher(shared, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for k in range(batch.num_rows):
                counts, terms, lengths, steps = (
                    np.frombuffer(batch.column(name)[k].as_buffer(), dtype=kind)
                    for name, kind in (("n_words", np.int32), ("terms", np.uint64), ("lengths", np.int32),
                                       ("steps", np.int32)))
                bounds = np.cumsum(counts.astype(np.int64) + GAP) - counts - GAP
                postings = Postings(phrases.terms, terms, lengths, steps)
                for windows, owners in phrases.groups:
                    numbers = np.searchsorted(phrases.terms, windows)
                    for near in (False, True) if slop else (False,):
                        which, start = postings.find(numbers, slop if near else 0)
                        yield _matches(batch.column(0)[k].as_py(), bounds, which, start, windows.shape[1], owners, near)

    return search


def _matches(segment: str, bounds: np.ndarray, which: np.ndarray, start: np.ndarray, size: int,
             owners: list[list[str]], near: bool) -> pa.RecordBatch:
    """A row for each document, item and run of adjoining or overlapping windows."""
    held = np.array([len(owners[w]) for w in which], dtype=np.int64)
    items = np.array([o for w in which for o in owners[w]], dtype=object)
    start = np.repeat(start, held)
    ordinal = np.maximum(np.searchsorted(bounds, start + size // 2, side="right") - 1, 0)
    start = start - bounds[ordinal] if len(bounds) else start
    names, item = np.unique(items.astype(str), return_inverse=True) if len(items) else (items, np.empty(0, np.int64))
    order = np.lexsort((start, item, ordinal))
    start, ordinal, item = start[order], ordinal[order], item[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (ordinal[1:] != ordinal[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + size)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array([segment] * len(first), pa.string()), pa.array(ordinal[first], pa.int32()),
         pa.array([str(names[i]) for i in item[first]], pa.string()), pa.array(start[first], pa.int32()),
         pa.array(start[last] + size - 1, pa.int32()), pa.array([near] * len(first), pa.bool_())],
        ["segment", "ordinal", "item_id", "first", "last", "near"])


def contamination(index: DataFrame, matches: DataFrame, percent: int = 5) -> DataFrame:
    """Per indexed document, the words hit by phrase matches and the items found in it.

    `contaminated` is set when at least `percent` hundredths of its words
    are hit.  `near_items`
    lists items with proximity matches but no exact phrase.  Documents without words
    have no matches.  Rows sharing an id are reported one by one.
    """
    hits = matches.groupBy("segment", "ordinal").agg(
        F.array_distinct(F.flatten(F.collect_set(F.when(~F.col("near"), F.sequence("first", "last"))))).alias("words"),
        F.array_sort(F.collect_set(F.when(~F.col("near"), F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("near"), F.col("item_id")))).alias("near_items"))
    documents = index.select("segment", "doc_ids", "n_words").mapInArrow(
        _documents, "segment string, ordinal int, doc_id long, n_words long")
    none = F.array().cast("array<string>")
    return (documents.join(hits, ["segment", "ordinal"], "left")
            .withColumn("n_hit", F.when(F.col("words").isNull(), 0).otherwise(F.size("words")).cast("long"))
            .select("doc_id", "n_words", "n_hit", F.coalesce("items", none).alias("items"),
                    F.coalesce(F.array_except("near_items", "items"), none).alias("near_items"),
                    ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated")))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, ids, counts in zip(*(batch.column(i) for i in range(3)), strict=True):
            counts = np.frombuffer(counts.as_buffer(), dtype=np.int32)
            ids, valid = np.frombuffer(ids.as_buffer(), dtype=np.int64).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment.as_py()] * len(counts), pa.string()), pa.array(np.arange(len(counts)), pa.int32()),
                 pa.array(ids, pa.int64(), mask=valid == 0), pa.array(counts, pa.int64())],
                ["segment", "ordinal", "doc_id", "n_words"])
