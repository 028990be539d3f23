"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Documents whose shingle sets are equal form one class, represented once.  Two
classes can only be similar when they share a required number T of shingles, so
the search is a T-occurrence problem over the inverted lists "shingle -> classes"
and follows DivideSkip: the T-1 longest lists of each class are set aside, and
any partner must appear in one of the remaining short lists.

1. One scan counts shingles in a table of fixed size, which ranks the lists by
   estimated length alike for all documents.
2. A second scan posts each class to its short lists only.  The lists with two
   or more classes are kept; equal lists are kept once.
3. In rounds, each class is compared with one partner: of the leads of its lists, one for
   each list, the one that looks most similar.  Confirmed links form components.  Then only
   classes of different components that still share a short list are compared, so a large
   group of near copies costs no all-pairs step.  Sketches of the sets, first short ones, then
   ones that grow with the set, rule out most pairs that are not similar, and none that are,
   before whole sets are fetched.
4. A comparison merges short lists with a heap and probes the long ones by binary
   search, until the required overlap is reached or out of reach.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.components import connected_components
from feedsmith.llm.storage import stored
from feedsmith.llm.words import binary_column, mix, shingle_sets, text_blocks
from feedsmith.session import ship_package

CELLS = 1 << 18  # counters of the shared list-length table (2 MB, whatever the corpus)
CELL_GROUPS = 64
BUCKETS_PER_PARTITION = 8
POSTING_BLOCK = 2_000_000  # postings gathered before they are sent off
SIZE_STEPS = 256  # size classes per doubling
SKETCH_LONGS = 16  # 1,024 bits: the parity of a set's shingles in as many cells
LEAST_GAIN = 8  # rounds go on while each adds one in so many to the links
CARRIED_LISTS = 8
GROUP_SHINGLES = 1_000_000  # shingles of the partners compared with a class in one group
FILTER_BITS = 1 << 23  # bits of the document filter (1 MB, whatever the corpus)


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    Words are runs without white space, A-Z folded; a document's set holds its
    distinct runs of `size` words.  Documents are linked when the intersection is
    at least `percent` hundredths of the union; `component_id` is the smallest id
    reachable by links.

    - Fewer words than `size`: the whole sequence is the only shingle.
    - Null or blank text: an empty set, linked with nothing.
    - Rows sharing an id count as one document for links; each row is returned.
    - A null id is returned with a null component and takes part in no link.
    - Other columns of `docs` are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scanned = stored(docs.mapInArrow(_summarizer(size), SUMMARY_SCHEMA), "jaccard-sets")
    sets = scanned.where("cells is null").drop("cells", "counts")
    classes = stored(sets.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "wide_sketch")]),
        "jaccard-classes")
    sets = sets.drop("sketch", "wide_sketch")

    # a few rounds of one partner for each class join most components, then the rest is compared
    placed = _placed(_shared_lists(docs, _list_lengths(scanned), size, percent))
    links, n_links, turn = None, 0, 0
    while True:
        nearest = _nearest_leads(placed, classes, percent, turn)
        found = stored(_similar(docs, classes, nearest, size, percent), "jaccard-links")
        links = found if links is None else links.unionByName(found)
        placed = _placed(placed.drop("part"), connected_components(links))
        before, n_links, turn = n_links, links.count(), turn + 1
        if (n_links - before) * LEAST_GAIN <= n_links:
            break
    links = stored(links.unionByName(_similar(docs, classes, _remaining_pairs(placed, classes, percent), size, percent)),
                   "jaccard-links")

    # a document is its class; rows sharing an id join their classes
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    shared = filled.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("high")).where("a < high")
    same_id = filled.join(shared, "doc_id").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    parts = connected_components(links.unionByName(same_id))
    sets = sets.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = (sets.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return (sets.join(smallest, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNull(), None)
                    .when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def _placed(lists: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Add to each class its component `part`; only lists with classes of several components are kept."""
    if parts is None:
        return stored(lists.withColumn("part", F.col("node")), "jaccard-lists")
    placed = lists.join(parts.withColumnRenamed("component", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    mixed = placed.groupBy("list").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return stored(placed.join(mixed.select("list"), "list"), "jaccard-lists")


def _nearest_leads(placed: DataFrame, classes: DataFrame, percent: int, turn: int) -> DataFrame:
    """For each class `b` the class `a` that looks most similar among the leads of its lists.

    Each list has one lead, another one every `turn`; it is a partner for classes of other components only.
    """
    order = F.xxhash64("node", F.lit(turn))
    leads = placed.groupBy("list").agg(F.min_by(F.struct("node", "part", "size_class"), order).alias("lead"))
    span = F.abs(F.col("lead.size_class") - F.col("size_class"))
    pairs = (placed.join(leads, "list").where((F.col("part") != F.col("lead.part")) & (span <= _size_span(percent)))
             .select(F.col("lead.node").alias("a"), F.col("node").alias("b")).distinct())
    pairs = _not_ruled_out(_with_sketches(pairs, classes).where(_may_be_similar(percent)).select("a", "b"), classes, percent)
    return pairs.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("nearest")).select("nearest.a", "b")


def _remaining_pairs(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of classes that share a list, lie in different components and may be similar.

    Near copies share many lists.  Each class therefore carries its first few lists: in a list
    that comes later than one of those that both classes carry, the pair is left out.
    """
    first = placed.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("list")), 1, CARRIED_LISTS).alias("first"))
    placed = placed.join(first, "node").withColumn("earlier", F.filter("first", lambda other: other < F.col("list"))).drop("first")
    placed = stored(placed.join(classes.select("node", "n_shingles", "sketch"), "node"), "jaccard-mixed")
    left, right = (placed.select("list", *[F.col(c).alias(f"{c.removesuffix('_shingles')}_{side}")
                                           for c in ("node", "part", "n_shingles", "sketch", "size_class", "earlier")]) for side in ("a", "b"))
    # similar sets lie in the same or neighbouring bands of sizes
    band = lambda column: F.floor(F.col(column) / _size_span(percent))
    left = left.withColumn("band", band("size_class_a"))
    right = right.withColumn("band", F.explode(F.array(*[band("size_class_b") + i for i in (-1, 0, 1)])))
    new = ~F.arrays_overlap("earlier_a", "earlier_b")
    pairs = (left.join(right, ["list", "band"]).where((F.col("part_a") < F.col("part_b")) & _may_be_similar(percent) & new)
             .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))
    return _not_ruled_out(pairs.distinct(), classes, percent).select("a", "b")


SUMMARY_SCHEMA = "doc_id long, n_shingles long, node long, sketch array<long>, wide_sketch binary, cells int, counts binary"
POSTING_SCHEMA = "bucket int, shingles binary, nodes binary, size_classes binary"
SET_SCHEMA = "doc_id long, node long, shingles binary"
LIST_SCHEMA = "list long, node long, size_class int"


def _batch(schema: str, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), [field.split()[0] for field in schema.split(", ")])


def _set_hash(shingles: np.ndarray) -> int:
    """One hash for a whole set; distinct sets share it with a chance of 2^-64."""
    folded = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles), len(shingles)], dtype=np.uint64)
    return int(mix(mix(mix(folded[:1]) + folded[1:2]) + folded[2:])[0].astype(np.int64))


def _sketches(sets: list[np.ndarray]) -> pa.Array:
    """For each set, whether an odd number of its shingles falls into each of 64 * SKETCH_LONGS cells."""
    n_cells = 64 * SKETCH_LONGS
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = ((np.concatenate(sets) >> np.uint64(5)) % np.uint64(n_cells)).astype(np.int64)
    odd = np.bincount(owner * n_cells + cell, minlength=len(sets) * n_cells) & 1
    values = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * SKETCH_LONGS, pa.int32()), pa.array(values))


def _wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch of 2 to 4 cells for each shingle; their number is a power of two, at least 64."""
    n_cells = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    cell = ((shingles >> np.uint64(9)) & np.uint64(n_cells - 1)).astype(np.int64)
    return np.packbits((np.bincount(cell, minlength=n_cells) & 1).astype(np.uint8))


def _bits_apart(a: np.ndarray, b: np.ndarray) -> int:
    """Differing cells of two wide sketches, the longer one folded to the length of the other."""
    if len(a) < len(b):
        a, b = b, a
    return int(np.bitwise_count(np.bitwise_xor.reduce(a.reshape(-1, len(b)), axis=0) ^ b).sum())


def _not_ruled_out(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(a, b, apart): the pairs whose wide sketches allow the similarity, and in how many cells they differ."""
    schema = "a long, b long, apart long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            sketches = ([np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in batch.column(i)] for i in (4, 5))
            apart = np.array([_bits_apart(a, b) for a, b in zip(*sketches, strict=True)], dtype=np.int64)
            allowed = pa.array((100 + percent) * apart <= (100 - percent) * sizes)
            yield _batch(schema, *[column.filter(allowed) for column in (batch.column(0), batch.column(1), pa.array(apart))])

    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                          F.col("wide_sketch").alias(f"wide_{side}")), side)
    return stored(pairs.select("a", "b", "n_a", "n_b", "wide_a", "wide_b").mapInArrow(compare, schema), "jaccard-pairs")


def _may_be_similar(percent: int) -> Column:
    """Whether the sketches of a and b allow the similarity.

    Sets that differ in d shingles have sketches that differ in at most d bits, so no
    similar pair is ruled out.
    """
    apart = reduce(Column.__add__, [
        F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_LONGS)])
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _with_sketches(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                          F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.round(SIZE_STEPS * np.log2(np.maximum(sizes, 1))).astype(np.int32)


def _size_span(percent: int) -> int:
    """Size classes between two similar sets at most; one class of slack covers rounding."""
    return int(np.ceil(SIZE_STEPS * np.log2(100 / percent))) + 1


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(CELLS - 1)).astype(np.int64)


def _summarizer(size: int):
    """Each document's set size and set hash, then the shingle counts of the whole task."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = list(shingle_sets(block, size))
                counts += np.bincount(_cells(np.concatenate(sets)), minlength=CELLS)
                yield _batch(
                    SUMMARY_SCHEMA, batch.column(0).slice(block.first, block.size),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_hash(s) for s in sets], pa.int64()),
                    _sketches(sets), binary_column([_wide_sketch(s) for s in sets]),
                    pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary()))
        groups = list(counts.reshape(CELL_GROUPS, -1)) if counts.any() else []
        none = pa.nulls(len(groups), pa.int64())
        yield _batch(SUMMARY_SCHEMA, none, none, none, pa.nulls(len(groups), pa.list_(pa.int64())),
                     pa.nulls(len(groups), pa.binary()), pa.array(range(len(groups)), pa.int32()), binary_column(groups))

    return summarize


def _list_lengths(scanned: DataFrame) -> np.ndarray:
    """Shingle occurrences per cell over all documents: CELLS numbers, however large the corpus."""

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(CELLS // CELL_GROUPS, dtype=np.int64)
        for value in table.column("counts"):
            total += np.frombuffer(value.as_buffer(), dtype=np.int64)
        return pa.table({"cells": pa.array([key[0].as_py()], pa.int32()), "counts": binary_column([total])})

    groups = (scanned.where("cells is not null").select("cells", "counts").groupBy("cells")
              .applyInArrow(add_up, "cells int, counts binary").collect())
    lengths = np.zeros((CELL_GROUPS, CELLS // CELL_GROUPS), dtype=np.int64)
    for row in groups:
        lengths[row["cells"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(lengths.ravel(), (1 << 32) - 1).astype(np.uint64)


def _short_lists(shingles: np.ndarray, lengths: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set outside its T-1 longest lists, T being the least overlap any partner needs.

    All sets rank their shingles alike (estimated length, then hash), so two sets
    that share T shingles share one that is short for both.
    """
    keep = len(shingles) - -(-percent * len(shingles) // 100) + 1
    rank = (lengths[_cells(shingles)] << np.uint64(32)) | (shingles >> np.uint64(32))
    return shingles[np.argsort(rank, kind="stable")[:keep]]


def _shared_lists(docs: DataFrame, lengths: np.ndarray, size: int, percent: int) -> DataFrame:
    """(list, node, size_class) of the short lists that hold two or more classes; equal lists once."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lengths)
    n_buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        waiting = 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for shingles in shingle_sets(block, size):
                    if len(shingles):
                        short = _short_lists(shingles, shared.value, percent)
                        held.append((short, _set_hash(shingles), len(shingles)))
                        waiting += len(short)
                        if waiting >= POSTING_BLOCK:
                            yield _posting_rows(held, n_buckets)
                            held, waiting = [], 0
        if held:
            yield _posting_rows(held, n_buckets)

    postings = docs.where("doc_id is not null").select("text").mapInArrow(post, POSTING_SCHEMA)
    return stored(postings.groupBy("bucket").applyInArrow(_lists_of_bucket, LIST_SCHEMA).distinct(), "jaccard-lists")


def _posting_rows(held: list[tuple], n_buckets: int) -> pa.RecordBatch:
    """Postings of a block of documents, one row for each bucket of shingles; a class is posted once."""
    held = list({node: (short, node, n) for short, node, n in held}.values())
    counts = np.array([len(short) for short, _, _ in held])
    shingles = np.concatenate([short for short, _, _ in held])
    nodes = np.repeat(np.array([node for _, node, _ in held], dtype=np.int64), counts)
    sizes = np.repeat(_size_class(np.array([n for _, _, n in held])).astype(np.uint16), counts)
    buckets = ((shingles >> np.uint64(20)) % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    present, first = np.unique(buckets[order], return_index=True)

    def cut(values: np.ndarray) -> pa.Array:
        return binary_column(np.split(values[order], first[1:]))

    # 32 of the 64 bits: a chance match adds a comparison, never a link
    return _batch(POSTING_SCHEMA, pa.array(present, pa.int32()), cut((shingles >> np.uint64(32)).astype(np.uint32)),
                  cut(nodes), cut(sizes))


def _lists_of_bucket(table: pa.Table) -> pa.Table:
    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(v.as_buffer(), dtype=kind) for v in table.column(name)])

    shingles, nodes, sizes = column("shingles", np.uint32), column("nodes", np.int64), column("size_classes", np.uint16)
    order = np.lexsort((nodes, shingles))
    shingles, nodes, sizes = shingles[order], nodes[order], sizes[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
    shingles, nodes, sizes = shingles[new], nodes[new], sizes[new]
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    lengths = np.diff(np.r_[starts, len(shingles)])
    names = mix(np.add.reduceat(mix(nodes.view(np.uint64)), starts) + lengths.astype(np.uint64))
    _, kept = np.unique(names, return_index=True)
    chosen = np.zeros(len(starts), dtype=bool)
    chosen[kept] = True
    member = np.repeat(chosen & (lengths > 1), lengths)
    return pa.table({"list": np.repeat(names.view(np.int64), lengths)[member], "node": nodes[member],
                     "size_class": sizes[member].astype(np.int32)})


def _similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that reach the similarity, by their whole shingle sets.

    A set is sent straight to the groups in which it is compared, one for each `a`.  A class
    with many partners has several groups of bounded size, each with its own copy of the set.
    """
    chosen = classes.select("node", F.col("doc_id").alias("chosen"), "n_shingles")
    partners = pairs.select("a", F.col("b").alias("node")).join(chosen, "node")
    parts = partners.groupBy("a").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    partners = partners.join(parts, "a").select("node", "chosen", "a", F.pmod("node", "parts").alias("part"))
    queries = partners.select(F.col("a").alias("node"), "a", "part").distinct().join(chosen.drop("n_shingles"), "node")
    places = stored(partners.unionByName(queries), "jaccard-places")

    sets = _set_reader(docs, _document_filter(places.select(F.col("chosen").alias("doc_id"))), size)
    dealt = sets.join(places, "node").where("doc_id = chosen").select("a", "part", "node", "shingles")
    return (dealt.repartition("a", "part").sortWithinPartitions("a", "part", F.col("node") != F.col("a"))
            .mapInArrow(_comparer(percent), "a long, b long"))


def _filter_bit() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id")), F.lit(FILTER_BITS))


def _document_filter(needed: DataFrame) -> np.ndarray:
    """A bit for each hashed id in `needed`: FILTER_BITS bits, however many ids there are."""
    width = 1 << 15  # bits of one bitmap of the aggregate function
    rows = (needed.select(_filter_bit().alias("bit")).groupBy(F.floor(F.col("bit") / width).cast("int").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % width).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // width, width // 8), dtype=np.uint8)
    for row in rows:
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def _set_reader(docs: DataFrame, bits: np.ndarray, size: int) -> DataFrame:
    """(doc_id, node, shingles) of the documents that pass the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            for block in text_blocks(batch.column(2)):
                sets = list(shingle_sets(block, size))
                yield _batch(SET_SCHEMA, batch.column(1).slice(block.first, block.size),
                             pa.array([_set_hash(s) for s in sets], pa.int64()), binary_column(sets))

    return (docs.where("doc_id is not null").select(_filter_bit().alias("bit"), "doc_id", "text")
            .mapInArrow(read, SET_SCHEMA))


def _comparer(percent: int):
    """Compare each group's first set, that of `a`, with the others."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, query = None, None
        for batch in batches:
            a, part, node = (batch.column(i).to_pylist() for i in range(3))
            sets = batch.column(3)
            found = []
            for group, rows in groupby(range(len(a)), key=lambda i: (a[i], part[i])):
                rows = list(rows)
                if group != current:
                    current, query = group, np.frombuffer(sets[rows[0]].as_py(), dtype=np.uint64)
                # rows sharing the chosen id and text count once
                rows = list({node[i]: i for i in rows if node[i] != a[i]}.values())
                if rows:
                    partners = [np.frombuffer(sets[i].as_buffer(), dtype=np.uint64) for i in rows]
                    needs = [-(-percent * (len(query) + len(p)) // (100 + percent)) for p in partners]
                    found += [rows[k] for k in divide_skip(query, partners, needs)]
            found = pa.array(found, pa.int64())
            yield _batch("a long, b long", batch.column(0).take(found), batch.column(2).take(found))

    return compare


def divide_skip(query: np.ndarray, records: list[np.ndarray], needs: list[int]) -> list[int]:
    """The records that share at least `needs[k]` elements with `query` (all sets sorted and distinct).

    An inverted list holds the records with one element of the query.  Records are
    gathered by merging the short lists with a heap, keeping those found often
    enough to still reach the least need; the long lists are then probed for
    each of them by binary search.
    """
    sizes = np.array([len(r) for r in records])
    elements = np.concatenate(records)
    owners = np.repeat(np.arange(len(records)), sizes)
    at = np.minimum(np.searchsorted(query, elements), len(query) - 1)
    shared = query[at] == elements
    postings = np.sort(at[shared] * len(records) + owners[shared])  # by list, then record
    lengths = np.bincount(postings // len(records), minlength=len(query))
    least = min(needs)
    if np.count_nonzero(lengths) < least:
        return []
    order = np.argsort(lengths, kind="stable")
    n_long = least - 1
    short, long = order[: len(query) - n_long], order[len(query) - n_long :]
    starts = np.cumsum(lengths) - lengths
    members = (postings % len(records)).tolist()
    merged = heapq.merge(*[members[starts[i] : starts[i] + lengths[i]] for i in short.tolist() if lengths[i]])
    found = []
    for record, hits in groupby(merged):
        count = sum(1 for _ in hits)
        if count + n_long < needs[record]:
            continue
        probes = np.sort(long) * len(records) + record
        place = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
        if count + np.count_nonzero(postings[place] == probes) >= needs[record]:
            found.append(record)
    return found
