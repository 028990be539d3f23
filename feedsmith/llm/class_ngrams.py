"""Language-model scores from a class-based bigram model, trained on the corpus itself.

All words from a fixed count on, and the endings that stand for the rarer ones, are
assigned to classes by exchange clustering.  The most frequent words shape the classes:
each is moved to the class that makes the corpus' class bigrams most likely, until no
move helps.  Then every word moves to the class that suits its own neighbours best, in
sweeps over the whole corpus.  A token's probability is that of its
class after the previous token's class, times that of the token in its class; a word
below that count also has its own share among the words of its ending.

All counts cover every training document.  Words travel as 64-bit hashes, packed by
buckets: one pass counts words, one numbers the tokens of the training texts, on which
all passes of the clustering run, and one scores.  Only the
vocabulary of clustered words is broadcast; counts of rarer words are joined by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored
from feedsmith.llm.words import (
    LOWER,
    NOT_WHITE_SPACE,
    Block,
    binary_column,
    find_words,
    hash_words,
    text_blocks,
)
from feedsmith.session import ship_package

CLUSTERED_COUNT = 5  # words found as often have a class of their own choice
SEED_WORDS = 2_000  # most frequent words, which shape the classes
CORPUS_SWEEPS = 2  # in which every clustered word may move
ENDINGS = 64  # groups of all rarer words, by their last two bytes
CLASSES = 32
SWEEPS = 12
SHARED_WORDS = 200_000  # most frequent words, whose counts every task holds besides those of clustered words
END = np.uint64(0)  # the token that closes a text
HELD_COUNTS = 2_000_000  # neighbour counts that a task adds up before it passes them on
COUNT_STEPS = 64  # of the histogram of word counts, per doubling


@dataclass
class ClassModel:
    """What scoring needs besides the counts of rare words."""

    words: np.ndarray  # hashes of the shared words, sorted
    counts: np.ndarray
    units: np.ndarray  # of each shared word: its own unit, or -1
    classes: np.ndarray  # of each unit
    unit_logs: np.ndarray  # log10 probability of a unit in its class
    class_logs: np.ndarray  # log10 probability of a class after a class
    ending_logs: np.ndarray  # log10 of the denominator among the words of an ending
    total: int  # training tokens
    distinct: int


def _bucket_count(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _read(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype=kind)


def _packed(buckets: np.ndarray, names: list[str], columns: list[np.ndarray], **same: pa.Scalar) -> pa.RecordBatch:
    """One row for each bucket, holding its part of every column."""
    order = np.argsort(buckets, kind="stable")
    present, first = np.unique(buckets[order], return_index=True)
    parts = [binary_column(np.split(c[order], first[1:]) if len(first) else []) for c in columns]
    fixed = [pa.array([v.as_py()] * len(present), v.type) for v in same.values()]
    return pa.RecordBatch.from_arrays([*fixed, pa.array(present, pa.int32()), *parts], [*same, "bucket", *names])


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending, text) of every token of a block, the closing token of each text included."""
    words = find_words(block, NOT_WHITE_SPACE)
    hashes = np.maximum(hash_words(block, words, NOT_WHITE_SPACE, lower=True), np.uint64(1))
    last = LOWER[block.data[words.ends - 1]].astype(np.int64)
    second = np.where(words.ends - words.starts > 1, LOWER[block.data[np.maximum(words.ends - 2, 0)]], 0)
    at = words.bounds[1:]
    text = np.repeat(np.arange(block.size), words.counts())
    return (np.insert(hashes, at, END), np.insert((last * 31 + second * 7) % ENDINGS, at, 0),
            np.insert(text, at, np.arange(block.size)))


def count_words(texts: DataFrame, n_buckets: int) -> DataFrame:
    """(bucket, words, counts, endings) over all texts of a one-column frame, stored under the shared folder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tokens(block) for block in text_blocks(batch.column(0))]
            if found:
                words, first, counts = np.unique(
                    np.concatenate([f[0] for f in found]), return_index=True, return_counts=True)
                endings = np.concatenate([f[1] for f in found])[first]
                yield _packed(_buckets(words, n_buckets), ["words", "counts", "endings"],
                              [words, counts.astype(np.uint32), endings.astype(np.uint8)])

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        words, counts, endings = (np.concatenate([_read(v, kind) for v in table.column(name)]) for name, kind in (
            ("words", np.uint64), ("counts", np.uint32), ("endings", np.uint8)))
        words, first, place = np.unique(words, return_index=True, return_inverse=True)
        sums = np.bincount(place, counts, len(words)).astype(np.int64)
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "words": binary_column([words]),
                         "counts": binary_column([sums]), "endings": binary_column([endings[first]])})

    schema = "bucket int, words binary, counts binary, endings binary"
    return stored(texts.mapInArrow(count, schema).groupBy("bucket").applyInArrow(add_up, schema), "word-counts")


def _buckets(words: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((words >> np.uint64(24)) % np.uint64(n_buckets)).astype(np.int32)


def _summary(counted: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over all words: how many have which count (in steps), and tokens and distinct words by ending."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, totals = np.zeros(64 * COUNT_STEPS, np.int64), np.zeros((2, ENDINGS), np.int64)
        for batch in batches:
            for counts, endings in zip(batch.column("counts"), batch.column("endings"), strict=True):
                counts, endings = _read(counts, np.int64), _read(endings, np.uint8)
                steps += np.bincount(_step(counts), minlength=len(steps))
                totals[0] += np.bincount(endings, counts, ENDINGS).astype(np.int64)
                totals[1] += np.bincount(endings, minlength=ENDINGS)
        values = np.concatenate([steps, totals.ravel()])
        kept = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(values[kept])], ["place", "n"])

    rows = counted.mapInArrow(sum_up, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    values = np.zeros(64 * COUNT_STEPS + 2 * ENDINGS, np.int64)
    for row in rows:
        values[row["place"]] = row["n"]
    return values[: 64 * COUNT_STEPS], *values[64 * COUNT_STEPS :].reshape(2, ENDINGS)


def _step(counts: np.ndarray) -> np.ndarray:
    return np.floor(COUNT_STEPS * np.log2(counts)).astype(np.int64)


def _frequent_words(counted: DataFrame, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, counts, endings) of the clustered words and the SHARED_WORDS most frequent; sorted by hash."""
    least = len(steps) - int(np.searchsorted(np.cumsum(steps[::-1]), SHARED_WORDS, side="right"))
    least = min(least, int(_step(CLUSTERED_COUNT)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts, endings in zip(*(batch.column(n) for n in ("words", "counts", "endings")), strict=True):
                counts = _read(counts, np.int64)
                kept = _step(counts) >= least
                yield pa.RecordBatch.from_arrays(
                    [binary_column([_read(words, np.uint64)[kept]]), binary_column([counts[kept]]),
                     binary_column([_read(endings, np.uint8)[kept]])], ["words", "counts", "endings"])

    rows = counted.mapInArrow(choose, "words binary, counts binary, endings binary").collect()
    words, counts, endings = (np.frombuffer(b"".join(r[name] for r in rows), dtype=kind) for name, kind in (
        ("words", np.uint64), ("counts", np.int64), ("endings", np.uint8)))
    order = np.argsort(words)
    return words[order], counts[order], endings[order]


def _lookup(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among sorted words, and whether it is there."""
    if not len(words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return place, words[place] == hashes


def _units(hashes: np.ndarray, endings: np.ndarray, words: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The clustered unit of every token: its own, or that of its ending."""
    place, known = _lookup(words, hashes)
    own = np.where(known, units[place], -1) if len(words) else np.full(len(hashes), -1)
    return np.where(own >= 0, own, endings)


def _number_tokens(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """(tokens): for each block of texts, the place of every token among `words`, or -1 less its ending.

    Stored once, so that the passes of the training need not cut and hash the texts again.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                hashes, endings, _ = _tokens(block)
                place, known = _lookup(shared.value, hashes)
                yield pa.RecordBatch.from_arrays(
                    [binary_column([np.where(known, place, -1 - endings).astype(np.int32)])], ["tokens"])

    return stored(texts.mapInArrow(number, "tokens binary"), "numbered-tokens")


def _unit_of_tokens(units: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The unit of each numbered token: a word's own, or that of its ending; negative numbers count from the end."""
    return np.r_[np.where(units >= 0, units, endings), np.arange(ENDINGS)[::-1]]


def _neighbours(numbered: DataFrame, end: int, units: np.ndarray, n_units: int) -> np.ndarray:
    """How often each unit follows each other: a matrix of fixed size, summed over all texts.

    `units` holds the unit of each numbered token, `end` is the number of the closing one.
    """
    shared = numbered.sparkSession.sparkContext.broadcast(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = shared.value
        total = np.zeros(n_units * n_units, dtype=np.int64)
        for batch in batches:
            for tokens in batch.column(0):
                after = units[_read(tokens, np.int32)]
                before = np.r_[units[end], after[:-1]]
                total += np.bincount(before * n_units + after, minlength=len(total))
        for row in range(0, n_units, 64):
            part = total[row * n_units : (row + 64) * n_units]
            if part.any():
                kept = np.flatnonzero(part).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), binary_column([kept]),
                                                  binary_column([part[kept]])], ["row", "places", "counts"])

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(64 * n_units, dtype=np.int64)
        for places, counts in zip(table.column("places"), table.column("counts"), strict=True):
            total[_read(places, np.int32)] += _read(counts, np.int64)
        kept = np.flatnonzero(total).astype(np.int32)
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "places": binary_column([kept]),
                         "counts": binary_column([total[kept]])})

    schema = "row int, places binary, counts binary"
    matrix = np.zeros(n_units * n_units, dtype=np.int64)
    for row in numbered.mapInArrow(count, schema).groupBy("row").applyInArrow(add_up, schema).toLocalIterator():
        matrix[row["row"] * n_units + np.frombuffer(row["places"], np.int32)] = np.frombuffer(row["counts"], np.int64)
    return matrix.reshape(n_units, n_units)


def exchange_clusters(pairs: np.ndarray, n_classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each unit of a bigram matrix, by exchange clustering.

    Starts with the units dealt out by frequency.  Each unit in turn moves to the class
    that raises the likelihood of the class bigrams most; ends when a sweep moves none.
    """
    pairs = pairs.astype(float)
    weight = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-weight, kind="stable")
    classes = np.zeros(len(pairs), dtype=np.int64)
    classes[order] = np.arange(len(pairs)) % n_classes
    member = np.eye(n_classes)[classes]
    joint = member.T @ pairs @ member

    def flow(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for unit in order:
            if not weight[unit]:
                continue
            own = classes[unit]
            loop = pairs[unit, unit]
            out = np.bincount(classes, pairs[unit], n_classes)
            into = np.bincount(classes, pairs[:, unit], n_classes)
            out[own] -= loop
            into[own] -= loop
            joint[own] -= out
            joint[:, own] -= into
            joint[own, own] -= loop
            left, right = joint.sum(1) + into, joint.sum(0) + out
            # change of the likelihood when the unit joins each class
            gain = (flow(joint + out) - flow(joint)).sum(1) + (flow(joint + into[:, None]) - flow(joint)).sum(0)
            both = np.diag(joint)
            gain += flow(both + out + into + loop) - flow(both + out) - flow(both + into) + flow(both)
            gain -= flow(left + out.sum() + loop) - flow(left) + flow(right + into.sum() + loop) - flow(right)
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[own] + 1e-9 else own
            joint[best] += out
            joint[:, best] += into
            joint[best, best] += loop
            classes[unit] = best
            moved += best != own
        if not moved:
            break
    return classes


def _class_pairs(numbered: DataFrame, end: int, units: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other."""
    pairs = _neighbours(numbered, end, np.where(units < ENDINGS, units, ENDINGS + classes[units]), ENDINGS + CLASSES)
    member = np.eye(CLASSES)[np.r_[classes[:ENDINGS], np.arange(CLASSES)]]
    return member.T @ pairs @ member


def _add_counts(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places and their summed counts."""
    places, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return places, np.bincount(at, np.concatenate([f[1] for f in found]), len(places)).astype(np.int64)


def _best_classes(numbered: DataFrame, end: int, units: np.ndarray, classes: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class of each unit that makes its neighbours' classes most likely, all others staying where they are."""
    by_chance = np.outer(joint.sum(1), joint.sum(0)) / max(joint.sum(), 1)
    follows = np.log((joint + 1) / (by_chance + 1))
    n_buckets, width = _bucket_count(numbered), 2 * CLASSES
    shared = numbered.sparkSession.sparkContext.broadcast((units, classes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = shared.value

        def added_up() -> pa.RecordBatch:
            places, counts = _add_counts(found)
            return _packed((places // width % n_buckets).astype(np.int32), ["places", "counts"], [places, counts])

        found, size = [], 0
        for batch in batches:
            for tokens in batch.column(0):
                after = units[_read(tokens, np.int32)]
                before = np.r_[units[end], after[:-1]]
                found.append(np.unique(np.concatenate(
                    [after * width + classes[before], before * width + CLASSES + classes[after]]), return_counts=True))
                size += len(found[-1][0])
                if size > HELD_COUNTS:
                    yield added_up()
                    found, size = [], 0
        if found:
            yield added_up()

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        places, counts = (np.concatenate([_read(v, np.int64) for v in table.column(name)]) for name in ("places", "counts"))
        present, at = np.unique(places // width, return_inverse=True)
        near = np.bincount(at * width + places % width, counts, len(present) * width).reshape(-1, width)
        before, after = near[:, :CLASSES], near[:, CLASSES:]
        fit = before @ follows + after @ follows.T
        return pa.table({"units": binary_column([present]), "classes": binary_column([fit.argmax(1).astype(np.int64)])})

    best = classes.copy()
    counted = numbered.mapInArrow(count, "bucket int, places binary, counts binary")
    for row in counted.groupBy("bucket").applyInArrow(choose, "units binary, classes binary").toLocalIterator():
        best[np.frombuffer(row["units"], np.int64)] = np.frombuffer(row["classes"], np.int64)
    return best


def train(texts: DataFrame, counted: DataFrame) -> ClassModel:
    """Fit the class model on a one-column frame of texts and their word counts."""
    steps, ending_tokens, ending_words = _summary(counted)
    words, counts, endings = _frequent_words(counted, steps)
    own = np.argsort(-counts, kind="stable")[: max(SEED_WORDS, int((counts >= CLUSTERED_COUNT).sum()))]
    units = np.full(len(words), -1)
    units[own] = ENDINGS + np.arange(len(own))
    seeds = np.where(units < ENDINGS + SEED_WORDS, units, -1)
    numbered = _number_tokens(texts, words)
    place, known = _lookup(words, np.array([END], np.uint64))
    end = int(place[0]) if known[0] else -1
    classes = exchange_clusters(_neighbours(numbered, end, _unit_of_tokens(seeds, endings), ENDINGS + SEED_WORDS))
    # the other words start in the class of their ending
    classes = np.r_[classes[: ENDINGS + len(own[:SEED_WORDS])], classes[endings[own[SEED_WORDS:]]]]
    of_tokens = _unit_of_tokens(units, endings)
    joint = _class_pairs(numbered, end, of_tokens, classes)
    for _ in range(CORPUS_SWEEPS):
        classes = _best_classes(numbered, end, of_tokens, classes, joint)
        joint = _class_pairs(numbered, end, of_tokens, classes)
    rest_tokens = ending_tokens - np.bincount(endings[own], counts[own], ENDINGS)
    unit_counts = np.r_[rest_tokens, counts[own]]
    class_counts = np.bincount(classes, unit_counts + 1, CLASSES)
    rest_words = ending_words - np.bincount(endings[own], minlength=ENDINGS)
    return ClassModel(
        words, counts, units, classes, np.log10((unit_counts + 1) / class_counts[classes]),
        np.log10((joint + 1) / (joint + 1).sum(1, keepdims=True)), np.log10(rest_tokens + rest_words + 1),
        int(ending_tokens.sum()), int(ending_words.sum()))


SCAN_SCHEMA = "block string, bucket int, words binary, rows binary, doc_ids binary, sums binary"


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model trained on the texts that are not `held_out`.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (unigram counts plus one) and score (the class model), both as log10
    probabilities of the whole text.  Words are runs without white space, A-Z folded; each
    text ends with a closing token.  Null text counts as empty, a null `held_out` as false;
    repeated rows are scored one by one, other columns ignored, an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    n_buckets = _bucket_count(docs)
    texts = docs.where("not held_out").select("text")
    counted = count_words(texts, n_buckets)
    model = train(texts, counted)
    scanned = stored(docs.mapInArrow(_scanner(spark.sparkContext.broadcast(model), n_buckets), SCAN_SCHEMA), "scored-texts")
    found = (scanned.where("bucket >= 0").select("bucket", "block", "words", "rows").groupBy("bucket")
             .cogroup(counted.select("bucket", "words", "counts").groupBy("bucket"))
             .applyInArrow(_look_up, "block string, rows binary, sums binary"))
    whole = scanned.where("bucket < 0").select("block", "doc_ids", "rows", "sums")
    parts = whole.unionByName(found.withColumn("doc_ids", F.lit(None).cast("binary")))
    base = np.log10(model.total + model.distinct + 1)
    return parts.groupBy("block").applyInArrow(_finish, (
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_sum double, class_score double")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("log_sum") - F.col("n_tokens") * F.lit(float(base))).alias("base_score"),
        F.col("class_score").alias("score"))


SUMS = ["held_out", "n_tokens", "n_known", "log_sum", "class_score"]


def _scanner(shared, n_buckets: int):
    """Score the shared words of each text in place, and pass on the others by bucket."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ClassModel = shared.value
        word_logs = np.log10(model.counts + 1.0)
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums, words, rows = [], [], []
            for block in text_blocks(batch.column(2)):
                hashes, endings, text = _tokens(block)
                place, known = _lookup(model.words, hashes)
                logs = np.where(known, word_logs[place], 0) if len(word_logs) else np.zeros(len(hashes))
                units = _units(hashes, endings, model.words, model.units)
                classes = model.classes[units]
                first = np.r_[True, text[1:] != text[:-1]]
                start = model.classes[_units(np.array([END]), np.zeros(1, int), model.words, model.units)[0]]
                before = np.where(first, start, np.r_[start, classes[:-1]])
                by_ending = units < ENDINGS
                score = (model.class_logs[before, classes] + model.unit_logs[units]
                         + np.where(by_ending, logs - model.ending_logs[endings], 0))
                sums.append(np.stack([np.bincount(text, v, block.size) for v in (
                    np.ones(len(text)), known.astype(float), logs, score)]))
                words.append(hashes[~known])
                rows.append((text[~known] + block.first).astype(np.uint32))
            if not sums:
                continue
            ids = batch.column(0)
            name = pa.scalar(f"{part}-{number}")
            number += 1
            held_out = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            whole = np.vstack([held_out, np.hstack(sums)])
            valid = ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
            yield _scan_row(pa.array([name.as_py()]), pa.array([-1], pa.int32()), doc_ids=binary_column(
                [np.concatenate([ids.fill_null(0).to_numpy(), valid])]), sums=binary_column([whole]))
            words, rows = np.concatenate(words), np.concatenate(rows)
            packed = _packed(_buckets(words, n_buckets), ["words", "rows"], [words, rows], block=name)
            yield _scan_row(packed.column("block"), packed.column("bucket"), words=packed.column("words"),
                            rows=packed.column("rows"))

    return scan


def _scan_row(block: pa.Array, bucket: pa.Array, **values: pa.Array) -> pa.RecordBatch:
    names = ["words", "rows", "doc_ids", "sums"]
    return pa.RecordBatch.from_arrays(
        [block, bucket, *[values.get(n, pa.nulls(len(block), pa.binary())) for n in names]], ["block", "bucket", *names])


def _look_up(key: tuple, asked: pa.Table, counted: pa.Table) -> pa.Table:
    """For each block, the rows with words of this bucket: known tokens and the sum of log10 (count + 1)."""
    words = _read(counted.column("words")[0], np.uint64) if len(counted) else np.empty(0, np.uint64)
    logs = np.log10(_read(counted.column("counts")[0], np.int64) + 1.0) if len(counted) else np.empty(0)
    rows, sums = [], []
    for hashes, texts in zip(asked.column("words"), asked.column("rows"), strict=True):
        place, known = _lookup(words, _read(hashes, np.uint64))
        present, at = np.unique(_read(texts, np.uint32)[known], return_inverse=True)
        rows.append(present)
        sums.append(np.stack([np.bincount(at, minlength=len(present)).astype(float),
                              np.bincount(at, logs[place[known]] if len(logs) else None, len(present))]))
    return pa.table({"block": asked.column("block"), "rows": binary_column(rows), "sums": binary_column(sums)})


def _finish(table: pa.Table) -> pa.Table:
    """Join the parts of one block of texts."""
    whole = next(i for i, ids in enumerate(table.column("doc_ids")) if ids.is_valid)
    ids, valid = _read(table.column("doc_ids")[whole], np.int64).reshape(2, -1)
    sums = _read(table.column("sums")[whole], float).reshape(len(SUMS), -1).copy()
    for i, (rows, more) in enumerate(zip(table.column("rows"), table.column("sums"), strict=True)):
        if i != whole:
            known, logs = _read(more, float).reshape(2, -1)
            rows = _read(rows, np.uint32)
            sums[2, rows] += known
            sums[3, rows] += logs
            sums[4, rows] += logs
    held_out, n_tokens, n_known, log_sum, class_score = sums
    return pa.table({"doc_id": pa.array(ids, mask=valid == 0), "held_out": held_out > 0,
                     "n_tokens": n_tokens.astype(np.int64), "n_known": np.round(n_known).astype(np.int64),
                     "log_sum": log_sum, "class_score": class_score})
