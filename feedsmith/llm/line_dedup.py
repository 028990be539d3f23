"""Lines that repeat across documents, exactly or up to a few edits or words, by DataFrame operations only.

Equal lines are grouped by hashes.  For the near repeats, each distinct line is cut
into `edits` + 1 segments: a line within that many edits keeps at least one segment
unchanged, shifted by no more than the edits before it.  Segments are therefore
indexed by line length and segment number, and each line looks up only the substrings
that could match there.  Pairs that meet are first compared by letter counts, then by
a banded edit distance that gives up beyond the threshold.

A changed word can take a dozen edits, too many for segments of characters.  Lines are
therefore also cut into PIECES pieces of whole words.  Two lines that agree in all but one
piece repeat each other, so the rest of the line is a key that both have: lines are grouped
by it and need no comparison in pairs.  Only lines that share their first or last half with
another line get such keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored

COUNTED_LETTERS = "eatn"
FILTER_VALUES = 1 << 20  # distinct values of the broadcast filter on line ids
PIECES = 32  # pieces of a line in which words may be changed; one word each in lines of up to as many words
CHANGED_SHARE = 0.2  # largest part of a line's characters that a changed piece may take


def _lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(doc_id, pos, line, id, place): the lines that hold a word or are long; `place` orders them."""
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("pos")
    return (lines.where((F.char_length("line") >= min_chars) | F.col("line").rlike(r"[\p{L}\p{N}]"))
            .select("doc_id", "pos", "line", F.xxhash64("line").alias("id"), place.alias("place")))


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start, length) of each of the `edits` + 1 segments of a line, the longer ones last."""
    base = F.floor(length / (edits + 1)).cast("int")
    longer = length - base * (edits + 1)
    extra = [F.greatest(longer - (edits + 1 - i), F.lit(0)) for i in range(edits + 2)]
    return [(base * i + extra[i], base + extra[i + 1] - extra[i]) for i in range(edits + 1)]


def _segment_key(length: Column, number: int, text: Column) -> Column:
    return F.xxhash64(length, F.lit(number), text)


def _index_keys(edits: int) -> list[Column]:
    """The segments of a line, as keys for others to find."""
    length = F.char_length("line")
    return [_segment_key(length, i, F.col("line").substr(start + 1, size))
            for i, (start, size) in enumerate(_segments(length, edits))]


def _probe_keys(edits: int) -> list[Column]:
    """The substrings of a line that can be a segment of a line as long or up to `edits` shorter."""
    keys = []
    for shorter in range(edits + 1):
        length = F.char_length("line") - shorter
        for i, (start, size) in enumerate(_segments(length, edits)):
            # edits left of the segment shift it by at most i, those right of it by the rest
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                keys.append(_segment_key(length, i, F.col("line").substr(start + shift + 1, size)))
    return keys


def _with_words(lines: DataFrame) -> DataFrame:
    """Add `words`, the line with single spaces between its words, and their number `n_words`."""
    spaced = F.col("line").rlike(r"^\s|\s$|\s\s|[^\S ]")
    words = F.when(spaced, F.trim(F.regexp_replace("line", r"\s+", " "))).otherwise(F.col("line"))
    lines = lines.withColumn("words", words)
    spaces = F.octet_length("words") - F.octet_length(F.replace(F.col("words"), F.lit(" "), F.lit("")))
    return lines.withColumn("n_words", spaces + 1)


def _first_words(count: Column) -> Column:
    return F.call_function("substring_index", F.col("words"), F.lit(" "), count.cast("int"))


def _last_words(count: Column) -> Column:
    return _first_words(-count)


def _halves() -> list[Column]:
    """Keys of the first and the last half of a line's words; null for a single word."""
    half = F.floor(F.col("n_words") / 2)
    return [F.when(half > 0, F.xxhash64("n_words", F.lit(side), words))
            for side, words in enumerate((_first_words(half), _last_words(F.col("n_words") - half)))]


def _other_pieces(lines: DataFrame) -> DataFrame:
    """Each line with a `key` of all its words but one piece, for every piece that is a small part of it."""
    pieces = F.least(F.col("n_words"), F.lit(PIECES))
    start, end = (F.floor(F.col("n_words") * (F.col("piece") + i) / pieces) for i in (0, 1))
    before, after = _first_words(start), _last_words(F.col("n_words") - end)
    size = F.char_length("words")
    return (lines.where("n_words > 1").withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
            .where(size - F.char_length(before) - F.char_length(after) <= CHANGED_SHARE * size)
            .withColumn("key", F.xxhash64("n_words", "piece", before, after)))


def _letter_counts() -> Column:
    """How often each of COUNTED_LETTERS occurs, 15 bits each."""
    size = F.octet_length("line")
    counts = [F.least(size - F.octet_length(F.replace(F.col("line"), F.lit(c))), F.lit((1 << 15) - 1)).cast("long")
              for c in COUNTED_LETTERS]
    return reduce(lambda packed, count: F.shiftleft(packed, 15) + count, counts)


def _letters_apart(a: str, b: str) -> Column:
    """Difference of two letter counts; one edit changes it by at most 2."""
    part = lambda name, k: F.shiftright(F.col(name), 15 * k).bitwiseAND((1 << 15) - 1)
    return reduce(Column.__add__, [F.abs(part(a, k) - part(b, k)) for k in range(len(COUNTED_LETTERS))])


def repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 32, id_col: str = "doc_id",
                   text_col: str = "text", changed_words: bool = False) -> DataFrame:
    """(doc_id, pos, near): every line that repeats an earlier one, by document id, then position.

    `near` tells lines that differ from an earlier line by 1 to `edits` characters from
    exact repeats.  With `changed_words` this includes lines that differ only in white space
    or in one place: a single word, or in lines of over PIECES words one of PIECES equal
    pieces, if it takes no more than CHANGED_SHARE of the characters of either line.  Text
    without spaces is one word, so only characters count there.

    Lines of fewer than `min_chars` characters only count as exact repeats, and only if they
    hold a letter or digit.  Rows with a null id or text have no lines here; rows sharing an
    id are one document.
    """
    lines = _lines(docs, id_col, text_col, min_chars)
    keys = {f"index_{i}": key for i, key in enumerate(_index_keys(edits))}
    keys |= {f"probe_{i}": key for i, key in enumerate(_probe_keys(edits))}
    keys = {name: F.when(F.char_length("line") >= min_chars, key) for name, key in keys.items()}
    if changed_words:
        keys |= {f"half_{i}": F.when(F.char_length("line") >= min_chars, key) for i, key in enumerate(_halves())}
    keyed = (_with_words(lines) if changed_words else lines).select(
        "id", "place", _letter_counts().alias("letters"), *[key.alias(name) for name, key in keys.items()])
    distinct = stored(keyed.groupBy("id", "letters", *keys).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("times")), "lines")

    def exploded(kind: str, side: str) -> DataFrame:
        found = F.explode(F.array_distinct(F.array(*[k for k in keys if k.startswith(kind)])))
        return distinct.select(found.alias("key"), F.col("id").alias(side), F.col("letters").alias(f"letters_{side}"))

    pairs = (exploded("index", "a").join(exploded("probe", "b"), "key")
             .where((F.col("a") != F.col("b")) & (_letters_apart("letters_a", "letters_b") <= 2 * edits)).select("a", "b"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    near = _later_of_near(lines, stored(pairs, "line-pairs"), edits)
    if changed_words:
        near = near.unionByName(_later_of_changed(lines, distinct)).distinct()
    repeats = (distinct.select("id", "first", "times").join(near, "id", "left")
               .where("times > 1 or near").select("id", "first", F.coalesce("near", F.lit(False)).alias("near")))
    return (lines.select("doc_id", "pos", "id", "place").join(stored(repeats, "line-repeats"), "id")
            .where("near or place > first").select("doc_id", "pos", "near"))


def _texts(lines: DataFrame, needed: DataFrame) -> DataFrame:
    """The lines whose id is in `needed`, once each, with their first place."""
    value = F.pmod("id", F.lit(FILTER_VALUES)).alias("value")
    return (lines.withColumn("value", value)
            .join(F.broadcast(needed.select(value).distinct()), "value", "left_semi").join(needed, "id")
            .groupBy(*[c for c in lines.columns if c not in ("doc_id", "pos", "place")]).agg(F.min("place").alias("first")))


def _later_of_near(lines: DataFrame, pairs: DataFrame, edits: int) -> DataFrame:
    """(id, near): of each pair of lines within the distance, the one that first occurs later."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-ids")
    texts = stored(_texts(lines.select("id", "line", "place"), needed), "line-texts")
    a, b = (texts.select(*[F.col(c).alias(f"{c}_{side}") for c in texts.columns]) for side in "ab")
    close = F.levenshtein("line_a", "line_b", edits) > 0  # -1 beyond the threshold
    return (pairs.join(a, F.col("a") == F.col("id_a")).join(b, F.col("b") == F.col("id_b")).where(close)
            .select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("id"))
            .distinct().withColumn("near", F.lit(True)))


def _later_of_changed(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """(id, near): the lines that agree with an earlier one in all but a piece of their words."""
    halves = distinct.select("id", F.explode(F.array("half_0", "half_1")).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    needed = stored(halves.join(shared, "half").select("id").distinct(), "line-ids")
    texts = _with_words(_texts(lines.select("id", "line", "place"), needed))
    keyed = stored(_other_pieces(texts).select("id", "key", "first"), "line-pieces")
    earliest = keyed.groupBy("key").agg(F.min("first").alias("earliest"))
    return (keyed.join(earliest, "key").where("first > earliest").select("id").distinct()
            .withColumn("near", F.lit(True)))


def drop_repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 32, id_col: str = "doc_id",
                        text_col: str = "text", changed_words: bool = True) -> DataFrame:
    """(row, text, dropped): each row as a struct, its text without repeated lines, and their positions.

    The first document with a line keeps it (see `repeated_lines`).  A text without
    repeated lines is returned unchanged; null stays null.  The struct keeps the input's
    columns apart, whatever their names.  An empty table gives an empty result.
    """
    repeated = (repeated_lines(docs, edits, min_chars, id_col, text_col, changed_words).groupBy(F.col("doc_id").alias("id"))
                .agg(F.array_sort(F.collect_set("pos")).alias("dropped")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("dropped"), i))
    return (rows.join(repeated, "id", "left")
            .select("row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))
