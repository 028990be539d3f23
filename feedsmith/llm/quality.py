"""Quality rules whose cutoffs are chosen under a guarantee on wrongly rejected documents.

Each rule rejects documents whose score lies above a cutoff.  For every stratum and
rule, labelled holdout documents are counted by score, and cutoffs are tested from
the loosest on: one is certified while an exact binomial test shows that it rejects
at most `risk` of the good documents, and testing stops at the first that fails.
The error level is shared out over all strata and rules, so with probability
1 - `error` every cutoff in use keeps its promise.  Without enough labels nothing
is certified and the rule rejects nothing in that stratum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.storage import stored
from feedsmith.llm.words import (
    ALPHANUMERIC,
    NOT_NEWLINE,
    NOT_WHITE_SPACE,
    Block,
    find_words,
    hash_windows,
    hash_words,
    mix,
    text_blocks,
)
from feedsmith.session import ship_package

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
STEPS = 1000  # scores are compared in thousandths
LEXICON_DOCUMENTS = 20_000  # labelled documents the abusive-word list is learned from, at most
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_abusive"]

# score of each rule: the share of a text that is suspect
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "abusive_words": ("n_abusive", "n_words"),
}


def text_counts(docs: DataFrame, text_col: str = "text", abusive: list[str] = ()) -> DataFrame:
    """(row, counts...): each row of `docs` as a struct, beside the counts of its text.

    Null and empty texts count zero.  The struct keeps the input's columns apart
    from the counts, whatever their names.
    """
    ship_package(docs.sparkSession)
    lexicon = np.unique(_term_hashes(list(abusive)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.size),
                     *[pa.array(c.astype(np.int64)) for c in _counts(block, lexicon)]], ["row", *COUNTS])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"row {rows.schema['row'].dataType.simpleString()}, "
                                  + ", ".join(f"{c} long" for c in COUNTS))


def _term_hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([hash_words(b, find_words(b, ALPHANUMERIC), ALPHANUMERIC, lower=True)
                           for b in text_blocks(pa.array([*words, ""]))])


def _sum_by_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][bounds])


def _counts(block: Block, lexicon: np.ndarray) -> list[np.ndarray]:
    data, texts = block.data, np.arange(block.size)
    words = find_words(block, NOT_WHITE_SPACE)
    characters = ((data & 0xC0) != 0x80) & NOT_WHITE_SPACE[data]

    lines = find_words(block, NOT_NEWLINE)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner = np.repeat(texts, lines.counts())[worded]
    salt = mix(texts.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(hash_words(block, lines, NOT_NEWLINE, lower=False)[worded] ^ salt[owner], return_index=True)
    n_lines = np.bincount(owner, minlength=block.size)

    windows = hash_windows(hash_words(block, words, NOT_WHITE_SPACE, lower=False), 3)
    owner_of_word = np.repeat(texts, words.counts())
    whole = np.flatnonzero(owner_of_word[: len(windows)] == owner_of_word[2:]) if len(windows) else np.empty(0, int)
    _, group, times = np.unique(windows[whole] ^ salt[owner_of_word[whole]], return_inverse=True, return_counts=True)
    repeated = whole[times[group] > 1]
    covered = np.zeros(len(words.starts), dtype=bool)
    for k in range(3):
        covered[repeated + k] = True

    terms = find_words(block, ALPHANUMERIC)
    abusive = np.isin(hash_words(block, terms, ALPHANUMERIC, lower=True), lexicon)
    return [words.counts(), _sum_by_text(characters, block.bounds), _sum_by_text(SYMBOLS[data], block.bounds), n_lines,
            n_lines - np.bincount(owner[first], minlength=block.size), _sum_by_text(covered, words.bounds),
            _sum_by_text(CAPITALS[data], block.bounds), _sum_by_text(abusive, terms.bounds)]


def base_failed(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated three-word runs."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def _score(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.least(F.ceil(F.lit(STEPS) * F.col(part) / F.col(whole)), F.lit(STEPS))).otherwise(0)


def _fold(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(5))


def learn_abusive_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Words that occur almost only in documents labelled toxic.

    Learned from at most LEXICON_DOCUMENTS labelled documents of one fold, which the
    cutoffs are not tested on.  Copies of a text count once.
    """
    sample = (labels.where(F.col("toxic").isNotNull() & (_fold(id_col) == 0)).groupBy(id_col)
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64(F.col(id_col), F.lit(1))).limit(LEXICON_DOCUMENTS))
    words = F.explode(F.array_distinct(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+")))
    texts = (docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
             .withColumn("text_id", F.xxhash64(text_col)).dropDuplicates(["toxic", "text_id"]))
    found = (texts.select("toxic", words.alias("word"))
             .where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")))
    return sorted(r["word"] for r in found.where("toxic >= 10 and toxic >= 0.9 * n").collect())


def choose_cutoffs(counted: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
                   risk: float = 0.05, error: float = 0.1) -> DataFrame:
    """(stratum, rule, cutoff, n_good, good_rejected): the certified cutoffs, stored under the shared folder.

    With a chance of at least 1 - `error`, the rules together reject no more than a share of
    `risk` of the good documents of any stratum: each rule may reject an equal part of it, and
    `error` is divided among all tests.  `counted` comes from `text_counts`.  Good documents are labelled quality 1 and not
    toxic; of the certified cutoffs the one that best tells them from the others is
    taken.  Rows with a null label or in the fold of the word list are left out; a null
    stratum is a stratum of its own.
    """
    marks = (labels.where(_fold(id_col) != 0).select(F.col(id_col).alias("id"), "quality", "toxic")
             .where("quality is not null and toxic is not null"))
    scores = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _score(r).cast("int").alias("score")) for r in RULES]))
    counts = (counted.select(F.col(f"row.{id_col}").alias("id"), _stratum(stratum_col), *COUNTS)
              .where(~base_failed()).join(marks, "id")
              .select("stratum", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"), scores.alias("s"))
              .groupBy("stratum", "s.rule", "s.score")
              .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")))
    counts = stored(counts, "quality-holdout")
    tests = max(1, counts.select("stratum").distinct().count()) * len(RULES)

    def choose(table: pd.DataFrame) -> pd.DataFrame:
        cutoff, n_good, rejected = best_cutoff(
            *(np.bincount(table["score"], table[c], STEPS + 1).astype(int) for c in ("good", "bad")), risk / len(RULES), error / tests)
        return pd.DataFrame({"stratum": [table["stratum"][0]], "rule": [table["rule"][0]], "cutoff": [cutoff],
                             "n_good": [n_good], "good_rejected": [rejected]})

    return stored(counts.groupBy("stratum", "rule").applyInPandas(
        choose, "stratum string, rule string, cutoff int, n_good long, good_rejected long"), "quality-cutoffs")


def _stratum(stratum_col: str) -> Column:
    return F.coalesce(F.col(f"row.{stratum_col}").cast("string"), F.lit("")).alias("stratum")


def best_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> tuple[int, int, int]:
    """(cutoff, good documents, those rejected) from document counts by score; scores above the cutoff are rejected."""
    n_good, n_bad = int(good.sum()), max(int(bad.sum()), 1)
    above = lambda counts: np.r_[np.cumsum(counts[::-1])[::-1][1:], 0]
    good_above, bad_above = above(good), above(bad)
    certified = []
    for cutoff in range(STEPS - 1, -1, -1):
        if n_good == 0 or binomial_tail(int(good_above[cutoff]), n_good, risk) > error:
            break
        certified.append(cutoff)
    gain = {c: bad_above[c] / n_bad - 10 * good_above[c] / n_good for c in certified}
    best = max(gain.values(), default=0)
    if best <= 0:
        return STEPS, n_good, 0
    equal = [c for c in certified if gain[c] == best]
    cutoff = equal[len(equal) // 2]  # the middle of the gap between good and bad
    return cutoff, n_good, int(good_above[cutoff])


def binomial_tail(k: int, n: int, p: float) -> float:
    """Exact P(X <= k) for n draws of probability p."""
    if k >= n:
        return 1.0
    if k > n * p:  # never small enough to certify anything
        return 0.5
    term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total, value = 0.0, math.exp(term)
    while k >= 0 and value > total * 1e-17:
        total += value
        value *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(total, 1.0)


def judge(counted: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """`counted` with `base_failed`, `failed_rules` and `kept`; strata without cutoffs only face the base rules."""
    limits = cutoffs.groupBy("stratum").agg(*[
        F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"limit_{r}") for r in RULES])
    judged = counted.withColumn("stratum", _stratum(stratum_col)).join(limits, "stratum", "left")
    failed = F.array_compact(F.array(*[F.when(_score(r) > F.col(f"limit_{r}"), F.lit(r)) for r in RULES]))
    return (judged.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("stratum", *[f"limit_{r}" for r in RULES]))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", carry: list[str] | None = None) -> DataFrame:
    """(row, counts..., base_failed, failed_rules, kept) for every row of `docs`.

    Learns the abusive-word list and the cutoffs from `labels` (id, quality, toxic),
    then judges all texts.  `row` holds the columns named in `carry`, by default all.
    Repeated ids, ties and null values are judged row by row; null text has no words
    and fails the base rules.  An empty table gives an empty result.
    """
    abusive = learn_abusive_words(docs, labels, id_col, text_col)
    few = docs.select(id_col, stratum_col, text_col)
    counts = text_counts(few, text_col, abusive)
    slim = F.struct(f"row.{id_col}", f"row.{stratum_col}").alias("row")
    counts = stored(counts.select(slim, *COUNTS), "quality-counts")
    cutoffs = choose_cutoffs(counts, labels, id_col, stratum_col)
    if carry is None or not set(carry) <= {id_col, stratum_col}:
        wanted = docs if carry is None else docs.select(*dict.fromkeys([*carry, stratum_col, text_col]))
        counts = text_counts(wanted, text_col, abusive)
    return judge(counts, cutoffs, stratum_col)
