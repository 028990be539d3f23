"""Text counts against plain Python; the guarantee and the use of the learned cutoffs."""

import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsmith.llm.quality import STEPS, apply_quality_rules, best_cutoff, binomial_tail, text_counts


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_plain_python(documents):
    rng = random.Random(1)
    pieces = ["a", "b", "É", "#x", "日本", "\n", "\n\n", " ", "\t", "a b c", "same line\n", " ", "<>", "\r\n"]
    rows = [(i, "".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.choice([0, 2, 10, 80]))))
            for i in range(200)] + [(500, None), (501, "w " * 30000)]
    frame = text_counts(documents(rows).withColumn("n_words", F.lit("clash")))
    got = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in frame.collect()}
    assert got == {i: _expected(t) for i, t in rows}


def test_binomial_tail_is_exact():
    for n, k, p in [(50, 0, 0.05), (400, 2, 0.02), (1000, 10, 0.02)]:
        assert binomial_tail(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_rarely_break_their_promise():
    """Scores whose true exceedance is known: the share of runs with a cutoff above the risk stays under the error."""
    rng = np.random.default_rng(0)
    broken = 0
    for _ in range(300):
        good = np.bincount(rng.integers(0, STEPS + 1, 2000), minlength=STEPS + 1)
        bad = np.bincount(rng.integers(STEPS // 2, STEPS + 1, 2000), minlength=STEPS + 1)
        cutoff, _, _ = best_cutoff(good, bad * 1000, risk=0.02, error=0.1)
        broken += (STEPS - cutoff) / (STEPS + 1) > 0.02
    assert broken <= 0.1 * 300 + 10


def test_too_few_labels_certify_nothing():
    good, bad = np.zeros(STEPS + 1, int), np.zeros(STEPS + 1, int)
    good[0], bad[900] = 20, 20
    assert best_cutoff(good, bad, risk=0.01, error=0.01)[0] == STEPS
    good[0] = 2000
    assert 0 <= best_cutoff(good, bad, risk=0.01, error=0.01)[0] < 900


def test_rejects_junk_and_keeps_clean_text(spark):
    # made-up texts: clean prose, symbol junk and insults from an invented word list
    rng = random.Random(2)
    rows, marks = [], []
    for i in range(3000):
        kind = ("clean", "clean", "clean", "junk", "toxic")[i % 5]
        words = [f"w{rng.randrange(3000)}" for _ in range(80)]
        if kind == "junk":
            words = [w + "$$$" for w in words]
        if kind == "toxic":
            words[rng.randrange(80)] = words[rng.randrange(80)] = "blockheadish"
        rows.append((i, " ".join(words), "en", kind))
        if i < 2800:
            marks.append((i, int(kind != "junk"), int(kind == "toxic")))
    rows += [(9000, None, None, "none"), (9001, "short", "xx", "none"), (None, "", "en", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame(marks + [(None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    kept = Counter((r.row.kept, r.kept) for r in apply_quality_rules(docs, labels).collect())
    assert kept == {("clean", True): 1800, ("junk", False): 600, ("toxic", False): 600, ("none", False): 3}
    empty = apply_quality_rules(docs.limit(0), labels.limit(0))
    assert empty.count() == 0
