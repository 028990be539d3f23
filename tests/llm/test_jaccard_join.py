"""Jaccard components against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from feedsmith.llm.jaccard_join import _bits_apart, _wide_sketch, jaccard_components


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def _expected(rows):
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in ids}


def _result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_equals_brute_force_on_edited_copies(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "x y"]
    rows = []
    for base in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([3, 5, 6, 9, 30, 60, 200]))]
        for _ in range(rng.choice([1, 2, 5])):
            edited = list(text)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(edited)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one TWO"), (1005, "a " * 5000)]
    assert _result(jaccard_components(documents(rows))) == _expected(rows)


def test_chain_of_near_copies_is_one_component(documents):
    text = [f"t{i}" for i in range(100)]
    rows = []
    for step in range(12):
        text = list(text)
        text[8 * step] = f"changed{step}"
        rows.append((50 - step, " ".join(text)))
    result = _result(jaccard_components(documents(rows)))
    assert result == _expected(rows)
    assert {c for _, c in result.values()} == {39}


def test_empty_table_null_ids_and_clashing_columns(spark, documents):
    assert jaccard_components(documents([])).count() == 0
    rows = documents([(None, "a b c d e f"), (4, "a b c d e f"), (3, "a b c d e f")]).withColumn("node", F.lit("x"))
    got = sorted(((r.doc_id or -1), r.component_id) for r in jaccard_components(rows).collect())
    assert got == [(-1, None), (3, 3), (4, 3)]


def test_texts_under_one_id_are_one_document(documents):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcd"]
    rows = [(5, text) for text in texts] + [(i, text) for i, text in enumerate(texts)] + [(9, "none of these words")]
    got = {(r.doc_id, r.component_id) for r in jaccard_components(documents(rows)).collect()}
    assert got == {(i, 0) for i in (0, 1, 2, 3, 5)} | {(9, 9)}


def test_wide_sketches_never_differ_by_more_than_the_sets():
    rng = np.random.default_rng(2)
    for n, m, common in [(1, 1, 0), (40, 30, 25), (3000, 3500, 2800), (5000, 100, 100)]:
        values = rng.integers(0, 1 << 63, n + m, dtype=np.uint64)
        a, b = values[:n], np.r_[values[:common], values[n : n + m - common]]
        assert _bits_apart(_wide_sketch(a), _wide_sketch(b)) <= n + m - 2 * common
