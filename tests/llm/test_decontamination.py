"""Phrase search against a scan of every window in plain Python."""

import random
import re

from feedsmith.llm.decontamination import build_index, contamination, search_index


def _words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _expected(text, items, window=13):
    words = _words(text)
    hit, found = set(), set()
    for item_id, item in items:
        terms = _words(item)
        size = min(window, len(terms))
        windows = {tuple(terms[i : i + size]) for i in range(len(terms) - size + 1)} if size else set()
        for i in range(len(words) - size + 1) if size else ():
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_plain_scan(spark, documents):
    rng = random.Random(3)
    vocabulary = ["the", "of", "É", "x1", "And", "Zürich", "ok"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 4, 13, 14, 30])))) for i in range(12)]
    items += [(100, None), (101, "..."), (102, items[3][1])]
    rows = []
    for i in range(60):
        words = [rng.choice(vocabulary) + rng.choice(["", "", ",", "-"]) for _ in range(rng.choice([0, 3, 20, 300]))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = items[rng.randrange(12)][1].split()[rng.choice([0, 0, 2]):]
        rows.append((i, rng.choice([" ", "\n", "; "]).join(words)))
    rows += [(200, None), (201, ""), (202, items[2][1].upper()), (None, items[3][1]), (5, items[4][1])]
    index = build_index(documents(rows))
    found = contamination(index, search_index(index, spark.createDataFrame(items, "item_id long, text string")))
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect())
    assert got == sorted((str(i), *_expected(text, items)) for i, text in rows)


def test_proximity_match_allows_an_inserted_word(spark, documents):
    phrase = [f"w{i}" for i in range(13)]
    broken = [*phrase[:6], "extra", *phrase[6:]]
    index = build_index(documents([(1, " ".join(phrase)), (2, " ".join(broken)), (3, " ".join(reversed(phrase)))]))
    items = spark.createDataFrame([(7, " ".join(phrase))], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(index, search_index(index, items)).collect()}
    assert [found[i]["items"] for i in (1, 2, 3)] == [["7"], [], []]
    assert [found[i].near_items for i in (1, 2, 3)] == [[], ["7"], []]


def test_empty_tables(spark, documents):
    no_items = spark.createDataFrame([], "item_id long, text string")
    index = build_index(documents([(1, "a b")]))
    assert [tuple(r)[:3] for r in contamination(index, search_index(index, no_items)).collect()] == [(1, 2, 0)]
    empty = build_index(documents([]))
    assert contamination(empty, search_index(empty, no_items)).count() == 0
