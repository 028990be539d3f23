"""Unigram scores against plain Python; the class model on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedsmith.llm import class_ngrams
from feedsmith.llm.class_ngrams import exchange_clusters, score_documents


def _tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [None]


def _held_out(i):
    return i is not None and zlib.crc32(str(i).encode()) % 7 == 2


def _held_out_column():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


@pytest.mark.parametrize("shared", [5, 200_000])
def test_base_scores_equal_plain_python(documents, monkeypatch, shared):
    monkeypatch.setattr(class_ngrams, "SHARED_WORDS", shared)  # rare words take the way over the buckets
    monkeypatch.setattr(class_ngrams, "CLUSTERED_COUNT", 200_000 // shared * 5)
    rng = random.Random(10)
    words = [f"w{min(rng.randrange(1, 60), rng.randrange(1, 60))}" for _ in range(300)] + ["É", "Z", "z"]
    rows = [(i, rng.choice([" ", "\n"]).join(rng.choice(words) for _ in range(rng.randrange(40)))) for i in range(300)]
    rows += [(400, None), (401, "never seen before"), (None, "z z"), (3, rows[3][1])]
    training = Counter(t for i, text in rows if not _held_out(i) for t in _tokens(text))
    total = sum(training.values())
    got = score_documents(documents(rows).withColumn("bucket", F.lit("clash")), _held_out_column()).collect()
    expected = Counter()
    for i, text in rows:
        tokens = _tokens(text)
        score = sum(math.log10((training[t] + 1) / (total + len(training) + 1)) for t in tokens)
        expected[i, _held_out(i), len(tokens), sum(t in training for t in tokens), total, round(score, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in got) == expected
    assert all(r.score <= 0 for r in got)


def test_class_model_predicts_held_out_texts_better(documents):
    """Texts in two made-up languages: knowing the last word tells which words can follow."""
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        words = [f"{rng.choice('ab') if i % 2 else rng.choice('xy')}{min(rng.randrange(1, 400), rng.randrange(1, 400))}"
                 for _ in range(40)]
        rows.append((i, " ".join(words)))
    got = [r for r in score_documents(documents(rows), _held_out_column()).collect() if r.held_out]
    assert len(got) > 100
    assert sum(r.score for r in got) > sum(r.base_score for r in got) + 0.2 * sum(r.n_tokens for r in got)


def test_words_beyond_the_seeds_find_their_classes(documents, monkeypatch):
    """Two made-up kinds of words with the same endings take turns."""
    monkeypatch.setattr(class_ngrams, "SEED_WORDS", 20)
    rng = random.Random(13)
    kinds = [[f"{kind}{i}zz" for i in range(150)] for kind in "ab"]
    weights = [1 / (i + 5) for i in range(150)]
    rows = [(i, " ".join(rng.choices(kinds[k % 2], weights)[0] for k in range(40))) for i in range(600)]
    texts = documents(rows).select("text")
    class_ngrams.ship_package(texts.sparkSession)
    model = class_ngrams.train(texts, class_ngrams.count_words(texts, 4))
    blocks = [next(iter(class_ngrams.text_blocks(pa.array([" ".join(words)])))) for words in kinds]
    found = []
    for block in blocks:
        place, known = class_ngrams._lookup(model.words, class_ngrams._tokens(block)[0][:-1])
        assert known.all() and (model.units[place] >= class_ngrams.ENDINGS).all()
        found.append(set(model.classes[model.units[place]]))
    assert not found[0] & found[1]


def test_exchange_finds_planted_classes():
    rng = np.random.default_rng(12)
    truth = np.arange(40) % 4
    follows = np.array([1, 2, 3, 0])  # a class is followed by the next one
    rates = np.where(truth[None, :] == follows[truth][:, None], 50, 1)
    found = exchange_clusters(rng.poisson(rates), n_classes=4)
    assert all(len(set(found[truth == c])) == 1 for c in range(4)) and len(set(found)) == 4


def test_empty_table_and_nothing_to_train_on(documents):
    assert score_documents(documents([]), _held_out_column()).count() == 0
    rows = score_documents(documents([(1, "a b")]), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0)]
