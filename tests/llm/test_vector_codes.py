"""Codes, errors and codebooks against plain Python integers."""

import math
import random

import numpy as np
import pytest

from feedsmith.llm import vector_codes as vc


def trained(vectors, parts, entries, rounds, scale):
    """(codebooks, [(code, error)]) for {id: vector}, in Python integers."""
    ints = [[math.floor(x * scale) for x in vectors[i]] for i in sorted(vectors)]
    width = len(ints[0]) // parts
    books, codes, errors = [], [""] * len(ints), [0] * len(ints)
    for p in range(parts):
        pieces = [v[p * width:(p + 1) * width] for v in ints]
        book = [list(piece) for piece in pieces[:entries]]

        def nearest(piece):
            distances = [sum((a - b) ** 2 for a, b in zip(piece, entry, strict=True)) for entry in book]
            return distances.index(min(distances)), min(distances)

        for _ in range(rounds):
            members = [[] for _ in book]
            for piece in pieces:
                members[nearest(piece)[0]].append(piece)
            book = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
        books.append(book)
        for i, piece in enumerate(pieces):
            at, distance = nearest(piece)
            codes[i] += f"{at:02x}"
            errors[i] += distance
    return books, dict(zip(sorted(vectors), zip(codes, errors, strict=True), strict=True))


@pytest.mark.parametrize("size", [1.0, 20000.0])
def test_equals_python_integers(spark, size):
    rng = random.Random(8)
    vectors = {i * 3 - 50: [rng.uniform(-size, size) for _ in range(16)] for i in range(300)}
    vectors |= {1000 + i: vectors[-50] for i in range(200)}  # many copies of one vector
    unusable = [None, [], [0.5] * 8, [None] + [0.5] * 15, [math.nan] + [0.5] * 15, [math.inf] * 16, [1e30] * 16]
    rows = [(i, v, "clash") for i, v in vectors.items()] + [(-1000 + i, v, None) for i, v in enumerate(unusable) if v != [0.5] * 8]
    rows.append((5000, [0.5] * 8, None))
    frame = spark.createDataFrame(rows, "id long, v array<double>, code string").repartition(4)
    # a huge first vector sets the length, but takes no part
    books = vc.train_codebooks(frame, "id", "v", parts=4, entries=6, rounds=3, scale=64)
    expected_books, expected = trained(vectors, 4, 6, 3, 64)
    assert books.entries.tolist() == expected_books
    got = {r.row.id: (r.code, r.error) for r in vc.encode_vectors(frame, books, "v", ["id", "code"]).collect()}
    assert len(got) == len(rows)
    assert {i: got[i] for i in vectors} == expected
    assert all(found == (None, None) for i, found in got.items() if i not in vectors)


def test_limb_products_are_exact():
    rng = np.random.default_rng(1)
    top = vc.largest_component(64)
    values, entries = rng.integers(-top, top + 1, (50, 64)), rng.integers(-top, top + 1, (9, 64))
    exact = [[sum(a * b for a, b in zip(v, e, strict=True)) for e in entries.tolist()] for v in values.tolist()]
    assert vc.limb_products(values, entries).tolist() == exact


def test_ties_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(2, [1.0, 1.0]), (1, [1.0, 1.0])], "id long, v array<float>")
    books = vc.train_codebooks(frame, "id", "v", parts=2, entries=16, scale=1)
    assert books.entries.shape == (2, 2, 1)
    assert {(r.code, r.error) for r in vc.encode_vectors(frame, books, "v", ["id"]).collect()} == {("0000", 0)}
    none = frame.limit(0)
    assert vc.train_codebooks(none, "id", "v") is None
    assert vc.encode_vectors(none, None, "v", ["id"]).count() == 0
    with pytest.raises(ValueError):
        vc.train_codebooks(frame, "id", "v", parts=3)
