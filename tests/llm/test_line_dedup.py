"""Repeated lines against a comparison of all lines in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedsmith.llm.line_dedup import CHANGED_SHARE, PIECES, drop_repeated_lines, repeated_lines


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(rows, edits, min_chars):
    places = sorted({(i, pos, line) for i, text in rows if i is not None and text is not None
                     for pos, line in enumerate(text.split("\n")) if len(line) >= min_chars or re.search(r"\w", line)})
    first = {}
    for i, pos, line in places:
        first.setdefault(line, (i, pos))
    long = [line for line in first if len(line) >= min_chars]
    near = {b for a in long for b in long if first[a] < first[b] and 0 < _distance(a, b) <= edits}
    return {(i, pos, line in near) for i, pos, line in places if line in near or first[line] < (i, pos)}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_equals_comparison_of_all_lines(documents, edits):
    rng = random.Random(edits)
    bases = ["".join(rng.choice("abé ") for _ in range(rng.randrange(6, 22))) for _ in range(12)]

    def line():
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(edits + 2)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "a", "x", "ab"])
        return "".join(text)

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(6)))) for i in range(40)]
    rows += [(50, None), (51, ""), (None, bases[0]), (3, rows[3][1])]
    got = {(r.doc_id, r.pos, r.near) for r in repeated_lines(documents(rows), edits, min_chars=6).collect()}
    assert got == _expected(rows, edits, 6)


def test_changed_words_equal_comparison_of_all_lines(documents):
    rng = random.Random(4)
    bases = [[rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(n)] for n in (1, 2, 5, 9, 31, 32, 33, 64, 70)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = rng.choice([[], ["new"], ["other"]])
        return rng.choice([" ", " ", "  "]).join(words)

    rows = [(i, "\n".join(line() for _ in range(4))) for i in range(30)]
    places = [(i, pos, line) for i, text in rows for pos, line in enumerate(text.split("\n")) if line]
    first = {}
    for i, pos, text in places:
        first.setdefault(text, (i, pos))

    def small_changes(words):
        """(start, end) of the pieces that are a small part of the line."""
        n, size = len(words), len(" ".join(words))
        cuts = [n * i // min(n, PIECES) for i in range(min(n, PIECES) + 1)]
        return {(i, j) for i, j in zip(cuts, cuts[1:])
                if size - len(" ".join(words[:i])) - len(" ".join(words[j:])) <= CHANGED_SHARE * size}

    def close(a, b):
        x, y = a.split(), b.split()
        apart = [i for i, (v, w) in enumerate(zip(x, y)) if v != w]
        return (abs(len(a) - len(b)) <= 1 and _distance(a, b) <= 1
                or len(x) == len(y) and any(all(i <= k < j for k in apart) for i, j in small_changes(x) & small_changes(y)))

    near = {b for a in first for b in first if first[a] < first[b] and min(len(a), len(b)) >= 6 and close(a, b)}
    expected = {(i, pos, text in near) for i, pos, text in places if text in near or first[text] < (i, pos)}
    got = repeated_lines(documents(rows), min_chars=6, changed_words=True).collect()
    assert {(r.doc_id, r.pos, r.near) for r in got} == expected


def test_drops_a_line_with_one_changed_word(documents):
    text = "This library is distributed in the hope that it will be {}."
    rows = [(1, text.format("useful")), (2, text.format("appreciated")), (3, "Something else is distributed in this hope of mine.")]
    got = {r.row.doc_id: r.dropped for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == {1: [], 2: [0], 3: []}


def test_keeps_lines_whose_changed_word_is_most_of_them(documents):
    lines = ["図書館は朝九時に開き、夕方六時に閉まります。休館日は月曜日で、祝日の場合は翌日です。入館は無料です。",
             "山の上の小さな村では、冬になると雪が深く積もり、人々は家の中で静かに布を織って春が来るのを待つ。",
             "https://example.org/first/page/about/cats.html", "https://example.org/other/page/on/dogs.html?page=2",
             "Photographer: https://example.com/one/picture/a.jpg", "Photographer: Wolfeschlegelsteinhausenbergerdorff"]
    rows = [(i, line) for i, line in enumerate(lines)] + [(9, lines[0][:-1] + "！")]
    got = {(r.doc_id, r.near) for r in repeated_lines(documents(rows), changed_words=True).collect()}
    assert got == {(9, True)}


def test_keeps_first_copy_and_other_columns(documents):
    passage, short = "a passage that many documents share with each other", "short"
    rows = [(2, f"{short}\n{passage}\nown text of document two, nothing else"), (1, f"{passage}\n{short}"),
            (3, f"{passage}."), (4, None), (None, passage), (5, "\n\n")]
    frame = drop_repeated_lines(documents(rows).withColumn("dropped", F.lit("clash")))
    got = {r.row.doc_id: (r.text, r.dropped) for r in frame.collect()}
    assert got == {1: (f"{passage}\n{short}", []), 2: ("own text of document two, nothing else", [0, 1]),
                   3: ("", [0]), 4: (None, []), None: (passage, []), 5: ("\n\n", [])}
    assert drop_repeated_lines(documents([])).count() == 0


def test_short_lines_repeat_when_they_hold_a_word(documents):
    rows = [(1, "MIT License.\n}\n\n7"), (2, "MIT License.\n}\n\n7\nMIT Licence."), (3, "}\nMIT License.")]
    got = {(r.doc_id, r.pos, r.near) for r in repeated_lines(documents(rows)).collect()}
    assert got == {(2, 0, False), (2, 3, False), (3, 1, False)}


def test_main_path_runs_without_python(documents):
    plan = drop_repeated_lines(documents([(1, "x" * 40)]))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
