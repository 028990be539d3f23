"""Base kinds against plain regular expressions over the whole text; every value here is made up."""

import random
import re

from pyspark.sql import functions as F

from feedsmith.llm.pii import _cues, find_spans, passes_luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                  "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_base_kinds_equal_regular_expressions():
    rng = random.Random(4)
    pieces = ["a", "@", ".", "b.c", "1", "25", "300", "-", " ", "+", "+4", "(", ")", "4111 1111 1111 1111", "%", "é", "@x.y",
              "10.0.0.1", "_", "+49 170 1234567", "\n", "://", "www.", "token = "]
    cues = _cues()
    for _ in range(6000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        got = [s for s in find_spans(text, cues) if s[0] in PATTERNS]
        assert got == _expected(text), text


def test_long_runs_of_digits():
    text = "0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".2.3.4"
    assert [s for s in find_spans(text, _cues()) if s[0] == "ip"] == [("ip", 0, 5007)]


def test_added_kinds():
    text = "see https://docs.example.org/a?b=1. or www.example.com, @some_one; IBAN: DE00 1234 x token = \"ab12cd\""
    got = [(k, text[a:b]) for k, a, b in find_spans(text, _cues())]
    assert got == [("url", "https://docs.example.org/a?b=1"), ("url", "www.example.com"), ("account", "@some_one"),
                   ("account", "DE00 1234"), ("account", "ab12cd")]


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_rows_with_null_long_and_repeated_texts(documents):
    rows = [(1, None), (2, ""), (3, "é a@b.de"), (3, "é a@b.de"), (None, "x" * 200_000 + " 10.0.0.1")]
    got = personal_data(documents(rows).withColumn("spans", F.lit(0))).collect()
    assert sorted((str(r.row.doc_id), [tuple(s) for s in r.spans]) for r in got) == [
        ("1", []), ("2", []), ("3", [("email", 2, 8)]), ("3", [("email", 2, 8)]), ("None", [("ip", 200001, 200009)])]
    assert personal_data(documents([])).count() == 0
