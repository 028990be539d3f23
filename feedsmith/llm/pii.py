"""Personal data found by anchors: cheap cues first, then parsers that work out the borders.

One Aho-Corasick pass over a text reports every cue: at-signs, plus signs, digits,
web schemes and words that announce an identifier.  A parser for the cue's kind then
expands it to both sides, and checks what it found (number of digits, check digit,
range of address parts).  Text between cues is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.session import ship_package

KINDS = ["email", "ip", "card", "phone", "url", "account"]
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

# words that announce an account or document number
IDENTIFIER_CUES = ["account", "api_key", "iban", "login", "passport", "password", "secret", "ssn", "token", "user_id"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,15}$")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
HANDLE = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,29}(?![A-Za-z0-9_@])")
ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WEB_PLACE = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]{1,5})?(?:[/?#][^\s\"'<>]*[^\s\"'<>.,;:!?)\]])?")
IDENTIFIER = re.compile(r"(?: ?(?:no\.?|number|id))? ?[:=#] ?[\"']?([A-Za-z0-9](?:[A-Za-z0-9_-]| (?=[0-9])){3,63})")

Span = tuple[str, int, int]


def _cues() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for text, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("www.", "www")):
        automaton.add_word(text, (kind, len(text)))
    for cue in IDENTIFIER_CUES:
        for spelling in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(spelling, ("identifier", len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_spans(text: str, cues: ahocorasick.Automaton) -> list[Span]:
    """(kind, start, end) of personal data in a text, by start, then in the order of KINDS.

    Matches of one kind never overlap: each search goes on where the last match ended,
    also when that match failed its check.
    """
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may begin

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (cue, size) in cues.iter(text):
        at = last - size + 1
        if cue == "digit":
            if at >= free["card"] and (found := CARD.match(text, at)):
                digits = found[0].replace(" ", "").replace("-", "")
                take("card", at, found.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
            if at >= free["ip"] and (at == free["ip"] or not _is_digit(text[at - 1])) and (
                    found := ADDRESS.match(text, at)):
                take("ip", at, found.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found[0].split("."))))
        elif cue == "plus":
            if at >= free["phone"] and (found := PHONE.match(text, at)):
                take("phone", at, found.end(), 9 <= sum(map(_is_digit, found[0])) <= 15)
        elif cue == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                take("email", start, found.end())
            elif (at == 0 or not text[at - 1].isalnum()) and (found := HANDLE.match(text, at + 1)):
                take("account", at, found.end())
        elif cue in ("scheme", "www"):
            scheme = SCHEME.search(text, max(free["url"], at - 16), at) if cue == "scheme" else None
            start = scheme.start() if scheme else at
            if start >= free["url"] and (scheme or cue == "www") and (
                    found := WEB_PLACE.match(text, last + 1 if scheme else at)):
                take("url", start, found.end())
        elif at >= free["account"] and (at == 0 or not text[at - 1].isalnum()):
            found = IDENTIFIER.match(text, last + 1)
            if found and any(map(_is_digit, found[1])):
                take("account", found.start(1), found.end(1))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))


def _is_digit(character: str) -> bool:
    return "0" <= character <= "9"


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, spans): each row of `docs` as a struct, and the personal data in its whole text.

    Positions count characters, the end is exclusive.  Null and empty texts have no
    spans.  The struct keeps the input's columns apart, whatever their names.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = _cues()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(text.as_py() or "", cues)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["row", "spans"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, f"row {rows.schema['row'].dataType.simpleString()}, spans {SPAN_TYPE}")
