"""Anchor extraction from stored HTML pages, as native Spark expressions.

Comments and script elements are removed first, then every well-formed
`<a ...>...</a>` element is matched (tag and attribute names in any case,
attribute values in single, double or no quotes).  Character references in
hrefs and texts are decoded: the named ones of HTML 4 and every numeric one,
the latter by building the character's UTF-8 bytes.  Malformed markup beyond
well-formed anchors is handled by `feedsmith.sources.markup` instead.
"""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# whichever starts first hides the other
_HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)"
_IN_TAG = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_OPEN_TAG = rf"<a(?:\s{_IN_TAG})?>"
_ANCHOR = r"(?is)" + _OPEN_TAG + r".*?</a\s*>"
_INNER = r"(?is)^" + _OPEN_TAG + r"(.*)</a\s*>$"
_ATTRS = rf"(?is)^<a((?:\s{_IN_TAG})?)>"
_ATTRIBUTE = r"""[^\s=>"'/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?"""
_HREF = r"""(?is)^href(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?$"""
_NESTED_TAG = rf"</?[A-Za-z!]{_IN_TAG}>"
_NUMERIC_REF = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"

_NAMED_REF = r"&[A-Za-z][A-Za-z0-9]*;"

# The named character references of HTML 4; ampersands are decoded last, so
# that '&amp;lt;' stays '&lt;'.
NAMED_REFERENCES = {f"&{name};": chr(code) for name, code in (name2codepoint | {"apos": 39}).items() if name != "amp"}


def _byte(x: Column) -> Column:
    return F.lpad(F.hex(x), 2, "0")


def _char_of_reference(ref: Column) -> Column:
    """The character a numeric reference names, via its UTF-8 bytes."""
    digits = F.regexp_extract(ref, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
    is_hex = ref.rlike(r"^&#[xX]")
    cp = F.when(is_hex, F.conv(digits, 16, 10).try_cast("bigint")).otherwise(digits.try_cast("bigint"))
    def cont(shift: int) -> Column:
        return _byte(F.lit(128) + F.shiftright(cp, shift).bitwiseAND(63))

    utf8 = (
        F.when(cp < 128, _byte(cp))
        .when(cp < 2048, F.concat(_byte(F.lit(192) + F.shiftright(cp, 6)), cont(0)))
        .when(cp < 65536, F.concat(_byte(F.lit(224) + F.shiftright(cp, 12)), cont(6), cont(0)))
        .otherwise(F.concat(_byte(F.lit(240) + F.shiftright(cp, 18)), cont(12), cont(6), cont(0)))
    )
    return F.decode(F.unhex(utf8), "UTF-8")


def decode_references(c: Column) -> Column:
    """Decode character references; ampersands last, so nothing is decoded twice."""
    names = F.from_json(F.lit(json.dumps(NAMED_REFERENCES)), "map<string,string>")
    named = F.array_distinct(F.regexp_extract_all(c, F.lit(_NAMED_REF), 0))
    out = F.aggregate(named, c, lambda text, r: F.replace(text, r, F.coalesce(F.element_at(names, r), r)))
    numeric = F.filter(F.array_distinct(F.regexp_extract_all(out, F.lit(_NUMERIC_REF), 0)),
                       lambda r: ~r.rlike(r"^&#(0*38|[xX]0*26);$"))
    out = F.aggregate(numeric, out, lambda text, r: F.replace(text, r, _char_of_reference(r)))
    return F.regexp_replace(out, r"&amp;|&AMP;|&#0*38;|&#[xX]0*26;", "&")


def strip_comments_and_scripts(html: Column) -> Column:
    return F.regexp_replace(html, _HIDDEN, "")


def extract_anchors(pages: DataFrame) -> DataFrame:
    """One row per anchor: page_id, anchor_pos (from 1), href (null if absent), text."""
    body = strip_comments_and_scripts(F.col("html"))
    found = pages.select("page_id", F.posexplode(F.regexp_extract_all(body, F.lit(_ANCHOR), 0)).alias("pos", "a"))
    attrs = F.regexp_extract("a", _ATTRS, 1)
    named = F.filter(F.regexp_extract_all(attrs, F.lit(_ATTRIBUTE), 0), lambda attribute: attribute.rlike(_HREF))
    first = F.get(named, F.lit(0))
    href = F.concat(*[F.regexp_extract(first, _HREF, group) for group in (1, 2, 3)])
    text = F.regexp_replace(F.regexp_extract("a", _INNER, 1), _NESTED_TAG, "")
    return found.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("anchor_pos"),
        decode_references(href).alias("href"),
        decode_references(text).alias("text"),
    )
