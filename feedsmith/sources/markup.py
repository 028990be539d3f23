"""Anchors from arbitrary, malformed HTML, as a forgiving parser reads them.

Pages are parsed on the executors, one Arrow batch of pages at a time, with
the standard library's tolerant `html.parser`: unclosed anchors end at the
next anchor or at the end of the page, unquoted and repeated attributes are
accepted, script contents and comments are not markup, and every character
reference is decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame

ANCHOR_SCHEMA = "page_id bigint, anchor_pos int, href string, text string"


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[tuple[str | None, str]] = []
        self._open: tuple[str | None, list[str]] | None = None

    def _close(self):
        if self._open is not None:
            href, parts = self._open
            self.anchors.append((href, "".join(parts)))
            self._open = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._close()
            href = next((v if v is not None else "" for k, v in attrs if k == "href"), None)
            self._open = (href, [])

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)
            self._close()

    def handle_endtag(self, tag):
        if tag == "a":
            self._close()

    def handle_data(self, data):
        if self._open is not None and self.lasttag not in ("script", "style"):
            self._open[1].append(data)


def parse_anchors(html: str | None) -> list[tuple[str | None, str]]:
    if html is None:
        return []
    p = _AnchorCollector()
    p.feed(html)
    p.close()
    p._close()
    return p.anchors


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, (href, text) in enumerate(parse_anchors(html), start=1):
                out.append((page_id, pos, href, text))
        yield pd.DataFrame(out, columns=["page_id", "anchor_pos", "href", "text"])


def extract_anchors_forgiving(pages: DataFrame) -> DataFrame:
    """One row per anchor a forgiving parser finds: page_id, anchor_pos, href, text."""
    from feedsmith.session import ship_package

    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(_parse_batches, ANCHOR_SCHEMA)
