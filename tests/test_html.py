"""Anchors of small made-up pages."""

import pytest

from feedsmith.sources.html import extract_anchors

PAGES = [
    ('<a title="see href=/wrong" href="/right">x</a>', [("/right", "x")]),
    ('<script>if (a <!--b) {}</script><a href=/one>1</a><!-- <a href="/no">n</a> <script> --><A HREF=\'/two\'>2</A>',
     [("/one", "1"), ("/two", "2")]),
    ('<a href="/p?a=1&amp;b=&pound;&#8364;">&eacute;&ndash;&amp;lt; &nosuch;</a>', [("/p?a=1&b=£€", "é–&lt; &nosuch;")]),
    ('<a href="/i"><img alt="a>b">Y <b>z</b></a>', [("/i", "Y z")]),
    ("<a name=top>no target</a><a data-href='/no'>t</a>", [(None, "no target"), (None, "t")]),
    (f"<a href=/{'x' * 100_000}>long</a>", [("/" + "x" * 100_000, "long")]),
    (f'<a title="{"y" * 100_000}" href="/q">q</a>', [("/q", "q")]),
    (None, []),
]


@pytest.fixture(scope="module")
def anchors(spark):
    pages = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(PAGES)], "page_id long, html string")
    found = extract_anchors(pages).orderBy("page_id", "anchor_pos").collect()
    return [[(r.href, r.text) for r in found if r.page_id == i] for i in range(len(PAGES))]


@pytest.mark.parametrize("page", range(len(PAGES)))
def test_anchors_in_document_order(anchors, page):
    assert anchors[page] == PAGES[page][1]
