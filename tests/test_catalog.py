"""Catalog decisions on a small made-up feed of pages, archives and a ledger."""

import datetime as dt

import pytest

from feedsmith.operators import catalog as C
from feedsmith.sources.html import extract_anchors

BASE = "https://stats.example.org"
T0 = dt.datetime(2024, 7, 1)


def _a(href, text="x"):
    return f'<a href="{href}">{text}</a>'


# Made-up pages for the test: a landing page and one previous edition.
LANDING = "".join([
    _a("/d/itemindices/upload-itemindices202301.csv"),
    _a("/d/itemindices/itemindices2022.zip"),
    _a("/d/itemindices/upload-itemindices202203.csv"),
    _a("/d/itemindices/itemindices_202205.csv"),
    _a("/d/itemindices/upload-itemindices202301.xlsx"),
    _a("/d/itemindices/previousversions/v1", "See Previous Versions"),
    '<a name="x">previous versions</a>',
    _a("/d/itemindices/upload-itemindices202302.CSV"),
    _a("/d/other/upload-itemindices202303.csv?download=1"),
])
EDITION = "".join([
    _a("/d/itemindices/upload-itemindices202301.xlsx"),
    _a("/d/itemindices/itemindices2022.zip"),
    _a("/d/itemindices/upload-itemindices202206.csv"),
])


@pytest.fixture(scope="module")
def feed(spark):
    pages = spark.createDataFrame([
        (1, f"{BASE}/d/itemindices/current", T0, LANDING),
        (2, f"{BASE}/d/itemindices/previousversions/v1", T0, EDITION),
        (3, f"{BASE}/d/itemindices/current", T0 - dt.timedelta(days=1), "<a href='/d/itemindices/x.csv'>old</a>"),
    ], "page_id long, url string, fetched_at timestamp, html string")
    landed = spark.createDataFrame([
        (10, "/l/itemindices2022.zip", "itemindices2022.zip", None, None),
        (11, "/l/itemindices2022.zip!/upload-itemindices202203.csv", "upload-itemindices202203.csv",
         "/l/itemindices2022.zip", 0),
        (12, "/l/itemindices2022.zip!/upload-itemindices202205.csv", "upload-itemindices202205.csv",
         "/l/itemindices2022.zip", 1),
        (13, "/l/itemindices2022.zip!/sub/", "", "/l/itemindices2022.zip", 2),
        (14, "/l/broken2021.zip", "broken2021.zip", None, None),
    ], "file_id long, path string, file_name string, archive_path string, member_pos int")
    ledger = spark.createDataFrame([("upload-itemindices202301.csv", None, T0)],
                                   "file_name string, archive_name string, recorded_at timestamp")
    anchors = extract_anchors(pages)
    landing = C.landing_pages(pages)
    first = C.first_link_per_period(C.link_parts(C.data_links(anchors)))
    followed = C.follow_edition_pages(C.edition_links(anchors, landing), pages)
    links = C.prioritize_links(first, landing, followed)
    arch = C.archives(landed)
    members = C.archive_members(landed)
    classified = C.classify_members(members)
    known = C.skip_known_files(links, ledger, arch, classified)
    archived = C.skip_archived_periods(links, arch, classified)
    manifest = C.manifest(links, known, archived)
    return dict(links=links, manifest=manifest, members=members, landing=landing, arch=arch, ledger=ledger,
                landed=landed, classified=classified)


def test_only_latest_landing_fetch_runs(feed):
    assert [r.page_id for r in feed["landing"].collect()] == [1]


def test_run_order_and_first_link_per_period(feed):
    rows = [(r.link_seq, r.origin, r.file_name) for r in feed["links"].orderBy("link_seq").collect()]
    assert rows == [
        (1, "main", "upload-itemindices202301.csv"),
        (2, "main", "itemindices2022.zip"),
        (3, "main", "upload-itemindices202203.csv"),
        (4, "main", "itemindices_202205.csv"),
        (5, "previous", "upload-itemindices202301.xlsx"),
        (6, "previous", "itemindices2022.zip"),
        (7, "previous", "upload-itemindices202206.csv"),
    ]


def test_manifest_decisions(feed):
    got = {r.file_name + f"#{r.link_seq}": (r.action, r.skip_reason) for r in feed["manifest"].collect()}
    assert got == {
        "upload-itemindices202301.csv#1": ("skip", "known"),
        "itemindices2022.zip#2": ("take_zip", None),
        "upload-itemindices202203.csv#3": ("skip", "known"),
        "itemindices_202205.csv#4": ("skip", "archived"),
        "upload-itemindices202301.xlsx#5": ("take_file", None),
        "itemindices2022.zip#6": ("skip", "known"),
        "upload-itemindices202206.csv#7": ("take_file", None),
    }


def test_unreadable_archive_and_directory_entries(feed):
    rows = {(r.archive_path, r.member_pos, r.member_name, r.error) for r in feed["members"].collect()}
    assert ("/l/broken2021.zip", None, None, "unreadable") in rows
    assert all(r[2] != "" for r in rows)


def test_ledger_additions_skip_known_and_unreadable(feed):
    picks = C.pick_archive_members(feed["members"], feed["ledger"], feed["landed"])
    adds = C.ledger_additions(feed["manifest"], feed["arch"], feed["members"], picks, feed["ledger"])
    got = {(r.file_name, r.archive_name) for r in adds.collect()}
    assert got == {("itemindices2022.zip", None), ("upload-itemindices202301.xlsx", None),
                   ("upload-itemindices202206.csv", None),
                   ("upload-itemindices202203.csv", "itemindices2022.zip"),
                   ("upload-itemindices202205.csv", "itemindices2022.zip")}


def test_anchor_extraction_on_dirty_markup(spark):
    # Made-up markup for the test.
    html = ("<p><a href=\"/x?a=1&amp;b=2\">A &lt;b&gt; &#233;t&#xE9; &#38;lt;</a>"
            "<!-- <a href=\"/c\">c</a> --><script>var s='<a href=\"/s\">s</a>';</script>"
            "<A HREF='/Y.CSV' class=z><span>Y</span> <b>(1 kB)</b></A><a name=n>Previous versions</a>"
            "<a href=/bare>bare</a><a title=\"x>y\" href=\"/gt\">gt</a><abbr>no</abbr></p>")
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = [(r.anchor_pos, r.href, r.text) for r in extract_anchors(df).orderBy("anchor_pos").collect()]
    assert got == [(1, "/x?a=1&b=2", "A <b> été &lt;"), (2, "/Y.CSV", "Y (1 kB)"), (3, None, "Previous versions"),
                   (4, "/bare", "bare"), (5, "/gt", "gt")]


def test_forgiving_parser_closes_unclosed_anchors(spark):
    from feedsmith.sources.markup import parse_anchors

    assert parse_anchors("<a href=/a>one<a href='/b'>two</a><a>three") == [("/a", "one"), ("/b", "two"),
                                                                          (None, "three")]


def test_native_and_forgiving_extraction_agree_on_stored_pages(spark, sf0001, odd):
    from compare import spark_rows
    from feedsmith.plans import cataloging

    for tables in (sf0001, odd):
        assert spark_rows(cataloging.extract_page_anchors(spark, tables)) == spark_rows(
            cataloging.parse_anchors_any_markup(spark, tables))


def test_link_stats_and_acquisition_summary(spark, feed):
    anchors_pages = feed["links"]
    followed = anchors_pages.sparkSession.createDataFrame(
        [(1, 6, "u", 2)], "landing_page_id long, anchor_pos int, url string, edition_page_id long")
    stats = C.link_stats(anchors_pages, followed, feed["landing"]).collect()
    assert [tuple(r) for r in stats] == [(1, 4, 4, 1, 3, 3, 7, 6)]
    summary = {(r.category, r.names, r.member_keys)
               for r in C.acquisition_summary(feed["manifest"], feed["arch"], feed["classified"]).collect()}
    assert summary == {("yearly", 1, 2), ("loose", 2, None), ("known", 3, None), ("archived", 1, None)}


def test_rerun_after_load_takes_only_unopened_archives(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from feedsmith.plans import cataloging

    tables = os.path.join(data_root, "sf0.1")
    rerun = cataloging.rerun_catalog_after_load(spark, tables).collect()
    run = cataloging.CatalogRun(spark, tables)
    opened = {r.file_name for r in run.archives.join(
        run.members.filter(F.col("error").isNull()).select(F.col("archive_path").alias("path")).distinct(),
        "path", "left_semi").collect()}
    assert rerun and all(r.action == "take_zip" and r.file_name not in opened for r in rerun)


def test_reference_decoding_matches_python_unescape(spark):
    import html as pyhtml

    from pyspark.sql import functions as F

    from feedsmith.sources.html import decode_references

    samples = ["a &amp; b", "&lt;x&gt;", "&quot;q&quot; &apos;", "x&nbsp;y", "&#233;t&#xE9;", "&#x1F600;",
               "&#38;lt;", "&amp;#60;", "&#x26;amp;", "&#8364; &#x20AC;", "plain", "&#65;&#x42;&#x63;"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.d for r in df.select(decode_references(F.col("s")).alias("d")).collect()]
    assert got == [pyhtml.unescape(s) for s in samples]
