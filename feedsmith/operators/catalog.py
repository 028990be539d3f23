"""Catalog: from stored release pages, landed archives and the ledger to a
manifest that says, for every candidate data link, whether to take it.

The reference behaviour decides one link at a time against changing state;
here each decision is a set operation over one catalog run (a landing page,
then its edition pages):

- a link is *known* when its name is in the ledger, was offered by an
  earlier link of the run, or is a member of an archive an earlier link of
  the run offered;
- a monthly or quarterly link is *archived* when an earlier yearly archive of
  its year holds a member with the same period key.

"Earlier" is `link_seq`, the position in the run.  Every step is a join or a
grouped aggregation; only the numbering of a run's links uses a window, and a
run holds at most the anchors of its pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_LINKS, LinkConfig
from feedsmith.functions.links import absolute_url, base_name, ends_with_any, has_any, is_zip_name
from feedsmith.functions.periods import archive_class, is_period_link_key, member_class, period_key
from feedsmith.operators.ranking import global_row_number

RUN = "landing_page_id"


# -- pages and links -----------------------------------------------------------

def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per url: its latest fetch (then the larger page_id)."""
    latest = F.max(F.struct("fetched_at", "page_id")).alias("latest")
    return pages.groupBy("url").agg(latest).select("url", F.col("latest.page_id").alias("page_id"))


def landing_pages(pages: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Latest fetch of each url ending with the landing suffix: (page_id, url)."""
    return latest_pages(pages.filter(F.col("url").endswith(cfg.landing_suffix)))


def data_links(anchors: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Anchors whose href has a search term and an allowed suffix (exact case)."""
    href = F.col("href")
    keep = (href.isNotNull() & (href != "") & has_any(href, cfg.search_terms)
            & ends_with_any(href, cfg.file_types))
    return anchors.filter(keep).select("page_id", "anchor_pos", "href")


def edition_links(anchors: DataFrame, landing: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Links of landing pages to previous editions, with their absolute url."""
    text = F.lower(F.col("text"))
    keep = F.col("href").isNotNull() & has_any(F.col("href"), cfg.search_terms) & has_any(
        text, tuple(t.lower() for t in cfg.edition_terms))
    return (anchors.join(landing.select("page_id"), "page_id", "left_semi").filter(keep)
            .select("page_id", "anchor_pos", "href", absolute_url(F.col("href"), cfg).alias("url")))


def follow_edition_pages(editions: DataFrame, pages: DataFrame) -> DataFrame:
    """Each edition link resolved to the stored page with that url, one hop only."""
    stored = latest_pages(pages).select("url", F.col("page_id").alias("edition_page_id"))
    return editions.join(stored, "url", "left").select(
        F.col("page_id").alias(RUN), "anchor_pos", "url", "edition_page_id")


def link_parts(links: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    name = base_name(F.col("href"))
    return links.select("page_id", "anchor_pos", "href", absolute_url(F.col("href"), cfg).alias("url"),
                        name.alias("file_name"), is_zip_name(name).alias("is_zip"))


def first_link_per_period(parts: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Per page and period key, the link with the smallest anchor_pos."""
    keyed = parts.withColumn("period_key", period_key(F.col("file_name"), cfg.year_prefix))
    first = F.min(F.struct("anchor_pos", "href", "file_name")).alias("first")
    return keyed.groupBy("page_id", "period_key").agg(first).select(
        "page_id", "first.anchor_pos", "first.href", "first.file_name", "period_key")


def prioritize_links(first_links: DataFrame, landing: DataFrame, followed: DataFrame) -> DataFrame:
    """All candidate links of each run: landing page first, then edition pages in link order."""
    main = landing.select(F.col("page_id").alias(RUN), F.col("page_id")).join(first_links, "page_id").select(
        RUN, F.lit("main").alias("origin"), F.lit(0).alias("origin_rank"), F.lit(0).alias("edition_pos"),
        "page_id", "anchor_pos", "href", "file_name", "period_key")
    prev = (followed.filter(F.col("edition_page_id").isNotNull())
            .select(RUN, F.col("anchor_pos").alias("edition_pos"), F.col("edition_page_id").alias("page_id"))
            .join(first_links, "page_id")
            .select(RUN, F.lit("previous").alias("origin"), F.lit(1).alias("origin_rank"), "edition_pos",
                    "page_id", "anchor_pos", "href", "file_name", "period_key"))
    order = Window.partitionBy(RUN).orderBy("origin_rank", "edition_pos", "anchor_pos")
    return main.unionByName(prev).select(
        RUN, F.row_number().over(order).cast("int").alias("link_seq"), "origin", "page_id", "anchor_pos",
        "href", "file_name", "period_key")


# -- archives ------------------------------------------------------------------

def archives(landed: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Loose ZIP files (any-case suffix) with their period key and class."""
    zips = landed.filter(F.col("archive_path").isNull() & F.lower("file_name").endswith(".zip"))
    key = period_key(F.col("file_name"), cfg.year_prefix)
    return zips.select("path", "file_name", key.alias("archive_key"), archive_class(key).alias("archive_class"))


def archive_members(landed: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Members of every archive by base name; unreadable archives get one error row.

    An archive with no member rows at all could not be opened.
    """
    arch = archives(landed, cfg).select(F.col("path").alias("archive_path"))
    rows = landed.filter(F.col("archive_path").isNotNull()).select(
        "archive_path", "member_pos", F.col("file_name").alias("member_name"))
    opened = rows.select("archive_path").distinct()
    members = rows.join(arch, "archive_path", "left_semi").filter(F.col("member_name") != "").select(
        "archive_path", F.col("member_pos").cast("int"), "member_name", F.lit(None).cast("string").alias("error"))
    unreadable = arch.join(opened, "archive_path", "left_anti").select(
        "archive_path", F.lit(None).cast("int").alias("member_pos"), F.lit(None).cast("string").alias("member_name"),
        F.lit("unreadable").alias("error"))
    return members.unionByName(unreadable)


def classify_members(members: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    key = period_key(F.col("member_name"), cfg.year_prefix)
    return members.filter(F.col("member_name").isNotNull()).select(
        "archive_path", "member_pos", "member_name", key.alias("member_key"), member_class(key).alias("member_class"))


def archive_contents(classified: DataFrame, arch: DataFrame) -> DataFrame:
    """Per readable archive, the sorted distinct member keys of each class."""
    def keys(cls: str):
        return F.array_sort(F.collect_set(F.when(F.col("member_class") == cls, F.col("member_key"))))

    grouped = classified.groupBy("archive_path").agg(
        keys("monthly").alias("monthly_keys"), keys("quarterly").alias("quarterly_keys"),
        keys("other").alias("other_keys"))
    return grouped.join(arch.select(F.col("path").alias("archive_path"), "archive_key"), "archive_path").select(
        "archive_path", "archive_key", "monthly_keys", "quarterly_keys", "other_keys")


def list_unknown_archives(arch: DataFrame) -> DataFrame:
    keys = arch.filter(F.col("archive_class") == "unknown").select("archive_key").distinct()
    return global_row_number(keys, ["archive_key"]).select("pos", "archive_key")


def _zip_members_of_links(links: DataFrame, arch: DataFrame, classified: DataFrame) -> DataFrame:
    """(run, zip link_seq, zip file_name, member_name, member_key) for ZIP links
    whose name matches a readable landed archive."""
    zips = links.filter(is_zip_name(F.col("file_name"))).select(
        RUN, F.col("link_seq").alias("zip_seq"), F.col("file_name").alias("zip_name"))
    paths = arch.select(F.col("file_name").alias("zip_name"), F.col("path").alias("archive_path"))
    return zips.join(paths, "zip_name").join(classified, "archive_path").select(
        RUN, "zip_seq", "zip_name", "member_name", "member_key")


def skip_known_files(links: DataFrame, ledger: DataFrame, arch: DataFrame, classified: DataFrame) -> DataFrame:
    """Links whose file was already taken: in the ledger, offered earlier in
    the run, or a member of an archive offered earlier in the run."""
    names = ledger.select("file_name").distinct().withColumn("in_ledger", F.lit(True))
    first_seq = links.groupBy(RUN, "file_name").agg(F.min("link_seq").alias("first_seq"))
    member_seq = (_zip_members_of_links(links, arch, classified)
                  .groupBy(RUN, F.col("member_name").alias("file_name")).agg(F.min("zip_seq").alias("member_seq")))
    flagged = (links.select(RUN, "link_seq", "file_name")
               .join(names, "file_name", "left")
               .join(first_seq, [RUN, "file_name"], "left")
               .join(member_seq, [RUN, "file_name"], "left"))
    ledger_hit = F.coalesce("in_ledger", F.lit(False))
    run_hit = (F.col("first_seq") < F.col("link_seq")) | F.coalesce(F.col("member_seq") < F.col("link_seq"), F.lit(False))
    return flagged.filter(ledger_hit | run_hit).select(
        RUN, "link_seq", "file_name", F.when(ledger_hit, F.lit("ledger")).otherwise(F.lit("run")).alias("source"))


def skip_archived_periods(links: DataFrame, arch: DataFrame, classified: DataFrame,
                          cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Monthly or quarterly links covered by an earlier yearly archive of their
    year that holds a member with the same key; a quarter does not cover months."""
    members = _zip_members_of_links(links, arch, classified).withColumn(
        "zip_key", period_key(F.col("zip_name"), cfg.year_prefix)).filter(F.col("zip_key").rlike(r"^[0-9]{4}$"))
    cover = members.select(RUN, "zip_seq", "zip_name", F.col("zip_key").alias("year"),
                           F.col("member_key").alias("period_key"))
    cand = links.filter(is_period_link_key(F.col("period_key"))).select(
        RUN, "link_seq", "file_name", "period_key", F.substring("period_key", 1, 4).alias("year"))
    hits = cand.join(cover, [RUN, "year", "period_key"]).filter(F.col("zip_seq") < F.col("link_seq"))
    first = F.min(F.struct("zip_seq", "zip_name")).alias("first")
    return hits.groupBy(RUN, "link_seq", "file_name", "period_key").agg(first).select(
        RUN, "link_seq", "file_name", "period_key", F.col("first.zip_name").alias("archive_name"))


def manifest(links: DataFrame, known: DataFrame, archived: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    """Decision per candidate link: skip ('known' first, then 'archived'), or take."""
    k = known.select(RUN, "link_seq", F.lit("known").alias("k"))
    a = archived.select(RUN, "link_seq", F.lit("archived").alias("a"))
    reason = F.coalesce("k", "a")
    action = (F.when(reason.isNotNull(), F.lit("skip"))
              .when(is_zip_name(F.col("file_name")), F.lit("take_zip"))
              .otherwise(F.lit("take_file")))
    return (links.join(k, [RUN, "link_seq"], "left").join(a, [RUN, "link_seq"], "left")
            .select(RUN, "link_seq", "origin", absolute_url(F.col("href"), cfg).alias("url"), "file_name",
                    "period_key", action.alias("action"), reason.alias("skip_reason")))


def pick_archive_members(members: DataFrame, ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """Which members to extract into one flat namespace: the first copy of a
    base name wins; nested archives and names already held are skipped."""
    m = members.filter(F.col("member_name").isNotNull())
    held = (ledger.select("file_name")
            .unionByName(landed.filter(F.col("archive_path").isNull()).select("file_name"))
            .distinct().select(F.col("file_name").alias("member_name"), F.lit(True).alias("held")))
    # Members without a recorded position sort after those with one.
    order = F.struct("archive_path", F.col("member_pos").isNull().alias("no_pos"), "member_pos")
    first = m.groupBy("member_name").agg(F.min(order).alias("first"))
    is_first = (F.col("first.archive_path").eqNullSafe(F.col("archive_path"))
                & F.col("first.member_pos").eqNullSafe(F.col("member_pos")))
    action = (F.when(F.lower("member_name").endswith(".zip"), F.lit("skip_nested"))
              .when(F.coalesce("held", F.lit(False)), F.lit("skip_known"))
              .when(is_first, F.lit("extract"))
              .otherwise(F.lit("skip_repeat")))
    return m.join(held, "member_name", "left").join(first, "member_name").select(
        "archive_path", "member_pos", "member_name", action.alias("action"))


def ledger_additions(decisions: DataFrame, arch: DataFrame, members: DataFrame, picks: DataFrame,
                     ledger: DataFrame) -> DataFrame:
    """Names a successful run took and the ledger does not hold yet.

    Taken loose files; taken archives that could be opened, with the members
    extracted from them.  Unreadable or absent archives stay unrecorded.
    """
    files = decisions.filter(F.col("action") == "take_file").select(
        "file_name", F.lit(None).cast("string").alias("archive_name"))
    readable = arch.join(members.filter(F.col("error").isNull()).select(F.col("archive_path").alias("path")).distinct(),
                         "path", "left_semi")
    zips = decisions.filter(F.col("action") == "take_zip").select("file_name").distinct().join(
        readable.select("file_name", "path"), "file_name")
    zip_names = zips.select("file_name", F.lit(None).cast("string").alias("archive_name"))
    extracted = zips.select(F.col("path").alias("archive_path"), F.col("file_name").alias("archive_name")).join(
        picks.filter(F.col("action") == "extract"), "archive_path").select(
        F.col("member_name").alias("file_name"), "archive_name")
    cands = files.unionByName(zip_names).unionByName(extracted).distinct().join(
        ledger.select("file_name"), "file_name", "left_anti")
    one = F.min(F.struct(F.col("archive_name").isNotNull().alias("nn"), "archive_name")).alias("one")
    return cands.groupBy("file_name").agg(one).select(
        "file_name", F.col("one.archive_name").alias("archive_name"),
        F.current_timestamp().alias("recorded_at"))


# -- reports -------------------------------------------------------------------

def link_stats(links: DataFrame, followed: DataFrame, landing: DataFrame) -> DataFrame:
    main = F.col("origin") == "main"
    prev = F.col("origin") == "previous"
    per_run = links.groupBy(RUN).agg(
        F.count_if(main).alias("main_links"),
        F.count_distinct(F.when(main, F.col("href"))).alias("main_distinct"),
        F.count_if(prev).alias("previous_links"),
        F.count_distinct(F.when(prev, F.col("href"))).alias("previous_distinct"),
        F.count(F.lit(1)).alias("total_links"),
        F.count_distinct("href").alias("distinct_links"),
    )
    editions = followed.groupBy(RUN).agg(F.count("edition_page_id").alias("edition_pages"))
    cols = ["main_links", "main_distinct", "edition_pages", "previous_links", "previous_distinct",
            "total_links", "distinct_links"]
    return (landing.select(F.col("page_id").alias(RUN)).join(per_run, RUN, "left").join(editions, RUN, "left")
            .select(RUN, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]))


def acquisition_summary(decisions: DataFrame, arch: DataFrame, classified: DataFrame) -> DataFrame:
    """Per run and category: distinct names, and for archives their distinct member keys."""
    zip_cls = archive_class(F.col("period_key"))
    category = (F.when(F.col("action") == "take_zip", zip_cls)
                .when(F.col("action") == "take_file", F.lit("loose"))
                .otherwise(F.col("skip_reason")))
    rows = decisions.select(RUN, "file_name", category.alias("category"),
                            (F.col("action") == "take_zip").alias("is_zip"))
    names = rows.groupBy(RUN, "category").agg(F.count_distinct("file_name").alias("names"),
                                               F.max("is_zip").alias("is_zip"))
    keys = (rows.filter("is_zip").select(RUN, "category", "file_name").distinct()
            .join(arch.select("file_name", F.col("path").alias("archive_path")), "file_name")
            .join(classified.select("archive_path", "member_key"), "archive_path")
            .groupBy(RUN, "category").agg(F.count_distinct("member_key").alias("member_keys")))
    return names.join(keys, [RUN, "category"], "left").select(
        RUN, "category", "names",
        F.when(F.col("is_zip"), F.coalesce("member_keys", F.lit(0))).cast("bigint").alias("member_keys"))


def period_keys(landed: DataFrame, cfg: LinkConfig = DEFAULT_LINKS) -> DataFrame:
    names = landed.filter(F.col("file_name").isNotNull() & (F.col("file_name") != "")).select("file_name").distinct()
    return names.select("file_name", period_key(F.col("file_name"), cfg.year_prefix).alias("period_key"))


def ledger_reconciliation(ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """Ledger names recorded more than once, missing on disk, or differing only by case."""
    per_name = ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("times_recorded"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"))
    disk = landed.select("file_name").distinct().withColumn("on_disk", F.lit(True))
    spellings = (ledger.select("file_name").unionByName(landed.select("file_name")).distinct()
                 .groupBy(F.lower("file_name").alias("lower_name")).agg(F.count(F.lit(1)).alias("spellings")))
    return (per_name.join(disk, "file_name", "left")
            .withColumn("lower_name", F.lower("file_name"))
            .join(spellings, "lower_name", "left")
            .select("file_name", "times_recorded", F.coalesce("on_disk", F.lit(False)).alias("on_disk"),
                    (F.coalesce("spellings", F.lit(1)) > 1).alias("case_variant"),
                    "first_recorded", "last_recorded"))
