"""The catalog stage: stored pages, landed archives and the ledger -> manifest.

`CatalogRun` wires the catalog operators over one tables directory, each
property a lazy DataFrame.  `catalog_job` is the whole acquisition decision:
it fails when no landing page is stored, writes the manifest and its
summary, and returns them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.config import DEFAULT_LINKS, LinkConfig
from feedsmith.operators import catalog as C
from feedsmith.session import new_work_dir
from feedsmith.sources.html import extract_anchors
from feedsmith.sources.tables import FeedTables


def _materialize(df: DataFrame) -> DataFrame:
    """Write a small reused frame once to the shared folder and read it back."""
    path = new_work_dir(df.sparkSession, "catalog-frame")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class CatalogRun:
    def __init__(self, spark: SparkSession, tables_dir: str, cfg: LinkConfig = DEFAULT_LINKS,
                 ledger: DataFrame | None = None, decisions: DataFrame | None = None):
        """`ledger` replaces the directory's ledger; `decisions` reuses a manifest
        a job already wrote."""
        self.spark = spark
        self.tables = FeedTables(spark, tables_dir)
        self.cfg = cfg
        self._ledger = ledger
        self._decisions = decisions

    @cached_property
    def pages(self) -> DataFrame:
        return self.tables.release_pages

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.tables.file_ledger

    @cached_property
    def landed(self) -> DataFrame:
        return self.tables.landed_files

    @cached_property
    def anchors(self) -> DataFrame:
        # Anchors, links and archive members are small metadata that many
        # branches of a catalog plan reuse; writing them once to the shared
        # folder keeps each plan small and each page parsed once.
        return _materialize(extract_anchors(self.pages))

    @cached_property
    def landing(self) -> DataFrame:
        return C.landing_pages(self.pages, self.cfg)

    @cached_property
    def data_links(self) -> DataFrame:
        return C.data_links(self.anchors, self.cfg)

    @cached_property
    def edition_links(self) -> DataFrame:
        return C.edition_links(self.anchors, self.landing, self.cfg)

    @cached_property
    def followed(self) -> DataFrame:
        return C.follow_edition_pages(self.edition_links, self.pages)

    @cached_property
    def link_parts(self) -> DataFrame:
        return C.link_parts(self.data_links, self.cfg)

    @cached_property
    def first_links(self) -> DataFrame:
        return C.first_link_per_period(self.link_parts, self.cfg)

    @cached_property
    def links(self) -> DataFrame:
        return _materialize(C.prioritize_links(self.first_links, self.landing, self.followed))

    @cached_property
    def archives(self) -> DataFrame:
        return C.archives(self.landed, self.cfg)

    @cached_property
    def members(self) -> DataFrame:
        return C.archive_members(self.landed, self.cfg)

    @cached_property
    def classified(self) -> DataFrame:
        return _materialize(C.classify_members(self.members, self.cfg))

    @cached_property
    def known(self) -> DataFrame:
        return C.skip_known_files(self.links, self.ledger, self.archives, self.classified)

    @cached_property
    def archived(self) -> DataFrame:
        return C.skip_archived_periods(self.links, self.archives, self.classified, self.cfg)

    @cached_property
    def decisions(self) -> DataFrame:
        if self._decisions is not None:
            return self._decisions
        return C.manifest(self.links, self.known, self.archived, self.cfg)

    @cached_property
    def picks(self) -> DataFrame:
        return C.pick_archive_members(self.members, self.ledger, self.landed)

    @cached_property
    def ledger_additions(self) -> DataFrame:
        return C.ledger_additions(self.decisions, self.archives, self.members, self.picks, self.ledger)

    @cached_property
    def summary(self) -> DataFrame:
        return C.acquisition_summary(self.decisions, self.archives, self.classified)


@dataclass
class CatalogResult:
    manifest: DataFrame
    summary: DataFrame
    ledger_additions: DataFrame
    manifest_path: str


def catalog_job(spark: SparkSession, tables_dir: str, output_dir: str, cfg: LinkConfig = DEFAULT_LINKS,
                ledger: DataFrame | None = None) -> CatalogResult:
    """Decide every candidate link of every catalog run and write the manifest.

    Raises when no landing page is stored (the page lookup failed); an edition
    page that is not stored is simply not followed.
    """
    run = CatalogRun(spark, tables_dir, cfg, ledger)
    if run.landing.isEmpty():
        raise LookupError("no stored landing page")
    path = f"{output_dir.rstrip('/')}/manifest"
    run.decisions.write.mode("errorifexists").parquet(path)
    manifest = spark.read.parquet(path)
    done = CatalogRun(spark, tables_dir, cfg, ledger, decisions=manifest)
    summary_path = f"{output_dir.rstrip('/')}/acquisition_summary"
    done.summary.write.mode("errorifexists").parquet(summary_path)
    return CatalogResult(manifest, spark.read.parquet(summary_path), done.ledger_additions, path)


# -- query functions: (spark, tables_dir) -> DataFrame -------------------------

def extract_page_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed anchor of every stored page, in document order, with href and text."""
    return CatalogRun(spark, tables_dir).anchors


def data_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors pointing at data files: a search term and an allowed suffix, both exact case."""
    return CatalogRun(spark, tables_dir).data_links


def edition_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links on the latest landing pages to previous editions, with their absolute url."""
    return CatalogRun(spark, tables_dir).edition_links


def follow_edition_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edition link resolved to the stored page it names (latest fetch), one hop only."""
    return CatalogRun(spark, tables_dir).followed


def link_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute url, base file name (query text kept) and archive-or-loose kind of each data link."""
    return CatalogRun(spark, tables_dir).link_parts.drop("href")


def period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical period key of every landed file name."""
    return C.period_keys(FeedTables(spark, tables_dir).landed_files)


def first_link_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the first data link of each period key, whatever its format."""
    return CatalogRun(spark, tables_dir).first_links


def prioritize_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered candidate links of each catalog run: landing page first, then its editions."""
    return CatalogRun(spark, tables_dir).links


def classify_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ZIP archives with their period key and class."""
    return CatalogRun(spark, tables_dir).archives


def list_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every landed archive; one error row for an archive that cannot be opened."""
    return CatalogRun(spark, tables_dir).members


def classify_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members with their period key and class (any q means quarterly)."""
    return CatalogRun(spark, tables_dir).classified


def archive_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable archive, its sorted monthly, quarterly and other member keys."""
    run = CatalogRun(spark, tables_dir)
    return C.archive_contents(run.classified, run.archives)


def list_unknown_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted, numbered keys of archives whose names fit no period pattern."""
    return C.list_unknown_archives(CatalogRun(spark, tables_dir).archives)


def skip_known_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of a run whose file was already taken: ledger, earlier link or earlier archive."""
    return CatalogRun(spark, tables_dir).known


def skip_archived_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly or quarterly links covered by an earlier yearly archive of their year."""
    return CatalogRun(spark, tables_dir).archived


def pick_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which archive members to extract into one flat namespace, and why the others are not."""
    return CatalogRun(spark, tables_dir).picks


def link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog run: links on the landing and edition pages, total and distinct."""
    run = CatalogRun(spark, tables_dir)
    return C.link_stats(run.links, run.followed, run.landing)


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger names recorded twice, missing on disk, or differing only by case."""
    t = FeedTables(spark, tables_dir)
    return C.ledger_reconciliation(t.file_ledger, t.landed_files)


def catalog_release_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole acquisition decision; manifest and summary go to a fresh work folder."""
    return catalog_job(spark, tables_dir, new_work_dir(spark, "catalog")).manifest


def acquisition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog run and category: distinct names taken or skipped, and archive member keys."""
    return CatalogRun(spark, tables_dir).summary


def update_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names the run would append to the ledger once its load succeeds."""
    return CatalogRun(spark, tables_dir).ledger_additions


def rerun_catalog_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A second catalog run with the ledger the first run appended to."""
    first = CatalogRun(spark, tables_dir)
    ledger = first.ledger.select("file_name", "archive_name", "recorded_at").unionByName(
        first.ledger_additions.select("file_name", "archive_name", "recorded_at"))
    second = CatalogRun(spark, tables_dir, ledger=ledger)
    return second.decisions.filter(F.col("action").startswith("take")).select(
        C.RUN, "link_seq", "file_name", "action")


def parse_anchors_any_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors of every stored page as a forgiving HTML parser reads them."""
    from feedsmith.sources.markup import extract_anchors_forgiving

    return extract_anchors_forgiving(FeedTables(spark, tables_dir).release_pages)
