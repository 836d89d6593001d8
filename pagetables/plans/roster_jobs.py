"""Roster jobs over a stored crawl: cards, roster, records and card reports.

Every function takes the session and the folder holding the crawl tables and
returns a DataFrame; jobs that own a stored output also write it (replacing
only the runs they rebuild) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.text import digits_to_long, first_token
from pagetables.operators import entities as E
from pagetables.operators import extract as X
from pagetables.operators.common import exploded_range
from pagetables.operators.namesakes import propose_overrides as proposals_of
from pagetables.operators.runs import latest_successful_run
from pagetables.plans.parse_jobs import run_pages
from pagetables.site import ATHLETE_DIRECTORY, SiteSpec
from pagetables.sources.storage import VersionedTable, output_path
from pagetables.sources.tables import CrawlTables


def cards(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    return X.cards_of_pages(run_pages(t, spec), spec)


def keyed_cards(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Cards with their slug after overrides, before deduplication."""
    return E.override_keys(cards(t, spec), t.key_overrides)


def roster(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """The roster of every run, with page_no, card_pos and listing_fetch_id of the kept card."""
    return t.derived(("roster", spec), lambda: E.roster_from_cards(cards(t, spec), t.key_overrides))


def latest_listing(t: CrawlTables) -> CrawlTables:
    """The same crawl with the listing pages of its latest successful run only.

    The run's id is looked up first, so that scans can skip other runs' pages.
    """
    latest = latest_successful_run(t.crawl_runs).first()
    return t.of_run(latest["run_id"] if latest else None)


def extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw card fields of every run page, one row per card in page order."""
    return cards(CrawlTables(spark, tables_dir)).select(
        "run_id", "page_no", "card_pos", "fetch_id", *E.CARD_FIELDS
    )


def build_roster(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Listing pages -> roster: one row per run and slug after overrides and keep-last dedup.

    Each rebuild is stored as a new committed version of the roster table
    (partitioned by run), which replaces the previous one whole: a rerun after
    a stop gives the same rows and never appends.
    """
    return build_roster_of(CrawlTables(spark, tables_dir), out)


def build_roster_of(t: CrawlTables, out: str | None = None) -> DataFrame:
    """As build_roster; what is built from ``t`` after it reads the stored roster."""
    out = out or output_path(t.spark, t.tables_dir, "roster")
    stored = VersionedTable(t.spark, out).commit(roster(t), partition_by=["run_id"])
    t.keep(("roster", ATHLETE_DIRECTORY), stored)
    return stored.select(*E.ROSTER_COLUMNS)


def athlete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete of each run once, with name, weight class and integer record parts."""
    return E.athlete_records(roster(CrawlTables(spark, tables_dir)))


def athletes_per_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes and total wins, losses and draws per weight class and run."""
    return E.athletes_per_division(E.athlete_records(roster(CrawlTables(spark, tables_dir))))


def division_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five athletes by wins per weight class in the latest successful run."""
    return E.division_leaders(E.athlete_records(roster(latest_listing(CrawlTables(spark, tables_dir)))))


def split_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer wins, losses and draws of every roster athlete's record."""
    return E.split_record(roster(CrawlTables(spark, tables_dir))).select(
        "run_id", "slug", "wins", "losses", "draws"
    )


def renumber_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows numbered 0..n-1 per run in listing order."""
    return E.renumber_rows(roster(CrawlTables(spark, tables_dir)))


def detail_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail page URL of every roster athlete of each run."""
    return E.detail_urls(roster(CrawlTables(spark, tables_dir)))


def dedup_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards that keep-last deduplication discarded, with the winner's position."""
    return E.dedup_losers(keyed_cards(CrawlTables(spark, tables_dir)))


def namesake_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs that several different cards of one run map to."""
    return E.namesake_collisions(keyed_cards(CrawlTables(spark, tables_dir)))


def page_shift_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes shown on more than one listing page of the same run."""
    return E.page_shift_duplicates(keyed_cards(CrawlTables(spark, tables_dir)))


def override_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and override rule, the number of cards the rule rewrote."""
    t = CrawlTables(spark, tables_dir)
    return E.override_hits(cards(t), t.key_overrides)


def propose_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override rules that would save namesakes from being lost in deduplication."""
    t = CrawlTables(spark, tables_dir)
    return proposals_of(keyed_cards(t), t.crawl_runs)


def quarantine_cards(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cards with missing names, images or weight classes or unreadable records.

    The quarantined cards are written to a side table, partitioned by run.
    """
    out = out or output_path(spark, tables_dir, "quarantine_cards")
    rows = E.quarantine_cards(cards(CrawlTables(spark, tables_dir)))
    return VersionedTable(spark, out).commit(rows, partition_by=["run_id"]).select(
        "run_id", "page_no", "card_pos", "name", "record", "problems"
    )


def listing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The advertised athlete total of every run page, raw and as a number."""
    return X.listing_totals(run_pages(CrawlTables(spark, tables_dir)))


def page_counts(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """run_id, total_text, n_pages from each run's first listing page.

    ``n_pages`` is the total div page size plus one (a total divisible by the
    page size still adds a spare page); null when the total is not plain
    ASCII digits.
    """
    first = run_pages(t, spec).where(F.col("page_no") == 0)
    total_text = first_token("total_text")
    counted = first.select(
        "run_id", total_text.alias("total_text"), digits_to_long(total_text).alias("_total")
    )
    # Integral division, exact for any long total.
    return counted.select(
        "run_id", "total_text", (F.expr(f"_total div {int(spec.page_size)}") + 1).alias("n_pages")
    )


def page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete total on each run's first listing page, and the listing pages to request."""
    return page_counts(CrawlTables(spark, tables_dir))


def listing_frontier(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """run_id, page_no, url, stored: the listing pages each run must request."""
    frontier = exploded_range(page_counts(t, spec).select("run_id", "n_pages"), "n_pages", "page_no").withColumn(
        "url", F.concat(F.lit(spec.listing_url_prefix()), F.col("page_no").cast("string"))
    )
    requested = t.listing_pages.select("run_id", "url").distinct().withColumn("stored", F.lit(True))
    return frontier.join(requested, ["run_id", "url"], "left").select(
        "run_id", "page_no", "url", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def paginate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing URLs each run must request, one per page number from 0."""
    return listing_frontier(CrawlTables(spark, tables_dir))


def discover_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk each run's listing from page 0 until a page is missing or empty.

    A page is reached when every page before it exists and has cards, so the
    walk stops at the first missing or empty page.  Instead of stepping page
    by page, each run's first gap is found with one aggregation: the reached
    pages are 0 up to that gap.
    """
    t = CrawlTables(spark, tables_dir)
    pages = run_pages(t).select(
        "run_id", "page_no", F.size("cards").cast("long").alias("n_cards")
    )
    full = pages.where(F.col("n_cards") > 0)
    # The first gap is the smallest page number p >= 0 that is not a page
    # with cards: the number of consecutive pages with cards from 0.
    runs = t.listing_pages.select("run_id").distinct()
    consecutive = dense_prefix_length(full, "run_id", "page_no")
    stop = runs.join(consecutive, "run_id", "left").select(
        "run_id", F.coalesce("prefix", F.lit(0)).alias("stop_page")
    )
    reached = exploded_range(stop.withColumn("n_reached", F.col("stop_page") + 1), "n_reached", "page_no")
    return reached.join(pages, ["run_id", "page_no"], "left").select(
        "run_id",
        "page_no",
        F.col("n_cards").isNotNull().alias("has_page"),
        F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards"),
    )


def dense_prefix_length(df: DataFrame, group: str, number: str) -> DataFrame:
    """Per group, how many of the numbers 0, 1, 2, ... are present without a gap.

    Numbers are distinct per group.  A number ``p`` lies in the gap-free
    prefix exactly when all of 0..p are present, i.e. when its rank among the
    group's non-negative numbers equals ``p``.  The rank comes from bucketed
    numbering, so a large group is spread over many tasks.
    """
    from pagetables.operators.entities import dense_positions

    present = df.where(F.col(number) >= 0).select(group, number).distinct()
    bucketed = present.withColumn("_bucket", F.floor(F.col(number) / 1024))
    ranked = dense_positions(bucketed, group, [number], "_bucket", name="_rank")
    in_prefix = ranked.where(F.col("_rank") == F.col(number))
    return in_prefix.groupBy(group).agg((F.max(number) + 1).alias("prefix"))
