"""Attribute jobs over a stored crawl: sections, pairs, merged records, wide tables.

Sections, pairs and merged attribute records are projections of the stored
parse of each page.  The wide tables need the
label list (one small action); every other job is a single lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators import attributes as A
from pagetables.operators import entities as E
from pagetables.operators import extract as X
from pagetables.operators.common import keep_latest
from pagetables.plans.parse_jobs import page_sections
from pagetables.plans.roster_jobs import latest_listing, roster
from pagetables.site import ATHLETE_DIRECTORY, SiteSpec
from pagetables.sources.storage import BucketedTable, VersionedTable, checkpointed, output_path, written
from pagetables.sources.tables import CrawlTables


def reusable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``: a plan needs it twice (the label list, then the rows)."""
    return checkpointed(df)


def page_attributes(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """fetch_id, run_id, url, fetched_at, slug, attributes for every good detail fetch."""
    return X.page_attributes(page_sections(t, spec), spec).drop("sections")


def kept_attributes(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """As page_attributes, written once for jobs that need both the labels and the rows."""
    return t.derived(("attributes", spec), lambda: written(page_attributes(t, spec)))


def run_lookup(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> tuple[DataFrame, DataFrame]:
    """(roster, lookup): every run's roster and its athletes' run detail pages."""
    r = roster(t, spec)
    return r, A.lookup_pages(E.detail_urls(r, spec), t.detail_pages)


def extract_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good detail fetch split into sections and containers with raw texts."""
    return X.extract_sections(page_sections(CrawlTables(spark, tables_dir)))


def extract_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable label/value pairs of every good detail fetch, with the site's value rules."""
    return X.extract_pairs(page_sections(CrawlTables(spark, tables_dir)))


def dropped_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label or value that attribute extraction discards, with the reason."""
    return X.dropped_pairs(page_sections(CrawlTables(spark, tables_dir)))


def percent_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentages as the two-character rule reads them, next to their true values."""
    return X.percent_audit(page_sections(CrawlTables(spark, tables_dir)))


def section_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers, labels and values per good detail fetch and section."""
    return X.section_containers(page_sections(CrawlTables(spark, tables_dir)))


def merge_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per label for every good detail fetch, later sections winning."""
    return X.merge_attributes(page_sections(CrawlTables(spark, tables_dir)))


def lookup_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster athlete of a run with its run detail page, or nulls if missing."""
    return run_lookup(CrawlTables(spark, tables_dir))[1]


def join_on_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster athletes joined to their run detail page's merged attributes."""
    t = CrawlTables(spark, tables_dir)
    r, lookup = run_lookup(t)
    return A.join_on_key(r, lookup, X.merge_attributes(page_sections(t)))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and label, how many roster athletes' detail pages carry the label."""
    t = CrawlTables(spark, tables_dir)
    r, lookup = run_lookup(t)
    return A.label_coverage(r, lookup, X.merge_attributes(page_sections(t)))


def label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last run showing each label, to catch layout changes."""
    t = CrawlTables(spark, tables_dir)
    return A.label_drift(X.merge_attributes(page_sections(t)), t.crawl_runs)


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique, normalised column name for every attribute label."""
    return A.normalize_columns(X.merge_attributes(page_sections(CrawlTables(spark, tables_dir))))


def pivot_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per good detail fetch, one column per label seen on any page."""
    t = CrawlTables(spark, tables_dir)
    attrs = reusable(page_attributes(t))
    columns = A.attribute_columns(attrs)
    return A.pivot_attributes(attrs, columns, ["fetch_id", "run_id", "slug"])


def label_columns(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> list[tuple[str, str]]:
    """(label, column) for every label seen on any page: one name per label, in all tables."""
    return t.derived(("columns", spec), lambda: A.attribute_columns(kept_attributes(t, spec), spec))


def joined_rows(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Each run's roster rows with their row_index and their run detail page's attributes (null without a page).

    Kept by run, so that a run's export reads only its own rows.
    """

    def build() -> DataFrame:
        r = written(E.with_row_index(roster(t, spec)))
        lookup = A.lookup_pages(E.detail_urls(r, spec), t.detail_pages).select("run_id", "slug", "fetch_id")
        return written(A.roster_attributes(r.join(lookup, ["run_id", "slug"]), kept_attributes(t, spec)), partition_by=["run_id"])

    return t.derived(("joined", spec), build)


def wide_attributes(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """run_id, slug + one column per label: each roster athlete's run detail record.

    Athletes without a run detail page get a row holding only their keys.
    Columns are the labels seen on the run detail pages, named as the
    curated table names them.
    """
    joined = joined_rows(t, spec)
    seen = {row[0] for row in joined.select(F.explode("attributes.label")).distinct().collect()}
    columns = [(label, name) for label, name in label_columns(t, spec) if label in seen]
    filled = joined.withColumn("attributes", F.coalesce("attributes", F.array().cast("array<struct<label:string,value:string>>")))
    return A.pivot_attributes(filled, columns, ["run_id", "slug"])


def build_attributes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Roster and detail pages -> the wide attributes table, one row per run and slug.

    Stored partitioned by run; each rebuild is a new committed version.
    """
    return build_attributes_of(CrawlTables(spark, tables_dir), out)


def build_attributes_of(t: CrawlTables, out: str | None = None) -> DataFrame:
    out = out or output_path(t.spark, t.tables_dir, "attributes")
    return VersionedTable(t.spark, out).commit(wide_attributes(t), partition_by=["run_id"])


def attribute_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The current attribute set of every athlete page, from its newest good fetch.

    Incoming fetches are merged into the stored table by slug: a slug takes
    the attributes of whichever fetch is newest by (fetched_at, fetch_id),
    stored or incoming, whole.  Replaying older fetches changes nothing.
    """
    table = BucketedTable(spark, out or output_path(spark, tables_dir, "attribute_current"), "slug")
    return current_attribute_rows(table.merge(newest_attributes(page_attributes(CrawlTables(spark, tables_dir))), newest_attributes))


#: Whole attribute sets by slug, as upserts keep them.
ATTRIBUTE_SETS = "slug string, fetch_id long, fetched_at timestamp, attributes array<struct<label: string, value: string>>"


def newest_attributes(pages: DataFrame) -> DataFrame:
    """Per slug, the attribute set of the newest fetch."""
    return keep_latest(pages.select("slug", "fetch_id", "fetched_at", "attributes"), ["slug"], ["fetched_at", "fetch_id"])


def current_attribute_rows(stored: DataFrame) -> DataFrame:
    """slug, label, value, fetch_id, fetched_at rows of stored attribute sets."""
    return X.inline_rows(stored, ["slug", "fetch_id", "fetched_at"], "attributes", "label").select(
        "slug", "label", "value", "fetch_id", "fetched_at"
    )


def current_attributes(t: CrawlTables) -> DataFrame:
    """The attribute rows of every slug's newest good fetch, without storing them."""
    return current_attribute_rows(newest_attributes(page_attributes(t)))


def attribute_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute value change between consecutive good fetches of a page."""
    return A.attribute_change_log(page_attributes(CrawlTables(spark, tables_dir)))


def attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each athlete page's attribute values, with the times between which each held.

    Only whole pages with attribute sections count; others neither start nor end a version.
    """
    t = CrawlTables(spark, tables_dir)
    return A.attribute_history(X.page_attributes(page_sections(t).where(~F.col("truncated") & (F.size("sections") > 0))))


def extraction_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: roster athletes, those with a detail page, and those whose page yielded attributes.

    Runs without any page stay in the result with zeros, so a broken listing shows.
    """
    t = CrawlTables(spark, tables_dir)
    lookup = run_lookup(t)[1]
    yielding = X.yielding_pages(page_sections(t)).select("fetch_id")
    athletes = lookup.groupBy("run_id").agg(F.count("*").alias("n_athletes"), F.count("fetch_id").alias("n_pages"))
    found = lookup.where(F.col("fetch_id").isNotNull()).join(yielding, "fetch_id", "left_semi").groupBy("run_id").agg(F.count("*").alias("n_yielding"))
    counts = t.crawl_runs.select("run_id").join(athletes, "run_id", "left").join(found, "run_id", "left").fillna(0)
    return counts.select(
        "run_id",
        "n_athletes",
        "n_pages",
        "n_yielding",
        F.try_divide("n_yielding", "n_athletes").alias("share"),
        F.try_divide("n_yielding", "n_pages").alias("page_share"),
    )


def top_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most common current values of every label, ties at the cut kept."""
    return A.top_attribute_values(current_attributes(CrawlTables(spark, tables_dir)))


def unchanged_page_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detail url, good fetches repeating the previous good body exactly."""
    return A.unchanged_page_skips(CrawlTables(spark, tables_dir).detail_pages)


def detail_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each athlete of the latest successful run last had a good detail fetch."""
    t = CrawlTables(spark, tables_dir)
    urls = E.detail_urls(roster(latest_listing(t)))
    ok = (
        A.fetch_meta(t.detail_pages)
        .where(F.col("status") == 200)
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("n_ok"), F.max("fetched_at").alias("last_ok_at"))
    )
    return urls.join(ok, "url", "left").select(
        "slug", "url", F.coalesce("n_ok", F.lit(0)).cast("long").alias("n_ok"), "last_ok_at"
    )
