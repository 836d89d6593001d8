"""Crawl jobs: monitoring reports, run summaries, restart work lists, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.text import digits_to_long, first_token
from pagetables.operators import entities as E
from pagetables.operators import monitoring as M
from pagetables.operators.attributes import fetch_meta
from pagetables.operators.common import distinct_fetches
from pagetables.operators.load import errors_by_load as errors_by_load_of
from pagetables.operators.runs import SUCCESS
from pagetables.plans.parse_jobs import parsed, run_pages
from pagetables.plans.roster_jobs import listing_frontier, roster
from pagetables.site import ATHLETE_DIRECTORY
from pagetables.sources.storage import VersionedTable, output_path
from pagetables.sources.tables import CrawlTables


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fetches per crawl kind, run and HTTP status, transport failures included."""
    t = CrawlTables(spark, tables_dir)
    return M.fetch_outcomes(t.listing_pages, t.detail_pages)


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and url: attempts needed and whether the fetch finally succeeded."""
    t = CrawlTables(spark, tables_dir)
    return M.retry_outcomes(t.listing_pages, t.detail_pages)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late fetch rows land in storage, per table and day."""
    t = CrawlTables(spark, tables_dir)
    return M.late_arrivals(t.listing_pages, t.detail_pages)


def watch_crawl_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch crawl per day and url: fetches, successes, throttling, versions."""
    return M.watch_crawl_daily(CrawlTables(spark, tables_dir).detail_pages)


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail request times per crawl kind over good fetches."""
    t = CrawlTables(spark, tables_dir)
    return M.fetch_latency_quantiles(t.listing_pages, t.detail_pages)


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct athlete pages requested per run and by the watch crawl, estimated."""
    return M.approx_distinct_urls(CrawlTables(spark, tables_dir).detail_pages)


def heavy_hitter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail urls that take the largest shares of all fetches."""
    return M.heavy_hitter_urls(CrawlTables(spark, tables_dir).detail_pages)


def errors_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often requests fail at each number of requests in flight, to set the crawler's limits by."""
    t = CrawlTables(spark, tables_dir)
    return errors_by_load_of(t.listing_pages, t.detail_pages)


def crawl_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refresh run: requests, successes, errors, cards, roster size, duration."""
    t = CrawlTables(spark, tables_dir)
    listing = distinct_fetches(t.listing_pages.select("fetch_id", "run_id", "page_no", "status"))
    detail = fetch_meta(t.detail_pages).where(F.col("run_id").isNotNull())
    listing_counts = listing.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listing_fetches"),
        F.count_distinct(F.when(F.col("status") == 200, F.col("page_no"))).alias("listing_ok"),
        F.count_if(F.col("status").isNull()).alias("_lt"),
        F.count_if(F.col("status") != 200).alias("_lh"),
    )
    detail_counts = detail.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("detail_fetches"),
        F.count_distinct(F.when(F.col("status") == 200, F.col("url"))).alias("detail_ok"),
        F.count_if(F.col("status").isNull()).alias("_dt"),
        F.count_if(F.col("status") != 200).alias("_dh"),
    )
    cards = run_pages(t).groupBy("run_id").agg(F.sum(F.size("cards")).alias("cards"))
    sizes = roster(t).groupBy("run_id").agg(F.count(F.lit(1)).alias("roster"))
    runs = t.crawl_runs.select("run_id", "state", "started_at", "finished_at")
    joined = (
        runs.join(listing_counts, "run_id", "left")
        .join(detail_counts, "run_id", "left")
        .join(cards, "run_id", "left")
        .join(sizes, "run_id", "left")
    )

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    duration = F.floor(
        (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000
    ).cast("long")
    return joined.select(
        "run_id",
        "state",
        zero("listing_fetches").alias("listing_fetches"),
        zero("listing_ok").alias("listing_ok"),
        zero("detail_fetches").alias("detail_fetches"),
        zero("detail_ok").alias("detail_ok"),
        (zero("_lt") + zero("_dt")).alias("transport_errors"),
        (zero("_lh") + zero("_dh")).alias("http_errors"),
        zero("cards").alias("cards"),
        zero("roster").alias("roster"),
        duration.alias("duration_s"),
    )


def requested_urls(t: CrawlTables) -> DataFrame:
    """run_id, url, kind, attempts, ok: every url each run requested."""
    listing = distinct_fetches(t.listing_pages.select("fetch_id", "run_id", "url", "status")).withColumn(
        "kind", F.lit("listing")
    )
    detail = fetch_meta(t.detail_pages).where(F.col("run_id").isNotNull()).select(
        "fetch_id", "run_id", "url", "status"
    ).withColumn("kind", F.lit("detail"))
    return (
        listing.unionByName(detail)
        .groupBy("run_id", "url", "kind")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.coalesce(F.bool_or(F.col("status") == 200), F.lit(False)).alias("ok"),
        )
    )


def orphan_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail urls a run requested for athletes not on that run's roster."""
    t = CrawlTables(spark, tables_dir)
    requested = requested_urls(t).where(F.col("kind") == "detail")
    wanted = E.detail_urls(roster(t)).select("run_id", "url")
    return requested.join(wanted, ["run_id", "url"], "left_anti").select("run_id", "url", "attempts", "ok")


def open_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For runs not marked success: the urls a restart must still fetch, and why."""
    t = CrawlTables(spark, tables_dir)
    return open_work_of(t)


def open_work_of(t: CrawlTables, spec=ATHLETE_DIRECTORY) -> DataFrame:
    unfinished = t.crawl_runs.where(F.col("state") != SUCCESS).select("run_id")
    requested = requested_urls(t).join(unfinished, "run_id")
    failed = requested.where(~F.col("ok")).select(
        "run_id", "url", "kind", F.lit("failed").alias("reason"), "attempts"
    )
    listing_missing = (
        listing_frontier(t, spec)
        .join(unfinished, "run_id")
        .where(~F.col("stored"))
        .select("run_id", "url", F.lit("listing").alias("kind"), F.lit("not_requested").alias("reason"),
                F.lit(0).cast("long").alias("attempts"))
    )
    detail_missing = (
        E.detail_urls(roster(t, spec), spec)
        .join(unfinished, "run_id")
        .join(requested.select("run_id", "url"), ["run_id", "url"], "left_anti")
        .select("run_id", "url", F.lit("detail").alias("kind"), F.lit("not_requested").alias("reason"),
                F.lit(0).cast("long").alias("attempts"))
    )
    return failed.unionByName(listing_missing).unionByName(detail_missing)


def validate_listing_pages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every listing fetch with its problems; unfit ones are written to a quarantine table."""
    t = CrawlTables(spark, tables_dir)
    flags = parsed(t, "listing_pages").select(
        "fetch_id",
        F.col("truncated").alias("_truncated"),
        F.col("total_text").isNull().alias("_no_total"),
        (F.col("total_text").isNotNull() & digits_to_long(first_token("total_text")).isNull()).alias("_bad_total"),
        (F.size("cards") == 0).alias("_no_cards"),
    )
    meta = distinct_fetches(t.listing_pages.select("fetch_id", "run_id", "page_no", "status"))
    joined = meta.join(flags, "fetch_id", "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("status").isNull(), F.lit("transport_error")),
            F.when(F.col("status") != 200, F.lit("http_status")),
            F.when(F.col("_truncated"), F.lit("truncated")),
            F.when(F.col("_no_total"), F.lit("no_total")),
            F.when(F.col("_bad_total"), F.lit("bad_total")),
            F.when(F.col("_no_cards"), F.lit("no_cards")),
        )
    )
    valid = (F.col("status") == 200) & ~F.coalesce(F.col("_truncated"), F.lit(False))
    result = joined.select(
        "fetch_id", "run_id", "page_no", "status", problems.alias("problems"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
    return _quarantine(spark, result, out or output_path(spark, tables_dir, "quarantine_listing_pages"))


def validate_detail_pages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every detail fetch with its problems; unfit ones are written to a quarantine table."""
    t = CrawlTables(spark, tables_dir)
    flags = parsed(t, "detail_pages").select(
        "fetch_id",
        F.col("truncated").alias("_truncated"),
        (F.size("sections") == 0).alias("_no_sections"),
        F.exists("sections", lambda e: F.size(e["labels"]) == 0).alias("_voided"),
    )
    meta = distinct_fetches(t.detail_pages.select("fetch_id", "run_id", "url", "status"))
    joined = meta.join(flags, "fetch_id", "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("status").isNull(), F.lit("transport_error")),
            F.when(F.col("status") != 200, F.lit("http_status")),
            F.when(F.col("_truncated"), F.lit("truncated")),
            F.when(F.col("_no_sections"), F.lit("no_sections")),
            F.when(F.col("_voided"), F.lit("voided_section")),
        )
    )
    valid = (
        (F.col("status") == 200)
        & ~F.coalesce(F.col("_truncated"), F.lit(False))
        & ~F.coalesce(F.col("_no_sections"), F.lit(False))
    )
    result = joined.select(
        "fetch_id", "run_id", "url", "status", problems.alias("problems"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
    return _quarantine(spark, result, out or output_path(spark, tables_dir, "quarantine_detail_pages"))


def _quarantine(spark: SparkSession, result: DataFrame, out: str) -> DataFrame:
    """Store the validation result; the invalid rows form the quarantine table.

    Each run stores a new committed version partitioned by ``valid``:
    extraction reads only ``valid=true`` and the quarantine is ``valid=false``.
    """
    stored = VersionedTable(spark, out).commit(result, partition_by=["valid"])
    return stored.select(*result.columns)


def archive_pages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store every distinct page body once, and the fetch logs with body ids; returns one row per body.

    Before the archive counts as complete, its logs and bodies are joined again: a fetch whose
    body isn't there, or isn't the one that was fetched, is an error.
    """
    t = CrawlTables(spark, tables_dir)
    out = out or output_path(spark, tables_dir, "archive")
    body_id = F.sha2("html", 256).alias("body_id")
    bodies, logs = [], []
    for name, pages in (("listing_pages", t.listing_pages), ("detail_pages", t.detail_pages)):
        bodies.append(pages.where(F.col("html").isNotNull()).select(body_id, "html"))
        log = distinct_fetches(pages.select(*(c for c in pages.columns if c != "html"), body_id))
        logs.append(VersionedTable(spark, f"{out}/{name}").commit(log).select("url", "fetched_at", "body_id"))
    stored = VersionedTable(spark, f"{out}/bodies").commit(bodies[0].union(bodies[1]).groupBy("body_id").agg(F.any_value("html").alias("html")))
    kept = stored.select("body_id", F.octet_length("html").cast("long").alias("n_bytes"), (F.sha2("html", 256) == F.col("body_id")).alias("_same"))
    fetches = logs[0].union(logs[1]).where(F.col("body_id").isNotNull())
    per_body = fetches.groupBy("body_id").agg(
        F.count("*").alias("n_fetches"),
        F.count_distinct("url").alias("n_urls"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    archived = per_body.join(kept, "body_id", "left")
    if archived.where(~F.coalesce("_same", F.lit(False))).count():
        raise ValueError(f"the archive in {out} lacks bodies of its fetch logs")
    return archived.select("body_id", "n_bytes", "n_fetches", "n_urls", "first_fetched_at", "last_fetched_at")
