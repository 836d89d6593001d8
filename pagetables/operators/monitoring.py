"""Crawl monitoring over the stored fetch tables: outcomes, retries, lateness, load.

All of these are aggregations over fetch metadata.  Page bodies are only
touched where a report needs them (page versions, validation), and then only
as digests or parsed flags, never as shuffled text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import END_OF_PAGE_PATTERN
from pagetables.operators.common import distinct_fetches, unix_day

HOUR_MICROS = 3_600_000_000


def fetch_kinds(listing_pages: DataFrame, detail_pages: DataFrame, cols: list[str]) -> DataFrame:
    """Both fetch tables as one, with ``kind``: listing, detail, or watch (no run)."""
    listing = listing_pages.select(F.lit("listing").alias("kind"), *cols)
    detail = detail_pages.select(
        F.when(F.col("run_id").isNull(), F.lit("watch")).otherwise(F.lit("detail")).alias("kind"), *cols
    )
    return listing.unionByName(detail)


def fetch_outcomes(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Fetches and stored rows per crawl kind, run and HTTP status."""
    rows = fetch_kinds(listing_pages, detail_pages, ["fetch_id", "run_id", "status"])
    return rows.groupBy("kind", "run_id", "status").agg(
        F.count_distinct("fetch_id").alias("n_fetches"), F.count(F.lit(1)).alias("n_rows")
    )


def retry_outcomes(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per run and url with a failure: attempts, failures, final status, success."""
    listing = listing_pages.select(
        F.lit("listing").alias("kind"), "fetch_id", "run_id", "url", "fetched_at", "status"
    )
    detail = detail_pages.select(
        F.lit("detail").alias("kind"), "fetch_id", "run_id", "url", "fetched_at", "status"
    )
    rows = listing.unionByName(detail).where(F.col("run_id").isNotNull()).dropDuplicates(["kind", "fetch_id"])
    failed = F.col("status").isNull() | (F.col("status") != 200)
    per_url = rows.groupBy("run_id", "url", "kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.max(F.struct("fetched_at", "fetch_id", "status"))["status"].alias("final_status"),
        F.coalesce(F.bool_or(F.col("status") == 200), F.lit(False)).alias("succeeded"),
    )
    return per_url.where(F.col("failures") > 0).select(
        "run_id", "url", "kind", "attempts", "failures", "final_status", "succeeded"
    )


def late_arrivals(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per table and UTC day of fetch: fetches, late ones (over an hour), largest delay."""
    cols = ["fetch_id", "fetched_at", "stored_at"]
    rows = distinct_fetches(listing_pages.select(*cols)).withColumn("source", F.lit("listing_pages")).unionByName(
        distinct_fetches(detail_pages.select(*cols)).withColumn("source", F.lit("detail_pages"))
    )
    delay = F.unix_micros("stored_at") - F.unix_micros("fetched_at")
    return (
        rows.withColumn("day", unix_day(F.col("fetched_at")))
        .withColumn("_delay", delay)
        .groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.count_if(F.col("_delay") > HOUR_MICROS).alias("n_late"),
            F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_s"),
        )
    )


def page_digest(html: str = "html"):
    """A body fingerprint (SHA-256 and length) that stands in for the body itself."""
    return F.struct(F.sha2(F.col(html), 256).alias("sha"), F.length(html).alias("len"))


def watch_crawl_daily(detail_pages: DataFrame) -> DataFrame:
    """The watch crawl per url and day: fetches, successes, throttling, page versions."""
    rows = distinct_fetches(
        detail_pages.where(F.col("run_id").isNull()).select(
            "fetch_id", "url", "fetched_at", "status", page_digest().alias("digest")
        )
    )
    return (
        rows.withColumn("day", unix_day(F.col("fetched_at")))
        .groupBy("url", "day")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.count_if(F.col("status") == 200).alias("n_ok"),
            F.count_if(F.col("status") == 429).alias("n_throttled"),
            F.count_distinct(F.when(F.col("status") == 200, F.col("digest"))).alias("n_versions"),
        )
    )


def fetch_latency_quantiles(
    listing_pages: DataFrame, detail_pages: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per crawl kind: good fetches with a timing, and their p50, p90 and p99.

    Quantiles come from Spark's streaming quantile sketch; ``accuracy``
    bounds the rank error at ``n / accuracy``.
    """
    every = fetch_kinds(listing_pages, detail_pages, ["fetch_id", "run_id", "status", "elapsed_ms"])
    rows = every.dropDuplicates(["kind", "fetch_id"]).where((F.col("status") == 200) & F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "kind",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_urls(detail_pages: DataFrame) -> DataFrame:
    """Per run (null for the watch crawl): distinct urls requested, estimated by one sketch of 4,096 registers."""
    urls = F.hll_sketch_estimate(F.hll_sketch_agg("url", 12))
    return detail_pages.groupBy("run_id").agg(urls.cast("long").alias("approx_urls"))


def heavy_hitter_urls(detail_pages: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Detail urls holding at least ``min_share`` of all distinct fetches.

    Counts are exact: a per-url count with map-side combining, so even a url
    holding a third of all fetches is reduced in every task before the
    shuffle.  The total is one scalar.
    """
    fetches = distinct_fetches(detail_pages.select("fetch_id", "url"))
    total = fetches.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = fetches.groupBy("url").agg(F.count(F.lit(1)).alias("est_fetches"))
    return counts.where(F.col("est_fetches") >= F.lit(min_share * total))


def truncated(html: str = "html"):
    """True when the body, trailing whitespace removed, does not end in </html>."""
    # The pattern starts with plain text, which is searched for far faster than spaces.
    return ~F.coalesce(F.col(html).rlike(END_OF_PAGE_PATTERN), F.lit(False))
