"""Requests in flight: how busy the crawled site was when each fetch started, and how fetches fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.sources.storage import written


def running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows whose ``order`` is at most the row's own.

    Rows are sorted in ranges, each of which adds the sum of the ranges before it, so no task holds
    them all. Rows equal in ``order`` lie in one range; add them up first if there can be many.
    """
    ranged = written(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_own"))
    sums = sums.select("_range", F.coalesce(F.sum("_own").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.withColumn("_upto", F.sum(value).over(within)).join(sums, "_range").select(*df.columns, (F.col("_before") + F.col("_upto")).alias(name))


def errors_by_load(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per kind of page and number of requests in flight at a fetch's start: fetches, throttled and failed ones.

    A fetch is in flight from ``elapsed_ms`` before ``fetched_at`` until then; one that took no time
    still counts itself. Fetches without a time, or with a negative one, are left out.
    """
    columns = ["fetch_id", F.unix_micros("fetched_at").alias("end"), F.col("elapsed_ms").cast("long").alias("took"), "status"]
    kinds = {"listing": listing_pages, "detail": detail_pages}
    first, second = (pages.select(F.lit(kind).alias("kind"), *columns).where("took >= 0").dropDuplicates(["fetch_id"]) for kind, pages in kinds.items())
    fetches = first.unionByName(second)
    lasting = (F.col("took") > 0).cast("long")
    throttled = F.coalesce(F.col("status") == 429, F.lit(False))
    failed = F.col("status").isNull() | throttled | (F.col("status") >= 500)
    none = F.lit(0).cast("long")
    start = F.struct(
        (F.col("end") - F.col("took") * 1000).alias("at"), "kind", (1 - lasting).alias("own"), lasting.alias("change"),
        F.lit(1).cast("long").alias("fetches"), throttled.cast("long").alias("throttled"), failed.cast("long").alias("failed"),
    )
    stop = F.struct(
        F.col("end").alias("at"), F.lit(None).cast("string").alias("kind"), none.alias("own"), (-lasting).alias("change"),
        none.alias("fetches"), none.alias("throttled"), none.alias("failed"),
    )
    events = fetches.select(F.inline(F.array(start, stop)))
    moments = events.groupBy("at", "kind", "own").agg(*(F.sum(c).alias(c) for c in ("change", "fetches", "throttled", "failed")))
    loads = running_total(moments, "at", "change", "busy").where("kind is not null")
    return loads.groupBy("kind", (F.col("busy") + F.col("own")).alias("in_flight")).agg(
        F.sum("fetches").alias("n_fetches"), F.sum("throttled").alias("n_throttled"), F.sum("failed").alias("n_failed")
    )
