"""Finishing runs and whole refreshes: fetch what is open, then rebuild roster, attributes and curated table.

The open work items of runs that stopped are fetched and added to the runs' stored pages, in
pieces that are each committed. New listing pages show more athletes and so more open items, so
this goes on until none is answered any more. A run without open items is marked a success. Then
each table is built anew from all pages, the later ones from the stored earlier ones. A job that
stopped goes on where it was: pages it has stored aren't fetched again, stages it has finished are
skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators import entities as E
from pagetables.operators.runs import SUCCESS
from pagetables.plans.attribute_jobs import build_attributes_of, joined_rows
from pagetables.plans.crawl_jobs import open_work_of
from pagetables.plans.curate_jobs import build_curated_of
from pagetables.plans.roster_jobs import build_roster_of, page_counts
from pagetables.site import ATHLETE_DIRECTORY
from pagetables.sources.fetch import fetch_pages as fetch_urls
from pagetables.sources.storage import VersionedTable, output_path, written
from pagetables.sources.tables import SCHEMAS, CrawlTables, read_table

#: Requests in flight at most, by kind of page.
MAX_IN_FLIGHT = {"listing": 10, "detail": 100}
#: Urls that are fetched and committed together, unless a job sets another number.
PIECE_URLS = 10_000

#: Takes open items (run_id, url) and their kind, and gives rows of that kind's page table.
Fetch = Callable[[DataFrame, str], DataFrame]


def over_http(transport=None) -> Fetch:
    """Fetches items within the limits of requests in flight; one row per attempt."""

    def fetch(items: DataFrame, kind: str) -> DataFrame:
        fetched = fetch_urls(items, transport, max_in_flight=MAX_IN_FLIGHT[kind])
        return fetched.withColumns(
            {"page_no": F.regexp_extract("url", "[?&]page=([0-9]+)", 1).try_cast("int"), "stored_at": F.current_timestamp()}
        )

    return fetch


def _marker(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _fetch_open(t: CrawlTables, fetch: Fetch, kind: str, piece_urls: int | None) -> int:
    """Fetch the open items of one kind and add them to their runs' pages; returns how many were answered well."""
    name = f"{kind}_pages"
    items = written(open_work_of(t).where(F.col("kind") == kind).select("run_id", "url"))
    store, before = t.added(name), set(t.added(name).parts())
    n = items.count()
    pieces = -(-n // (piece_urls or max(n, 1)))
    for piece in range(pieces):
        pages = fetch(items.where(F.pmod(F.xxhash64("run_id", "url"), F.lit(pieces)) == piece), kind)
        store.add(pages.select(*(F.col(field.name).cast(field.dataType).alias(field.name) for field in SCHEMAS[name])))
    new = [part for part in store.parts() if part not in before]
    return t.spark.read.schema(SCHEMAS[name]).parquet(*new).where("status = 200").count() if new else 0


def fetch_open_work(
    spark: SparkSession, tables_dir: str, fetch: Fetch, additions: str = "fetched", piece_urls: int | None = PIECE_URLS
) -> CrawlTables:
    """Fetch open items until none is answered, mark runs without any a success; returns the grown crawl.

    ``piece_urls`` items are fetched and committed together, so that a stop loses few requests. With
    None all are: right for a ``fetch`` that looks pages up in a table, as it reads it for each piece.
    """
    while True:
        answered = [_fetch_open(CrawlTables(spark, tables_dir, additions), fetch, kind, piece_urls) for kind in MAX_IN_FLIGHT]
        if not any(answered):
            break
    t = CrawlTables(spark, tables_dir, additions)
    # A run whose first listing page isn't there shows no open items, but isn't finished.
    known = page_counts(t).where("n_pages is not null").select("run_id")
    done = t.crawl_runs.where(F.col("state") != SUCCESS).select("run_id").join(known, "run_id", "left_semi").join(open_work_of(t), "run_id", "left_anti")
    states = written(done.select("run_id", F.lit(SUCCESS).alias("state"), F.current_timestamp().alias("finished_at")))
    if states.count():
        t.added("run_states").add(states)
    return CrawlTables(spark, tables_dir, additions)


def resume_runs(
    spark: SparkSession, tables_dir: str, fetch: Fetch | None = None, additions: str = "fetched", piece_urls: int | None = PIECE_URLS
) -> DataFrame:
    """Finish every stopped run and rebuild all tables; returns the athletes of these runs.

    One row per run and roster athlete with the record's parts, its run detail page (null while
    that is open), whether this job added the page, and how many labels the page has. A restart
    with the same ``additions`` fetches only what is still open.
    """
    t = fetch_open_work(spark, tables_dir, fetch or over_http(), additions, piece_urls)
    for build in (build_roster_of, build_attributes_of, build_curated_of):
        build(t)
    stopped = read_table(spark, tables_dir, "crawl_runs").where(F.col("state") != SUCCESS).select("run_id")
    added = t.added("detail_pages").read(SCHEMAS["detail_pages"]).select("run_id", "fetch_id", F.lit(True).alias("resumed")).distinct()
    rows = E.split_record(joined_rows(t)).join(F.broadcast(stopped), "run_id", "left_semi")
    return rows.join(added, ["run_id", "fetch_id"], "left").select(
        "run_id", "slug", "name", "weight_class", "wins", "losses", "draws", "fetch_id",
        F.coalesce("resumed", F.lit(False)).alias("resumed"),
        F.coalesce(F.size("attributes"), F.lit(0)).cast("long").alias("n_labels"),
    )


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    transport=None,
    refresh_id: str | None = None,
    fetch: Fetch | None = None,
    additions: str = "fetched",
    piece_urls: int | None = PIECE_URLS,
) -> DataFrame:
    """Run the refresh stages in order; returns one row per stage with its outcome.

    Every call is a refresh of its own and replaces the stored roster, attributes and curated
    tables, unless ``refresh_id`` names one that stopped. Pages are fetched only with a
    ``transport`` (or ``fetch``, which gives page rows for open items). The row of open_work_items
    counts what is still open after that.
    """
    base = output_path(spark, tables_dir, f"refresh/{refresh_id or uuid4().hex}")
    if transport is not None or fetch is not None:
        fetch_open_work(spark, tables_dir, fetch or over_http(transport), additions, piece_urls)
    t = CrawlTables(spark, tables_dir, additions)
    report = [("open_work_items", open_work_of(t).count(), False)]
    for stage, build in {"roster": build_roster_of, "attributes": build_attributes_of, "curated": build_curated_of}.items():
        files, marker = _marker(spark, f"{base}/_DONE_{stage}")
        if files.exists(marker):
            if stage == "roster":
                t.keep(("roster", ATHLETE_DIRECTORY), VersionedTable(spark, output_path(spark, tables_dir, stage)).read())
            report.append((stage, None, True))
            continue
        rows = build(t).count()
        files.create(marker, False).close()
        report.append((stage, rows, False))
    return spark.createDataFrame(report, "stage string, rows long, skipped boolean")
