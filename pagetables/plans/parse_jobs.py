"""The stored parse: every good page is parsed once, and all later jobs read what was kept of it.

Parsed pages are stored per kind of page and site layout, with a page's run, url and times, the
texts of its cards or sections, and whether its body was cut off. A job first parses the fetches
that aren't there yet, in parts that are each committed, so a stopped job goes on where it was.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions.text import clean_text
from pagetables.operators import extract as X
from pagetables.operators.common import distinct_fetches, keep_latest, slug_of_detail_url
from pagetables.operators.monitoring import truncated
from pagetables.site import ATHLETE_DIRECTORY, SiteSpec
from pagetables.sources.storage import GrowingTable, output_path, written
from pagetables.sources.tables import SCHEMAS, CrawlTables

#: Pages that are parsed and committed together.
PART_PAGES = 2_000_000
#: What is kept of a fetch besides its parsed texts.
KEPT = {"listing_pages": ["fetch_id", "run_id", "page_no", "fetched_at", "truncated"], "detail_pages": ["fetch_id", "run_id", "url", "fetched_at", "truncated"]}


def _each_fetch_once(pages: DataFrame) -> DataFrame:
    """As distinct_fetches, but only fetches that are there several times are shuffled: few, and pages are long."""
    of = {key: f"copied_{key}" for key in ("fetch_id", "run_id")}
    copied = written(pages.groupBy(*of).agg(F.count("*").alias("n")).where("n > 1").select(*(F.col(key).alias(name) for key, name in of.items())))
    same = [F.col(key).eqNullSafe(F.col(name)) for key, name in of.items()]
    return pages.join(copied, same, "left_anti").unionByName(distinct_fetches(pages.join(copied, same, "left_semi")))


def _parse(name: str, pages: DataFrame, spec: SiteSpec) -> DataFrame:
    parse = X.parse_listing_pages if name == "listing_pages" else X.parse_detail_pages
    return parse(_each_fetch_once(pages).withColumn("truncated", truncated()), spec, keep=KEPT[name])


def _schema(name: str, spec: SiteSpec) -> T.StructType:
    own = {field.name: field for field in SCHEMAS[name]} | {"truncated": T.StructField("truncated", T.BooleanType())}
    if name == "detail_pages":
        parsed = [T.StructField("sections", T.ArrayType(X.SECTION_ENTRY))]
    else:
        card = T.StructType([T.StructField(field.name, T.StringType()) for field in spec.card_fields])
        parsed = [T.StructField("total_text", T.StringType()), T.StructField("cards", T.ArrayType(card))]
    return T.StructType([own[column] for column in KEPT[name]] + parsed)


def parse_new(name: str, pages: DataFrame, store: GrowingTable, spec: SiteSpec = ATHLETE_DIRECTORY) -> int:
    """Parse the good pages that ``store`` lacks and add them to it; returns how many there were.

    Which ones are new is found from their ids alone. Pages are stored in order of ``stored_at``,
    so only files with new rows are read, and only if some of their rows are known are the new
    ones picked out by a join.
    """
    good = pages.where(F.col("status") == 200)
    stored_at = F.unix_micros("stored_at")
    ids = good.select("fetch_id", "run_id", stored_at.alias("at"))
    known = store.parts()
    if known:
        seen = store.read(_schema(name, spec)).select(F.col("fetch_id").alias("seen_id"), F.col("run_id").alias("seen_run"))
        same = (F.col("fetch_id") == F.col("seen_id")) & F.col("run_id").eqNullSafe(F.col("seen_run"))
        ids = ids.join(seen, same, "left_anti")
    n, first, last = ids.agg(F.count("*"), F.min("at"), F.max("at")).first()
    parts = n // PART_PAGES + 1 if n else 0
    cuts = sorted(set(ids.approxQuantile("at", [i / parts for i in range(1, parts)], 0.01))) if parts > 1 else []
    for low, high in zip([first and first - 1, *cuts], [*cuts, last]) if n else ():
        moment = lambda micros: F.timestamp_micros(F.lit(int(micros)))
        part = good if not known and not cuts else good.where((F.col("stored_at") > moment(low)) & (F.col("stored_at") <= moment(high)))
        if known:
            new = ids.where((F.col("at") > low) & (F.col("at") <= high)).select(F.col("fetch_id").alias("new_id"), F.col("run_id").alias("new_run")).distinct()
            part = part.join(new, (F.col("fetch_id") == F.col("new_id")) & F.col("run_id").eqNullSafe(F.col("new_run")), "left_semi")
        store.add(_parse(name, part, spec))
    return n


def parsed(t: CrawlTables, name: str, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Every distinct good fetch of a page table with its parsed texts; new ones are parsed and stored first."""

    def build() -> DataFrame:
        layout = hashlib.sha1(repr(spec).encode()).hexdigest()[:8]
        kept = []
        for source, pages in t.page_sources(name).items():
            store = GrowingTable(t.spark, output_path(t.spark, t.tables_dir, f"{source}/parsed_{name}-{layout}"))
            parse_new(name, pages, store, spec)
            kept.append(store.read(_schema(name, spec)))
        return kept[0].unionByName(kept[1]) if len(kept) > 1 else kept[0]

    rows = t.derived((name, spec), build)
    return rows.where(F.col("run_id") == t.only_run) if name == "listing_pages" and t.only_run is not None else rows


def run_pages(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """The page each run keeps per page number, its latest good fetch, with its total and cards."""
    return keep_latest(parsed(t, "listing_pages", spec).drop("truncated"), ["run_id", "page_no"], ["fetched_at", "fetch_id"])


def page_sections(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Every good detail fetch with its slug and parsed sections."""
    return parsed(t, "detail_pages", spec).withColumn("slug", slug_of_detail_url(F.col("url"), spec.detail_path))


def parsed_pages(spark: SparkSession, tables_dir: str, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """kind, fetch_id, pos, field, value: all that is kept of every good page, as one text per field.

    A listing page gives the fields of each card (pos counts its cards) and its total, a detail page
    one row per label. Each fetch stands alone, so later ones never change its rows.
    """
    t = CrawlTables(spark, tables_dir)
    listing = parsed(t, "listing_pages", spec)
    fields = lambda card: F.array(*(F.struct(F.lit(f.name).alias("field"), (clean_text(card[f.name]) if f.clean else card[f.name]).alias("value")) for f in spec.card_fields))
    cards = listing.select("fetch_id", F.posexplode("cards").alias("pos", "card")).select("fetch_id", "pos", F.inline(fields(F.col("card"))))
    totals = listing.where("total_text is not null").select("fetch_id", F.lit(0).alias("pos"), F.lit("total").alias("field"), F.col("total_text").alias("value"))
    labels = X.merge_attributes(page_sections(t, spec), spec).select("fetch_id", F.lit(0).alias("pos"), F.col("label").alias("field"), "value")
    return cards.union(totals).withColumn("kind", F.lit("listing")).union(labels.withColumn("kind", F.lit("detail"))).select("kind", "fetch_id", "pos", "field", "value")
