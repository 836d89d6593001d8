"""Published athletes: identities, one typed profile each, their name search, and how they compare within their weight class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.search_terms import search_terms
from pagetables.functions.text import is_missing, is_number_text
from pagetables.operators import entities as E
from pagetables.operators import extract as X
from pagetables.operators.attributes import normalized_base, renamed_base
from pagetables.operators.common import keep_latest
from pagetables.operators.identities import athlete_identities as identities_of
from pagetables.operators.ranks import percentiles
from pagetables.operators.similar import similar
from pagetables.plans.parse_jobs import page_sections
from pagetables.plans.roster_jobs import keyed_cards, latest_listing, roster
from pagetables.site import ATHLETE_DIRECTORY, SiteSpec
from pagetables.sources.storage import VersionedTable, output_path, written
from pagetables.sources.tables import CrawlTables

CARD_TEXTS = ["name", "nick_name", "img", "weight_class"]
#: Attributes of a profile, under the normalised form of their labels.
TEXTS = ["status", "hometown", "trains_at", "fighting_style", "promotion_debut", "average_fight_time"]
MEASURES = [
    "age", "height", "weight", "reach", "leg_reach", "sig_str_landed_pm", "sig_str_absorbed_pm", "sig_str_defense",
    "takedown_avg", "takedown_defense", "submission_avg", "knockdown_avg", "ko_tko", "dec", "sub",
]


def athlete_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slug ever listed, and the athlete that it and others stand for, by the pictures they share."""
    return identities_of(keyed_cards(CrawlTables(spark, tables_dir)))


def _attribute(name: str) -> Column:
    """The value of the last pair under a column's name, even if it is missing; ``pairs`` starts with the last."""
    return F.get("pairs.value", F.array_position("pairs.column", name).cast("int") - 1)


def profiles(t: CrawlTables, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """One typed row per athlete of the latest successful run, with the newest valid page's attributes.

    The page may come from any run or the watch crawl. Values are read without the site's
    extraction faults (see ``page_pairs``), and missing or unreadable ones are null.
    """
    listed = E.split_record(roster(latest_listing(t), spec))
    urls = listed.withColumn("url", F.concat(F.lit(spec.detail_url_prefix()), "slug"))
    valid = page_sections(t, spec).where(~F.col("truncated") & (F.size("sections") > 0)).select("url", "fetched_at", "fetch_id", "sections")
    pages = keep_latest(valid, ["url"], ["fetched_at", "fetch_id"])
    based = F.transform(F.reverse("pairs"), lambda p: F.struct(normalized_base(p["label"]).alias("base"), p["value"].alias("value")))
    named = F.transform(based, lambda p: F.struct(F.translate(renamed_base(p["base"], spec), "-", "_").alias("column"), p["value"].alias("value")))
    pages = written(X.page_pairs(pages, spec, mended=True).select("url", "fetched_at", named.alias("pairs")))
    return urls.join(pages, "url", "left").select(
        "slug",
        *(F.when(F.col(name) != "", F.col(name)).alias(name) for name in CARD_TEXTS),
        "wins",
        "losses",
        "draws",
        "fetched_at",
        *(F.when(~is_missing(_attribute(name)), _attribute(name)).alias(name) for name in TEXTS),
        *(F.when(is_number_text(_attribute(name)), _attribute(name).try_cast("double")).alias(name) for name in MEASURES),
    )


def athlete_profiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish the typed profiles; each build replaces the published table whole."""
    table = VersionedTable(spark, out or output_path(spark, tables_dir, "athlete_profiles"))
    return table.commit(profiles(CrawlTables(spark, tables_dir)))


def division_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's measures, and the share of their weight class with at most that value."""
    rows = written(profiles(CrawlTables(spark, tables_dir)))
    measures = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in MEASURES))
    values = rows.where("weight_class is not null").select("slug", "weight_class", F.inline(measures)).where("value is not null")
    return percentiles(written(values), ["weight_class", "measure"], "value", "n_class").select(
        "slug", "measure", "weight_class", "value", "n_class", "percentile"
    )


def similar_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five athletes most like each athlete, by their percentiles within the weight class."""
    ranked = division_percentiles(spark, tables_dir)
    of = lambda name: F.max(F.when(F.col("measure") == name, F.col("percentile")))
    return similar(ranked.groupBy("slug", "weight_class").agg(F.array(*map(of, MEASURES)).alias("point")), "weight_class")


def athlete_search(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish the name search: every term of the latest roster's names and nicknames, and whom it finds.

    ``n_athletes`` is how many athletes a term finds, so that rare ones can rank higher. Each build
    replaces the published table whole.
    """
    listed = roster(latest_listing(CrawlTables(spark, tables_dir)))
    texts = F.array(*(F.struct((F.lit(text) == "name").alias("named"), F.col(text).alias("text")) for text in ("name", "nick_name")))
    found = listed.select("slug", F.inline(texts)).select("slug", "named", F.explode(search_terms("text")).alias("term"))
    rows = written(found.groupBy("term", "slug").agg(F.bool_or("named").alias("in_name"), F.bool_or(~F.col("named")).alias("in_nick_name")))
    counts = written(rows.groupBy("term").agg(F.count("*").alias("n_athletes")))
    table = VersionedTable(spark, out or output_path(spark, tables_dir, "athlete_search"))
    return table.commit(rows.join(counts, "term").select("term", "slug", "in_name", "in_nick_name", "n_athletes"))
