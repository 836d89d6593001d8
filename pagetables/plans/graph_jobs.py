"""Crawl coverage: which stored pages are reachable by links from the first listing page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.operators import extract as X
from pagetables.plans.roster_jobs import dense_prefix_length
from pagetables.site import ATHLETE_DIRECTORY, SiteSpec
from pagetables.sources.storage import checkpointed
from pagetables.sources.tables import CrawlTables


def link_edges(t: CrawlTables) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): stored urls with their kind, and links between them.

    Nodes are the distinct urls of both fetch tables, any status.  An edge
    runs from a url with a status-200 fetch to every node its pages link to
    (hrefs resolved against the page url).
    """
    cols = ["url", "status", "html"]
    listing = t.listing_pages.select(*cols)
    detail = t.detail_pages.select(*cols)
    nodes = (
        t.listing_pages.select("url", F.lit(0).alias("_k"))
        .unionByName(t.detail_pages.select("url", F.lit(1).alias("_k")))
        .groupBy("url")
        .agg(F.when(F.min("_k") == 0, F.lit("listing")).otherwise(F.lit("detail")).alias("kind"))
    )
    ok = listing.unionByName(detail).where(F.col("status") == 200)
    links = X.parse_links(ok, keep=["url"]).select(F.col("url").alias("src"), F.explode("links").alias("url"))
    edges = links.distinct().join(nodes.select("url"), "url", "left_semi")
    return nodes, edges.select("src", F.col("url").alias("dst"))


def listing_page_no(url: str, spec: SiteSpec = ATHLETE_DIRECTORY) -> Column:
    """The page number of a listing url, null for any other url."""
    prefix = spec.listing_url_prefix()
    number = F.substring(F.col(url), len(prefix) + 1, 18).try_cast("long")
    return F.when(F.concat(F.lit(prefix), number.cast("string")) == F.col(url), number)


def pager_distances(nodes: DataFrame, edges: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """url, depth: the listing pages that "next page" links reach from page 0, and how many it takes.

    Page n is n links away as long as every page before it links to the next
    one, so one aggregation finds them all.  Other links may be shorter.
    """
    turns = edges.select(listing_page_no("src", spec).alias("page_no"), listing_page_no("dst", spec).alias("next_no"))
    turns = turns.where(F.col("next_no") == F.col("page_no") + 1).select(F.lit(0).alias("listing"), "page_no")
    unbroken = dense_prefix_length(turns, "listing", "page_no").first()
    last = unbroken["prefix"] if unbroken else 0
    return nodes.select("url", listing_page_no("url", spec).alias("depth")).where(F.col("depth").between(0, last))


def shortest_distances(edges: DataFrame, known: DataFrame) -> DataFrame:
    """url, depth: the fewest links to every url that can be reached.

    ``known`` holds the start with depth 0, and may hold other urls with the
    length of any path to them.  Each round offers the neighbours of the urls
    that last improved one link more, until no distance gets shorter.  Edges
    and distances are partitioned by url alike, so a round shuffles only the
    offers; it ends in a checkpoint, which keeps the plan short.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = checkpointed(edges.repartition(parts, "src"))
    known = improved = checkpointed(known.select("url", F.col("depth").cast("long")).repartition(parts, "url"))
    while not improved.isEmpty():
        offers = (
            improved.join(edges, improved["url"] == edges["src"])
            .groupBy(F.col("dst").alias("url"))
            .agg((F.min("depth") + 1).alias("offer"))
        )
        merged = checkpointed(
            known.join(offers, "url", "full_outer")
            .select("url", F.least("depth", "offer").alias("depth"), (F.col("depth").isNull() | (F.col("offer") < F.col("depth"))).alias("_new"))
            .repartition(parts, "url")
        )
        known, improved = merged.drop("_new"), merged.where("_new").drop("_new")
    return known


def crawl_reachable(spark: SparkSession, tables_dir: str, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Every stored page reachable by links from listing page 0, with its link distance.

    The pager makes the listing a chain as long as the crawl; its distances
    are known at the outset, so the number of rounds doesn't grow with it.
    """
    nodes, edges = link_edges(CrawlTables(spark, tables_dir))
    edges = checkpointed(edges)
    found = shortest_distances(edges, pager_distances(nodes, edges, spec))
    return found.join(nodes, "url").select("url", F.col("depth").cast("int").alias("depth"), "kind")
