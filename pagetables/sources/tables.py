"""Declared schemas of the stored crawl tables and readers for them.

A stored crawl is a folder of Parquet tables:

* ``listing_pages``: one row per stored fetch of a listing page;
* ``detail_pages``: one row per stored fetch of an entity's detail page
  (``run_id`` is null for the continuous watch crawl);
* ``crawl_runs``: one row per refresh run;
* ``key_overrides``: rules that rewrite the slug of a namesake card.

Tables are always read with their declared schema, so a file written with a
drifted schema fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.sources.storage import GrowingTable, output_path

LISTING_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

DETAIL_PAGES = T.StructType([f for f in LISTING_PAGES.fields if f.name != "page_no"])

CRAWL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scheduled_for", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

KEY_OVERRIDES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("nick_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
    ]
)

SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "detail_pages": DETAIL_PAGES,
    "crawl_runs": CRAWL_RUNS,
    "key_overrides": KEY_OVERRIDES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored crawl table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


#: What a refresh records of a run: its state from some time on.
RUN_STATES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


class CrawlTables:
    """The four tables of one stored crawl, read lazily on first use.

    ``additions`` names what refreshes added since the crawl was stored: pages,
    which count as the crawl's own, and run states, of which the last counts.
    With ``only_run``, listing pages are those of one run.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, additions: str = "fetched", only_run: int | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.additions = additions
        self.only_run = only_run
        self._cache: dict[str, DataFrame] = {}
        self._derived: dict = {}

    def of_run(self, run_id: int | None) -> CrawlTables:
        """The same crawl with the listing pages of one run; of no run if run_id is null."""
        return CrawlTables(self.spark, self.tables_dir, self.additions, -1 if run_id is None else run_id)

    def derived(self, key, build):
        """An intermediate built once per job from these tables (e.g. parsed pages)."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def keep(self, key, value) -> None:
        """Use ``value`` for a derived intermediate from now on, e.g. once it is stored."""
        self._derived[key] = value

    def added(self, name: str) -> GrowingTable:
        """What refreshes added to a table."""
        return GrowingTable(self.spark, output_path(self.spark, self.tables_dir, f"{self.additions}/{name}"))

    def page_sources(self, name: str) -> dict[str, DataFrame]:
        """The stored pages of a kind and those that refreshes added, by where what is derived from them belongs."""
        sources = {"crawl": read_table(self.spark, self.tables_dir, name)}
        if self.added(name).parts():
            sources[self.additions] = self.added(name).read(SCHEMAS[name])
        return sources

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in ("listing_pages", "detail_pages"):
                first, *more = self.page_sources(name).values()
                table = first.unionByName(more[0]) if more else first
                if name == "listing_pages" and self.only_run is not None:
                    table = table.where(F.col("run_id") == self.only_run)
            else:
                table = read_table(self.spark, self.tables_dir, name)
            self._cache[name] = table
        return self._cache[name]

    @property
    def listing_pages(self) -> DataFrame:
        return self._get("listing_pages")

    @property
    def detail_pages(self) -> DataFrame:
        return self._get("detail_pages")

    @property
    def crawl_runs(self) -> DataFrame:
        """The run log, with the states that refreshes recorded since."""
        states = self.added("run_states")
        runs = self._get("crawl_runs")
        if not states.parts():
            return runs
        last = states.read(RUN_STATES).groupBy("run_id").agg(F.max_by(F.struct("state", "finished_at"), "finished_at").alias("_now"))
        now = lambda name: F.coalesce(F.col("_now")[name], F.col(name)).alias(name)
        return runs.join(last, "run_id", "left").select(*(now(c) if c in ("state", "finished_at") else c for c in runs.columns))

    @property
    def key_overrides(self) -> DataFrame:
        return self._get("key_overrides")
