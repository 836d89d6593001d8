"""Structured Streaming jobs that keep stored tables current as fetch rows land.

Each job reads a fetch table as a file stream, transforms it with the same
operators the batch jobs use, and merges every micro-batch into a stored
table with ``foreachBatch``.  Merges go by an explicit order or by what is
stored already, never by arrival: a large table is read in several batches and
its files needn't be in order, so late rows still count, copies change nothing
and neither does a replayed micro-batch.  Progress is checkpointed
in the shared store, so a restarted stream neither loses nor repeats rows.

The registered functions run the stream until all stored rows are processed
(``availableNow``) and return the stored result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.text import clean_text
from pagetables.operators import entities as E
from pagetables.operators import extract as X
from pagetables.operators.common import keep_latest, slug_of_detail_url
from pagetables.operators.monitoring import fetch_kinds
from pagetables.plans.attribute_jobs import ATTRIBUTE_SETS, current_attribute_rows, newest_attributes
from pagetables.site import ATHLETE_DIRECTORY
from pagetables.sources.storage import BucketedTable, GrowingTable, output_path, written
from pagetables.sources.tables import SCHEMAS, read_table, table_path

# New files read per micro-batch; a larger file is a batch of its own.
TRIGGER_BYTES = 8 << 30


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored fetch table as a file stream with its declared schema.

    A table stored as a folder is watched for new part files. One stored as a
    single file is picked out of the crawl folder by its name.
    """
    path = table_path(tables_dir, name)
    stream = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", TRIGGER_BYTES)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(tables_dir)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = output_path(spark, tables_dir, f"streams/{name}")
    return f"{base}/table", f"{base}/checkpoint"


def _new_fetches(batch: DataFrame, key: list[str], stored: DataFrame, time: str) -> DataFrame:
    """Rows of ``batch`` whose fetch isn't ``stored`` yet, each once.

    Copies of a fetch are equal, so only stored rows of the batch's range of ``time`` are read. Rows
    that are neither copied nor stored, nearly all, pass without a shuffle of their bodies.
    """
    ids = written(batch.groupBy(*key).agg(F.count("*").alias("_copies"), F.min(time).alias("_time")))
    first, last = ids.agg(F.min("_time"), F.max("_time")).first()
    if first is None:
        return batch
    known = stored.where(F.col(time).between(F.lit(first), F.lit(last))).select(*key, F.lit(True).alias("_known"))
    marks = written(ids.join(known, key, "left").where("_copies > 1 or _known").select(*key, "_known"))
    once = batch.join(marks.where("_known is null"), key, "left_semi").dropDuplicates(key)
    return batch.join(marks, key, "left_anti").unionByName(once)


# dedup ---------------------------------------------------------------------------


def stream_dedup_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail fetch stream with replayed copies removed, each fetch once.

    A fetch is passed on if the page table doesn't hold it yet, so rows may arrive in any order and
    at any time. Each micro-batch is a committed part of the table, named for the batch: one that
    is replayed after it was committed changes nothing.
    """
    path, checkpoint = _paths(spark, tables_dir, "dedup_fetches")
    table, schema = GrowingTable(spark, path), SCHEMAS["detail_pages"]

    def write(batch: DataFrame, batch_id: int) -> None:
        if not table.parts(f"{batch_id}."):
            table.add(_new_fetches(batch, ["fetch_id"], table.read(schema), "stored_at"), str(batch_id))

    _run(read_stream(spark, tables_dir, "detail_pages").writeStream.foreachBatch(write), checkpoint)
    return table.read(schema)


# windows -------------------------------------------------------------------------


def stream_fetch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per hourly event-time window, kind and outcome.

    Each micro-batch adds the fetches that weren't counted before, and its counts, to a window's
    earlier ones. So late rows still count, in whatever order files arrive, copies count once, and
    a batch that is replayed changes nothing.
    """
    path, checkpoint = _paths(spark, tables_dir, "fetch_windows")
    fetches, counts = GrowingTable(spark, f"{path}/fetches"), GrowingTable(spark, f"{path}/counts")
    cols = ["fetch_id", "run_id", "fetched_at", "status"]
    rows = fetch_kinds(*(read_stream(spark, tables_dir, name) for name in ("listing_pages", "detail_pages")), cols)
    outcome = (
        F.when(F.col("status").isNull(), F.lit("transport_error"))
        .when(F.col("status") == 200, F.lit("ok"))
        .otherwise(F.lit("http_error"))
    )
    rows = rows.select("kind", "fetch_id", "fetched_at", outcome.alias("outcome"))
    window = F.window("fetched_at", "1 hour").start.alias("window_start")

    def add(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id}."
        if not fetches.parts(name):
            fetches.add(_new_fetches(batch, ["kind", "fetch_id"], fetches.read(rows.schema), "fetched_at"), str(batch_id))
        new = spark.read.schema(rows.schema).parquet(*fetches.parts(name))
        counts.add(new.groupBy(window, "kind", "outcome").agg(F.count("*").alias("n_fetches")), str(batch_id))

    _run(rows.writeStream.foreachBatch(add), checkpoint)
    total = counts.read("window_start timestamp, kind string, outcome string, n_fetches long")
    return total.groupBy("window_start", "kind", "outcome").agg(F.sum("n_fetches").alias("n_fetches"))


# upserts -------------------------------------------------------------------------


def stream_roster_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live athlete table: per slug, the card newest by (fetched_at, page_no, card_pos).

    Pages are parsed inside each micro-batch, where the batch is a plain
    DataFrame that can be spread over all cores before the parse.
    """
    path, checkpoint = _paths(spark, tables_dir, "roster_live")
    table = BucketedTable(spark, path, "slug")
    rules = read_table(spark, tables_dir, "key_overrides")
    pages = (
        read_stream(spark, tables_dir, "listing_pages")
        .where(F.col("status") == 200)
        .select("fetch_id", "run_id", "page_no", "fetched_at", "html")
    )
    kept = ["slug", "run_id", "page_no", "card_pos", "fetch_id", "fetched_at", *E.CARD_FIELDS]
    schema = "slug string, run_id long, page_no long, card_pos int, fetch_id long, fetched_at timestamp, " + ", ".join(f"{c} string" for c in E.CARD_FIELDS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = X.parse_listing_pages(batch, ATHLETE_DIRECTORY, keep=["fetch_id", "run_id", "page_no", "fetched_at"])
        keyed = E.override_keys(_stream_cards(parsed), rules).select(kept)
        newest = partial(keep_latest, keys=["slug"], order=["fetched_at", "page_no", "card_pos"])
        table.merge(newest(keyed), newest)

    _run(pages.writeStream.foreachBatch(merge), checkpoint)
    return table.read_buckets(schema).select("slug", *E.CARD_FIELDS, "run_id", "fetch_id", "fetched_at")


def _stream_cards(parsed: DataFrame) -> DataFrame:
    """Cleaned cards of parsed listing pages, keeping each page's fetch time."""
    exploded = parsed.select(
        "run_id", "page_no", "fetch_id", "fetched_at", F.posexplode("cards").alias("card_pos", "card")
    )
    fields = []
    for f in ATHLETE_DIRECTORY.card_fields:
        value = F.col("card")[f.name]
        fields.append((clean_text(value) if f.clean else value).alias(f.name))
    return exploded.select(
        "run_id", "page_no", F.col("card_pos").cast("int").alias("card_pos"), "fetch_id", "fetched_at", *fields
    )


def stream_attribute_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete page's current attributes, newest good fetch winning.

    Pages are parsed inside each micro-batch (spread over all cores there),
    reduced to attribute sets and merged by slug into the stored table.
    """
    path, checkpoint = _paths(spark, tables_dir, "attributes_live")
    table = BucketedTable(spark, path, "slug")
    pages = (
        read_stream(spark, tables_dir, "detail_pages")
        .where(F.col("status") == 200)
        .select("fetch_id", "run_id", "url", "fetched_at", "html")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = X.parse_detail_pages(
            batch, ATHLETE_DIRECTORY, keep=["fetch_id", "run_id", "url", "fetched_at"]
        ).withColumn("slug", slug_of_detail_url(F.col("url"), ATHLETE_DIRECTORY.detail_path))
        table.merge(newest_attributes(X.page_attributes(parsed, ATHLETE_DIRECTORY)), newest_attributes)

    _run(pages.writeStream.foreachBatch(merge), checkpoint)
    return current_attribute_rows(table.read_buckets(ATTRIBUTE_SETS))
