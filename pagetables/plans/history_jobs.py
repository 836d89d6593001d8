"""Roster history across refresh runs: current table, versions, diffs, changes.

Runs are ordered by ``started_at``.  Per-athlete windows here range over one
row per run holding the athlete, so a group is never larger than the number
of runs; everything else is keyed aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetables.operators import entities as E
from pagetables.operators.common import keep_latest
from pagetables.operators.runs import SUCCESS, latest_successful_run, run_order
from pagetables.plans.roster_jobs import roster
from pagetables.sources.storage import BucketedTable, output_path
from pagetables.sources.tables import CrawlTables

# Card fields with the names roster reports use for them.
FIELD_LABELS = (
    ("img", "img"),
    ("nick_name", "nick-name"),
    ("name", "name"),
    ("weight_class", "weight-class"),
    ("record", "record"),
)


def roster_with_starts(t: CrawlTables, only_success: bool = False) -> DataFrame:
    runs = t.crawl_runs
    if only_success:
        runs = runs.where(F.col("state") == SUCCESS)
    return roster(t).select(*E.ROSTER_COLUMNS).join(F.broadcast(runs.select("run_id", "started_at")), "run_id")


def runs_of_athletes(incoming: DataFrame) -> DataFrame:
    """Run rosters (ROSTER_COLUMNS + started_at) as rows of the current athlete table."""
    return incoming.select(
        "slug",
        *E.CARD_FIELDS,
        F.col("run_id").alias("first_run_id"),
        F.col("started_at").alias("first_started_at"),
        F.col("run_id").alias("last_run_id"),
        F.col("started_at").alias("last_started_at"),
    )


def merge_rosters(rows: DataFrame) -> DataFrame:
    """One row per slug: that of its newest run, whole, with its first and last run.

    Runs are kept with their start times, so re-applying an already merged run changes nothing.
    """
    last = [c for c in rows.columns if c not in ("slug", "first_run_id", "first_started_at")]
    merged = rows.groupBy("slug").agg(
        F.max_by(F.struct(*last), F.struct("last_started_at", "last_run_id")).alias("_last"),
        F.min(F.struct("first_started_at", "first_run_id")).alias("_first"),
    )
    return merged.select("slug", "_last.*", "_first.*")


def roster_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every run's roster merged into one current athlete table by slug, nothing deleted."""
    table = BucketedTable(spark, out or output_path(spark, tables_dir, "athletes_current"), "slug")
    incoming = merge_rosters(runs_of_athletes(roster_with_starts(CrawlTables(spark, tables_dir))))
    return table.merge(incoming, merge_rosters).select("slug", *E.CARD_FIELDS, "first_run_id", "last_run_id")


def roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each athlete's card fields across runs, with validity ranges."""
    rows = roster_with_starts(CrawlTables(spark, tables_dir))
    w = Window.partitionBy("slug").orderBy("started_at", "run_id")
    fields = F.struct(*E.CARD_FIELDS)
    prev = F.lag(fields).over(w)
    starts = rows.withColumn("_new", F.when(prev.isNull() | (prev != fields), 1).otherwise(0))
    versioned = starts.withColumn(
        "version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    spans = versioned.groupBy("slug", "version").agg(
        F.min_by("run_id", F.struct("started_at", "run_id")).alias("valid_from_run"),
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("valid_to_run"),
        F.min_by(fields, F.struct("started_at", "run_id")).alias("_f"),
    )
    last = F.max("version").over(Window.partitionBy("slug"))
    return spans.select(
        "slug",
        "version",
        "valid_from_run",
        "valid_to_run",
        (F.col("version") == last).alias("is_current"),
        *[F.col("_f")[c].alias(c) for c in E.CARD_FIELDS],
    )


def roster_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes added, removed or changed between consecutive successful runs."""
    t = CrawlTables(spark, tables_dir)
    order = F.broadcast(
        run_order(t.crawl_runs, only_success=True)
        .where(F.col("prev_run_id").isNotNull())
        .select("run_id", "prev_run_id")
    )
    r = roster(t).select(*E.ROSTER_COLUMNS)
    current = r.join(order, "run_id")
    previous = r.withColumnRenamed("run_id", "prev_run_id").join(order, "prev_run_id")
    cur = current.select("run_id", "prev_run_id", "slug", F.struct(*E.CARD_FIELDS).alias("cur"))
    prv = previous.select("run_id", "prev_run_id", "slug", F.struct(*E.CARD_FIELDS).alias("prv"))
    both = cur.join(prv, ["run_id", "prev_run_id", "slug"], "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(F.col("cur")[c] != F.col("prv")[c], F.lit(label)) for c, label in FIELD_LABELS])
    )
    change = (
        F.when(F.col("prv").isNull(), F.lit("added"))
        .when(F.col("cur").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return (
        both.select(
            "run_id",
            "prev_run_id",
            "slug",
            change.alias("change"),
            F.when(F.col("cur").isNotNull() & F.col("prv").isNotNull(), diffs)
            .otherwise(F.array().cast("array<string>"))
            .alias("changed_fields"),
        )
        .where(F.col("change").isNotNull())
    )


def record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fights recorded between an athlete's consecutive successful runs."""
    t = CrawlTables(spark, tables_dir)
    runs = F.broadcast(t.crawl_runs.where(F.col("state") == SUCCESS).select("run_id", "started_at"))
    records = E.athlete_records(roster(t)).join(runs, "run_id")
    w = Window.partitionBy("slug").orderBy("started_at", "run_id")
    with_prev = records.select(
        "run_id",
        "slug",
        "wins",
        "losses",
        "draws",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("wins").over(w).alias("_pw"),
        F.lag("losses").over(w).alias("_pl"),
        F.lag("draws").over(w).alias("_pd"),
    )
    complete = F.lit(True)
    for c in ["wins", "losses", "draws", "_pw", "_pl", "_pd"]:
        complete = complete & F.col(c).isNotNull()
    differs = (F.col("wins") != F.col("_pw")) | (F.col("losses") != F.col("_pl")) | (F.col("draws") != F.col("_pd"))
    return with_prev.where(F.col("prev_run_id").isNotNull() & complete & differs).select(
        "run_id",
        "prev_run_id",
        "slug",
        (F.col("wins") - F.col("_pw")).alias("delta_wins"),
        (F.col("losses") - F.col("_pl")).alias("delta_losses"),
        (F.col("draws") - F.col("_pd")).alias("delta_draws"),
    )


def new_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete with the first run (by start) whose roster holds it, and the name there."""
    rows = roster_with_starts(CrawlTables(spark, tables_dir))
    first = rows.groupBy("slug").agg(
        F.min_by(F.struct("run_id", "name"), F.struct("started_at", "run_id")).alias("_f")
    )
    return first.select("slug", F.col("_f.run_id").alias("first_run_id"), F.col("_f.name").alias("name"))


def stale_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes of an earlier successful run missing from the latest successful run."""
    t = CrawlTables(spark, tables_dir)
    rows = roster_with_starts(t, only_success=True)
    last_seen = keep_latest(rows.select("slug", "run_id", "name", "started_at"), ["slug"], ["started_at", "run_id"])
    latest = F.broadcast(latest_successful_run(t.crawl_runs))
    in_latest = rows.join(latest, "run_id").select("slug")
    return last_seen.join(in_latest, "slug", "left_anti").select(
        "slug", F.col("run_id").alias("last_seen_run"), "name"
    )


def weight_class_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes whose weight class changed between consecutive successful runs.

    Each successful run after the first is compared with the previous
    successful run (by start); an athlete in both rosters whose cleaned weight
    class differs gives one row with the old and the new class.
    """
    t = CrawlTables(spark, tables_dir)
    order = F.broadcast(
        run_order(t.crawl_runs, only_success=True)
        .where(F.col("prev_run_id").isNotNull())
        .select("run_id", "prev_run_id")
    )
    r = roster(t).select("run_id", "slug", "weight_class")
    current = r.join(order, "run_id")
    previous = r.select(
        F.col("run_id").alias("prev_run_id"), "slug", F.col("weight_class").alias("old_weight_class")
    )
    return (
        current.join(previous, ["prev_run_id", "slug"])
        .where(F.col("weight_class") != F.col("old_weight_class"))
        .select(
            "run_id",
            "prev_run_id",
            "slug",
            "old_weight_class",
            F.col("weight_class").alias("new_weight_class"),
        )
    )
