"""Publishing the curated table: only runs that pass their quality checks replace what is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions.text import record_part
from pagetables.operators.curate import RECORD_PARTS
from pagetables.operators.runs import SUCCESS
from pagetables.plans.attribute_jobs import joined_rows
from pagetables.plans.curate_jobs import profiled, write_run
from pagetables.sources.storage import VersionedTable, output_path
from pagetables.sources.tables import CrawlTables

CHECKS = "run_id long, check_name string, n_checked long, n_failed long, passed boolean, published boolean"


def published_run(table: VersionedTable) -> int | None:
    """The run whose curated table is published now."""
    path = table.current_path()
    return None if path is None else table.spark.read.parquet(f"{path}/curated").select("run_id").first()["run_id"]


def checked_publish(spark: SparkSession, tables_dir: str, tolerance: float = 0.1, out: str | None = None) -> DataFrame:
    """Publish each successful run's curated table, in order of their starts, if it passes all checks.

    At most ``tolerance`` of what is checked may fail:

    * ``records``: roster rows with an unreadable record;
    * ``details``: roster rows without attributes from the run's detail page;
    * ``athletes``: athletes of the run published before who are no longer listed;
    * ``types``: columns with values in both runs that were numeric and no longer are (none may fail).

    A run without athletes fails. The published table is a new version of Parquet and CSV files per
    run; a run that fails leaves it as it is. A repeated job judges all runs again but publishes none
    older than the one that is out. Returns one row per run and check.

    Runs are judged one after another, as each is compared with the one published before it. Only
    counts and column types per run reach the driver.
    """
    t = CrawlTables(spark, tables_dir)
    table = VersionedTable(spark, out or output_path(spark, tables_dir, "published"))
    runs = [r["run_id"] for r in t.crawl_runs.where(F.col("state") == SUCCESS).orderBy("started_at", "run_id").select("run_id").collect()]
    unreadable = F.greatest(*(record_part("record", i + 1).isNull() for i in range(len(RECORD_PARTS))))
    bare = F.coalesce(F.size("attributes") <= 0, F.lit(True))
    counted = joined_rows(t).groupBy("run_id").agg(F.count("*").alias("n"), F.count_if(unreadable).alias("records"), F.count_if(bare).alias("details"))
    counts = {r["run_id"]: r for r in counted.collect()}
    rows, profile = profiled(t)
    columns: dict[int, dict] = {run_id: {} for run_id in runs}
    for r in profile.collect():
        if r["run_id"] in columns:
            columns[r["run_id"]][r["column"]] = r

    def numeric(run_id: int) -> dict[str, bool]:
        """Columns of a run that have values, and whether these are all numbers."""
        return {name: r["is_numeric"] for name, r in columns[run_id].items() if r["n_missing"] < counts[run_id]["n"]}

    slugs = lambda run_id: rows.where(F.col("run_id") == run_id).select("slug")
    out_now = published_run(table)
    newest = runs.index(out_now) if out_now in runs else 0
    last, checks = None, []
    for place, run_id in enumerate(runs):
        listed = counts[run_id]["n"] if run_id in counts else 0
        found = {name: (listed, counts[run_id][name] if listed else 0) for name in ("records", "details")}
        found |= {"athletes": (0, 0), "types": (0, 0)}
        if last is not None:
            before, now = numeric(last), numeric(run_id)
            both = before.keys() & now.keys()
            found["athletes"] = (counts[last]["n"], slugs(last).join(slugs(run_id), "slug", "left_anti").count())
            found["types"] = (len(both), sum(before[name] and not now[name] for name in both))
        passed = {name: failed <= (0 if name == "types" else tolerance * checked) for name, (checked, failed) in found.items()}
        passed |= {name: passed[name] and listed > 0 for name in ("records", "details")}
        good = all(passed.values())
        if good:
            last = run_id
            if place >= newest:
                version = table.begin()
                write_run(rows, run_id, [(name, r["type"]) for name, r in columns[run_id].items()], version)
                table.complete(version)
        checks += [(run_id, name, *found[name], passed[name], good) for name in found]
    return spark.createDataFrame(checks, CHECKS)
