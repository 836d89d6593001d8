"""Run-level helpers over the refresh-run log (``crawl_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "success"


def latest_successful_run(crawl_runs: DataFrame) -> DataFrame:
    """A one-row table: the ``run_id`` of the successful run that started last."""
    return (
        crawl_runs.where(F.col("state") == SUCCESS)
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
        .where(F.col("run_id").isNotNull())
    )


def run_order(crawl_runs: DataFrame, only_success: bool = False) -> DataFrame:
    """run_id, started_at, state and each run's predecessor in start order.

    ``prev_run_id`` is the previous run by ``started_at`` (among successful
    runs when ``only_success``).  The run log holds one row per scheduled or
    manual refresh, a few a week, so ordering it in one window is cheap.
    """
    runs = crawl_runs
    if only_success:
        runs = runs.where(F.col("state") == SUCCESS)
    w = Window.orderBy("started_at", "run_id")
    return runs.select(
        "run_id",
        "started_at",
        "state",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.row_number().over(w).alias("run_seq"),
    )
