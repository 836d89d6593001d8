"""Physical-plan properties that keep the jobs scalable."""

import re

import pytest

from pagetables.operators.common import top_ranked
from pagetables.operators import extract as X
from pagetables.plans import attribute_jobs as A
from pagetables.plans import crawl_jobs as C
from pagetables.plans import roster_jobs as R
from pagetables.sources.tables import CrawlTables

ENTITY_SCALE = {
    "extract_cards": R.extract_cards,
    "athlete_records": R.athlete_records,
    "athletes_per_division": R.athletes_per_division,
    "renumber_rows": R.renumber_rows,
    "dedup_losers": R.dedup_losers,
    "namesake_collisions": R.namesake_collisions,
    "extract_pairs": A.extract_pairs,
    "merge_attributes": A.merge_attributes,
    "join_on_key": A.join_on_key,
    "label_coverage": A.label_coverage,
    "attribute_change_log": A.attribute_change_log,
    "unchanged_page_skips": A.unchanged_page_skips,
    "top_attribute_values": A.top_attribute_values,
    "fetch_outcomes": C.fetch_outcomes,
    "retry_outcomes": C.retry_outcomes,
    "validate_detail_pages": C.validate_detail_pages,
}


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, data_root):
    folder = str(data_root / "sf0.001")
    return {name: physical(job(spark, folder)) for name, job in ENTITY_SCALE.items()}


@pytest.mark.parametrize("name", sorted(ENTITY_SCALE))
def test_no_row_udfs_no_single_partition_no_bodies_in_exchanges(plans, name):
    plan = plans[name]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line:
            assert "html" not in line
    assert plan.count("MapInArrow") <= 1


def test_scans_prune_columns_and_push_filters(spark, data_root, plans):
    t = CrawlTables(spark, str(data_root / "sf0.001"))
    scan = re.search(r"FileScan parquet[^\n]*", physical(X.extract_cards(t.listing_pages))).group(0)
    assert "EqualTo(status,200)" in scan
    assert "error" not in re.search(r"ReadSchema: struct<[^>]*>", scan).group(0)
    outcome_scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plans["fetch_outcomes"])
    assert outcome_scans and all("html" not in s for s in outcome_scans)


def test_top_k_is_limited_in_each_task(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert "WindowGroupLimit" in physical(R.division_leaders(spark, folder))
    assert "WindowGroupLimit" in physical(A.top_attribute_values(spark, folder))


def test_ties_are_ranked_as_one_score(spark):
    """What is shuffled for the ranks doesn't hold the rows' own columns."""
    rows = spark.createDataFrame([("a", i, 1) for i in range(500)] + [("a", -1, 2), (None, 7, 3)], "g string, id long, n long")
    ranked = top_ranked(rows, ["g"], "n", 2)
    assert not [line for line in physical(ranked).splitlines() if "WindowGroupLimit" in line and "id#" in line]
    assert "Exchange hashpartitioning" in physical(ranked) and "BroadcastHashJoin" in physical(ranked)
    assert sorted((row.id, row["rank"]) for row in ranked.collect()) == [(-1, 1), (0, 2), *((i, 2) for i in range(1, 7)), (7, 1), (7, 2), *((i, 2) for i in range(8, 500))]
    assert top_ranked(rows, ["g"], "n", 1).count() == 2


def test_page_and_run_filters_reach_the_stored_parse(spark, data_root):
    t = CrawlTables(spark, str(data_root / "sf0.001"))
    assert "EqualTo(page_no,0)" in physical(R.page_counts(t))
    assert "EqualTo(run_id," in physical(R.cards(R.latest_listing(t)))
