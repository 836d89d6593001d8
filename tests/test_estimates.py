"""Approximate reports against exact brute-force answers, and the percent rule exhaustively."""

import itertools
import math

from pagetables.functions.text import percent_two_chars
from pagetables.plans import crawl_jobs
from pagetables.sources.tables import CrawlTables


def test_latency_quantiles_are_values_within_rank_error(spark, data_root):
    folder = str(data_root / "sf0.1")
    t = CrawlTables(spark, folder)
    got = {r.kind: r for r in crawl_jobs.fetch_latency_quantiles(spark, folder).collect()}
    rows = []
    for name, df in (("listing", t.listing_pages), ("detail", t.detail_pages)):
        for r in df.select("fetch_id", "run_id", "status", "elapsed_ms").distinct().collect():
            if r.status == 200 and r.elapsed_ms is not None:
                kind = "watch" if name == "detail" and r.run_id is None else name
                rows.append((kind, r.fetch_id, r.elapsed_ms))
    for kind in got:
        values = sorted(v for k, _, v in {(k, f, v) for k, f, v in rows} if k == kind)
        n = len(values)
        assert got[kind].n == n
        for q, est in ((0.5, got[kind].p50), (0.9, got[kind].p90), (0.99, got[kind].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, f"{kind} p{q}: {est} is not a value of the column"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_heavy_hitters_hold_every_large_url(spark, data_root):
    folder = str(data_root / "sf0.1")
    fetches = {(r.fetch_id, r.url) for r in CrawlTables(spark, folder).detail_pages.select("fetch_id", "url").collect()}
    n = len(fetches)
    counts = {}
    for _, url in fetches:
        counts[url] = counts.get(url, 0) + 1
    got = {r.url: r.est_fetches for r in crawl_jobs.heavy_hitter_urls(spark, folder).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[u] >= 0.005 * n and abs(got[u] - counts[u]) <= 0.001 * n for u in got)


def _python_rule(value):
    try:
        return float(value[0:2]) / 100
    except ValueError:
        return None


def test_percent_rule_matches_python_float_on_all_two_character_heads(spark):
    alphabet = "0123456789.+- e"
    values = ["".join(p) + "%" for p in itertools.product(alphabet, repeat=2)]
    values = [v for v in values if not v[0].isspace()]  # values arrive stripped
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.p, r.s) for r in df.selectExpr("v").select(
        "v", percent_two_chars("v").alias("p"), percent_two_chars("v").cast("string").alias("s")).collect()}
    for v in values:
        expected = _python_rule(v)
        p, s = got[v]
        assert p == expected, v
        if expected is not None:
            assert s == repr(expected), v
