"""Nearest neighbours against comparisons of all pairs."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd

from pagetables.operators.ranks import even_blocks
from pagetables.operators.similar import nearest_in_block, similar
from pagetables.plans import profile_jobs


def apart(a, b):
    """Distance of two maps from measure to percentile."""
    names = a.keys() | b.keys()
    return sum(abs(a[n] - b[n]) if n in a and n in b else 1 for n in names) / len(names)


def share_of_nearest(got, points, groups, count=5):
    """Checks every row's distance, position and number; returns the share as near as the true neighbours."""
    rows = defaultdict(list)
    for r in got:
        assert groups[r.slug] == groups[r.similar_slug] and r.slug != r.similar_slug
        assert abs(r.distance - apart(points[r.slug], points[r.similar_slug])) < 1e-9
        rows[r.slug].append((r.position, r.distance, r.similar_slug))
    near = []
    members = defaultdict(list)
    for slug, group in groups.items():
        members[group].append(slug)
    for slug, group in groups.items():
        found = sorted(rows[slug])
        assert [p for p, *_ in found] == list(range(1, min(count, len(members[group]) - 1) + 1))
        assert [f[1:] for f in found] == sorted(f[1:] for f in found)
        if found:
            true = sorted(apart(points[slug], points[other]) for other in members[group] if other != slug)[len(found) - 1]
            near += [distance <= true + 1e-9 for _, distance, _ in found]
    return sum(near) / len(near)


def test_similar_athletes_are_the_nearest(spark, data_root):
    tables = str(data_root / "sf0.01")
    points, groups = defaultdict(dict), {}
    for r in profile_jobs.division_percentiles(spark, tables).collect():
        points[r.slug][r.measure] = r.percentile
        groups[r.slug] = r.weight_class
    assert share_of_nearest(profile_jobs.similar_athletes(spark, tables).collect(), points, groups) == 1


def test_groups_of_many_blocks_find_most_of_the_nearest(spark):
    """Made-up points: one group of many blocks with a third of its rows equal, a pair, and a row alone."""
    values = np.random.default_rng(1).random((1200, 4)).round(3)
    values[::3] = values[0]
    rows = [(f"é{i}", "large", [None if (i + j) % 9 == 0 else float(v) for j, v in enumerate(p)]) for i, p in enumerate(values)]
    rows += [("a", "pair", [0.1, None, None, None]), ("b", "pair", [None, 0.2, None, None]), ("c", "alone", [0.5] * 4)]
    points = {slug: {j: v for j, v in enumerate(p) if v is not None} for slug, _, p in rows}
    df = spark.createDataFrame(rows, "slug string, kind string, point array<double>")
    got = similar(df, "kind", block_rows=150).collect()
    assert share_of_nearest(got, points, {slug: kind for slug, kind, _ in rows}) >= 0.9
    assert similar(df.limit(0), "kind").count() == 0


def test_blocks_are_even_and_in_order(spark):
    rows = [("a", i * 37 % 1001) for i in range(1001)] + [("b", 1)]
    got = even_blocks(spark.createDataFrame(rows, "g string, v long").repartition(7), ["g"], ["v"], 100).collect()
    blocks = defaultdict(list)
    for r in got:
        blocks[r.g, r.block].append(r.v)
    assert len(got) == 1002 and len(blocks) == 12 and all(90 <= len(b) <= 100 for (g, _), b in blocks.items() if g == "a")
    assert all(max(blocks["a", i]) < min(blocks["a", i + 1]) for i in range(10))


def test_a_block_is_compared_a_few_rows_at_a_time():
    """Made-up points, some measures missing; all pairs at once would take 32 MB for each array of distances."""
    values = np.random.default_rng(2).random((2000, 3))
    values[::7, 1] = np.nan
    block = pd.DataFrame({"slug": [f"s{i}" for i in range(2000)], "point": list(values)})
    tracemalloc.start()
    found = nearest_in_block(block, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16e6 and len(found) == 10_000 and (found["slug"] != found["similar_slug"]).all()
