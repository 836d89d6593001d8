"""History jobs against brute-force Python over the roster and the run log."""

import pytest

from pagetables.operators import entities as E
from pagetables.plans import history_jobs as H
from pagetables.plans.roster_jobs import roster
from pagetables.sources.tables import CrawlTables

FIELDS = E.CARD_FIELDS


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = str((data_root / "odd").resolve())
    t = CrawlTables(spark, folder)
    runs = {r.run_id: (r.started_at, r.state) for r in t.crawl_runs.collect()}
    rows = [r.asDict() for r in roster(t).select(*E.ROSTER_COLUMNS).collect() if r.run_id in runs]
    return folder, runs, rows


def by_slug(rows, runs):
    out = {}
    for r in sorted(rows, key=lambda r: (runs[r["run_id"]][0], r["run_id"])):
        out.setdefault(r["slug"], []).append(r)
    return out


def test_roster_upsert(spark, odd):
    folder, runs, rows = odd
    expected = {s: (tuple(rs[-1][f] for f in FIELDS), rs[0]["run_id"], rs[-1]["run_id"])
                for s, rs in by_slug(rows, runs).items()}
    got = {r.slug: (tuple(r[f] for f in FIELDS), r.first_run_id, r.last_run_id)
           for r in H.roster_upsert(spark, folder).collect()}
    assert got == expected
    # Re-applying the same runs changes nothing.
    again = {r.slug: (tuple(r[f] for f in FIELDS), r.first_run_id, r.last_run_id)
             for r in H.roster_upsert(spark, folder).collect()}
    assert again == expected


def test_roster_history(spark, odd):
    folder, runs, rows = odd
    expected = set()
    for slug, rs in by_slug(rows, runs).items():
        versions = []
        for r in rs:
            fields = tuple(r[f] for f in FIELDS)
            if not versions or versions[-1][0] != fields:
                versions.append([fields, r["run_id"], r["run_id"]])
            else:
                versions[-1][2] = r["run_id"]
        for i, (fields, first, last) in enumerate(versions, start=1):
            expected.add((slug, i, first, last, i == len(versions), fields))
    got = {(r.slug, r.version, r.valid_from_run, r.valid_to_run, r.is_current, tuple(r[f] for f in FIELDS))
           for r in H.roster_history(spark, folder).collect()}
    assert got == expected


def test_roster_diff(spark, odd):
    folder, runs, rows = odd
    ok = sorted((v[0], k) for k, v in runs.items() if v[1] == "success")
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], {})[r["slug"]] = r
    labels = dict(zip(FIELDS, ["img", "nick-name", "name", "weight-class", "record"]))
    expected = set()
    for (_, prev), (_, cur) in zip(ok, ok[1:]):
        a, b = by_run.get(prev, {}), by_run.get(cur, {})
        for slug in set(a) | set(b):
            if slug not in a:
                expected.add((cur, prev, slug, "added", ()))
            elif slug not in b:
                expected.add((cur, prev, slug, "removed", ()))
            else:
                diff = tuple(labels[f] for f in FIELDS if a[slug][f] != b[slug][f])
                if diff:
                    expected.add((cur, prev, slug, "changed", diff))
    got = {(r.run_id, r.prev_run_id, r.slug, r.change, tuple(r.changed_fields))
           for r in H.roster_diff(spark, folder).collect()}
    assert got == expected


def test_new_and_stale_athletes(spark, odd):
    folder, runs, rows = odd
    slugs = by_slug(rows, runs)
    assert {(r.slug, r.first_run_id, r.name) for r in H.new_athletes(spark, folder).collect()} == {
        (s, rs[0]["run_id"], rs[0]["name"]) for s, rs in slugs.items()}
    ok_rows = [r for r in rows if runs[r["run_id"]][1] == "success"]
    latest = max((v[0], k) for k, v in runs.items() if v[1] == "success")[1]
    in_latest = {r["slug"] for r in ok_rows if r["run_id"] == latest}
    expected = {(s, rs[-1]["run_id"], rs[-1]["name"]) for s, rs in by_slug(ok_rows, runs).items() if s not in in_latest}
    assert {(r.slug, r.last_seen_run, r.name) for r in H.stale_athletes(spark, folder).collect()} == expected


def test_record_changes(spark, odd):
    folder, runs, rows = odd
    ok_rows = [r for r in rows if runs[r["run_id"]][1] == "success"]
    parts = {}
    for r in ok_rows:
        head = r["record"].split(" ")[0].split("-")
        vals = [int(head[i]) if i < len(head) and head[i].isascii() and head[i].isdigit() else None for i in range(3)]
        parts[(r["run_id"], r["slug"])] = vals
    expected = set()
    for slug, rs in by_slug(ok_rows, runs).items():
        for prev, cur in zip(rs, rs[1:]):
            a, b = parts[(prev["run_id"], slug)], parts[(cur["run_id"], slug)]
            if None not in a and None not in b and a != b:
                expected.add((cur["run_id"], prev["run_id"], slug, b[0] - a[0], b[1] - a[1], b[2] - a[2]))
    got = {(r.run_id, r.prev_run_id, r.slug, r.delta_wins, r.delta_losses, r.delta_draws)
           for r in H.record_changes(spark, folder).collect()}
    assert got == expected


def test_weight_class_moves(spark, odd):
    folder, runs, rows = odd
    ok = sorted((v[0], k) for k, v in runs.items() if v[1] == "success")
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], {})[r["slug"]] = r["weight_class"]
    expected = set()
    for (_, prev), (_, cur) in zip(ok, ok[1:]):
        for slug, wc in by_run.get(cur, {}).items():
            old = by_run.get(prev, {}).get(slug)
            if old is not None and old != wc:
                expected.add((cur, prev, slug, old, wc))
    got = {(r.run_id, r.prev_run_id, r.slug, r.old_weight_class, r.new_weight_class)
           for r in H.weight_class_moves(spark, folder).collect()}
    assert got == expected
