"""Builders of small made-up crawl tables for tests (all names and pages invented)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pagetables.sources.tables import CRAWL_RUNS, DETAIL_PAGES, KEY_OVERRIDES, LISTING_PAGES

T0 = datetime(2026, 10, 4, 0, 0, tzinfo=timezone.utc)
HOST = "https://www.fightstats.test"
NICK = "field field--name-nickname field--type-string field--label-hidden"
WEIGHT = (
    "field field--name-stats-weight-class field--type-entity-reference "
    "field--label-hidden field__items"
)


def card(name=None, nick=None, weight=None, record=None, img=None, img_attr="src"):
    parts = ['<div class="c-listing-athlete-flipcard__front">']
    if img is not None:
        parts.append(f'<img {img_attr}="{img}" class="image-style-teaser">')
    if nick is not None:
        parts.append(f'<div class="{NICK}">{nick}</div>')
    if name is not None:
        parts.append(f'<span class="c-listing-athlete__name">{name}</span>')
    if weight is not None:
        parts.append(f'<div class="{WEIGHT}"><div class="field__item">{weight}</div></div>')
    if record is not None:
        parts.append(f'<span class="c-listing-athlete__record">{record}</span>')
    parts.append("</div>")
    return "".join(parts)


def listing_html(cards, total="3 Athletes", cut=False):
    head = "<html><body>"
    if total is not None:
        head += f'<div class="althelete-total">{total}</div>'
    body = head + "".join(cards) + "</body></html>"
    return body[: len(body) // 2] if cut else body


def section(container_cls, label_cls, value_cls, containers, tag=("div", "div", "div")):
    ctag, ltag, vtag = tag
    out = []
    for labels, values in containers:
        inner = "".join(f'<{ltag} class="{label_cls}">{x}</{ltag}>' for x in labels)
        inner += "".join(f'<{vtag} class="{value_cls}">{x}</{vtag}>' for x in values)
        out.append(f'<{ctag} class="{container_cls}">{inner}</{ctag}>')
    return "".join(out)


def detail_html(record=(), accuracy=(), stats=(), wins=(), bio=()):
    return (
        "<html><body>"
        + section("c-record__promoted", "c-record__promoted-text", "c-record__promoted-figure", record)
        + section("c-overlap__stats", "c-overlap__stats-text", "c-overlap__stats-value", accuracy,
                  tag=("dl", "dt", "dd"))
        + section("c-stat-compare__group c-stat-compare__group-1", "c-stat-compare__label",
                  "c-stat-compare__number", stats)
        + section("c-stat-3bar__group", "c-stat-3bar__label", "c-stat-3bar__value", wins)
        + section("c-bio__field", "c-bio__label", "c-bio__text", bio)
        + "</body></html>"
    )


def listing_row(fetch_id, run_id, page_no, html, status=200, minutes=0, stored_minutes=None):
    fetched = T0 + timedelta(minutes=minutes)
    stored = fetched + timedelta(minutes=stored_minutes if stored_minutes is not None else 1)
    return (fetch_id, run_id, page_no, f"{HOST}/athletes/all?gender=All&page={page_no}", fetched, stored,
            status, 100, html if status is not None else None, None if status is not None else "timeout")


def detail_row(fetch_id, run_id, slug, html, status=200, minutes=0):
    fetched = T0 + timedelta(minutes=minutes)
    return (fetch_id, run_id, f"{HOST}/athlete/{slug}", fetched, fetched + timedelta(minutes=1),
            status, 100, html, None)


def listing_df(spark, rows):
    return spark.createDataFrame(rows, LISTING_PAGES)


def detail_df(spark, rows):
    return spark.createDataFrame(rows, DETAIL_PAGES)


def runs_df(spark, rows):
    """rows: (run_id, day offset, state)."""
    out = []
    for run_id, day, state in rows:
        start = T0 + timedelta(days=day)
        out.append((run_id, start, start, start + timedelta(hours=2), state, "scheduled", 1, None))
    return spark.createDataFrame(out, CRAWL_RUNS)


def rules_df(spark, rows):
    """rows: (rule_id, slug, nick_name)."""
    return spark.createDataFrame([(r, s, n, T0, None) for r, s, n in rows], KEY_OVERRIDES)


def write_tables(spark, folder, listing=None, detail=None, runs=None, rules=None):
    """Store made-up tables in ``folder`` as a crawl the jobs can read."""
    empty = {"listing_pages": (listing_df, []), "detail_pages": (detail_df, []),
             "crawl_runs": (runs_df, []), "key_overrides": (rules_df, [])}
    given = {"listing_pages": listing, "detail_pages": detail, "crawl_runs": runs, "key_overrides": rules}
    for name, (make, default) in empty.items():
        make(spark, given[name] if given[name] is not None else default).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{folder}/{name}.parquet")
    return str(folder)
