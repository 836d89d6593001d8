"""Attribute records: page lookup, joins, coverage, column naming and widening.

``page_attributes`` (in ``extract``) gives each detail fetch an array of
(label, value) with one entry per label.  The operators here attach those
records to roster athletes, name their columns and widen them.  Widening
needs the label list, which is schema metadata: it is the only thing these
operators bring to the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.operators.common import distinct_fetches, top_ranked
from pagetables.operators.entities import dense_positions
from pagetables.operators.extract import inline_rows
from pagetables.site import ATHLETE_DIRECTORY, SiteSpec
from pagetables.sources.storage import checkpointed

# Microseconds per numbering bucket of fetch time.
HOUR_MICROS = 3_600_000_000


def fetch_meta(pages: DataFrame) -> DataFrame:
    """Distinct fetches without their bodies: fetch_id, run_id, url, fetched_at, status."""
    return distinct_fetches(pages.select("fetch_id", "run_id", "url", "fetched_at", "status"))


def lookup_pages(urls: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Attach to each (run_id, slug, url) its run detail page, or nulls.

    Attempts are the run's fetches of exactly that url; the run detail page
    is the latest status-200 attempt.  Watch-crawl fetches (no run) never
    match.
    """
    attempts = (
        fetch_meta(detail_pages)
        .where(F.col("run_id").isNotNull())
        .groupBy("run_id", "url")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.when(F.col("status") == 200, F.struct("fetched_at", "fetch_id"))).alias("_ok"),
        )
    )
    return urls.join(attempts, ["run_id", "url"], "left").select(
        "run_id",
        "slug",
        "url",
        F.col("_ok.fetch_id").alias("fetch_id"),
        F.col("_ok.fetched_at").alias("fetched_at"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
    )


def roster_attributes(lookup: DataFrame, attributes: DataFrame) -> DataFrame:
    """Roster rows with the ``attributes`` array of their run detail page (null if none)."""
    pages = attributes.select("run_id", "fetch_id", "attributes")
    without = lookup.where(F.col("fetch_id").isNull())  # kept out of the join: they would all meet in one task
    found = lookup.where(F.col("fetch_id").isNotNull()).join(pages, ["run_id", "fetch_id"], "left")
    return found.unionByName(without, allowMissingColumns=True)


def join_on_key(roster: DataFrame, lookup: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per roster athlete with a run detail page and per merged label."""
    with_page = roster.select("run_id", "slug", "name", "weight_class").join(
        lookup.where(F.col("fetch_id").isNotNull()).select("run_id", "slug", "fetch_id"),
        ["run_id", "slug"],
    )
    return with_page.join(merged.select("fetch_id", "label", "value"), "fetch_id").select(
        "run_id", "slug", "label", "name", "weight_class", "value"
    )


def label_coverage(roster: DataFrame, lookup: DataFrame, merged: DataFrame) -> DataFrame:
    """Per run and label: roster athletes whose run detail page has it, and their share."""
    sizes = roster.groupBy("run_id").agg(F.count(F.lit(1)).alias("_roster"))
    hits = (
        lookup.where(F.col("fetch_id").isNotNull())
        .select("run_id", "fetch_id")
        .join(merged.select("fetch_id", "label"), "fetch_id")
        .groupBy("run_id", "label")
        .agg(F.count(F.lit(1)).alias("n_athletes"))
    )
    return hits.join(sizes, "run_id").select(
        "run_id", "label", "n_athletes", (F.col("n_athletes") / F.col("_roster")).alias("share")
    )


def label_drift(merged: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per label: first and last run (by start) showing it, runs and pages counted."""
    runs = crawl_runs.select("run_id", "started_at")
    per_run = (
        merged.where(F.col("run_id").isNotNull())
        .groupBy("label", "run_id")
        .agg(F.count(F.lit(1)).alias("_pages"))
        .join(runs, "run_id")
    )
    return per_run.groupBy("label").agg(
        F.min_by("run_id", F.struct("started_at", "run_id")).alias("first_run_id"),
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("last_run_id"),
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("_pages").cast("long").alias("n_pages"),
    )


# column names ----------------------------------------------------------------


def normalized_base(label):
    """Lower-case; space -> '-'; drop '.'; '/' -> '-'."""
    c = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(F.translate(F.lower(c), " /", "--"), "[.]", "")


def column_base(label, spec: SiteSpec = ATHLETE_DIRECTORY):
    """A label's normalised base under the site's renames: its column name, unless that clashes."""
    return renamed_base(normalized_base(label), spec)


def renamed_base(base, spec: SiteSpec = ATHLETE_DIRECTORY):
    """A normalised base under the site's renames; it is used often, so it should be at hand rather than computed."""
    return F.coalesce(*(F.when(base == old, F.lit(new)) for old, new in spec.column_renames), base)


def assign_column_names(labels_with_base: list[tuple[str, str]], reserved, renames) -> dict:
    """Give each label a unique column name.

    Labels are taken in ascending code-point order; each takes its base name
    if free, else base-2, base-3 and so on.  Reserved names are taken first.
    ``renames`` maps a base name to the name used instead.
    """
    taken = set(reserved)
    out = {}
    for label, base in sorted(labels_with_base):
        base = renames.get(base, base)
        name, k = base, 1
        while name in taken:
            k += 1
            name = f"{base}-{k}"
        taken.add(name)
        out[label] = name
    return out


def normalize_columns(merged: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """label, column, n_pages: a unique normalised column name for every label."""
    per_label = merged.groupBy("label").agg(F.count_distinct("fetch_id").alias("n_pages"))
    renames = dict(spec.column_renames)

    def name_columns(group: pd.DataFrame) -> pd.DataFrame:
        names = assign_column_names(list(zip(group["label"], group["base"])), spec.roster_columns, renames)
        return pd.DataFrame({"label": group["label"], "column": group["label"].map(names), "n_pages": group["n_pages"]})

    # Names clash only if they are equal but for trailing numbers, so each such group is named on its own.
    return (
        per_label.select("label", normalized_base("label").alias("base"), "n_pages", F.regexp_replace(column_base("label", spec), r"(-[0-9]+)+\z", "").alias("stem"))
        .groupBy("stem")
        .applyInPandas(name_columns, "label string, column string, n_pages long")
    )


def pivot_attributes(attributes: DataFrame, columns: list[tuple[str, str]], keys) -> DataFrame:
    """Widen page attribute arrays: ``keys`` + one column per (label, column name).

    Each page's array becomes a map and every output column is one lookup in
    it, so widening is a projection: no shuffle, any number of pages.
    """
    as_map = F.map_from_entries(F.col("attributes"))
    cols = [F.try_element_at(as_map, F.lit(label)).alias(name) for label, name in columns]
    return attributes.select(*keys, *cols)


def attribute_columns(attributes: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> list[tuple[str, str]]:
    """(label, column) for every label of the given page attributes, in column order."""
    # A name doesn't depend on how many pages have the label, so one row of each is enough.
    labels = attributes.select(F.explode("attributes.label").alias("label")).distinct()
    mapping = normalize_columns(labels.withColumn("fetch_id", F.lit(0)), spec).select("label", "column").collect()
    return sorted(((r["label"], r["column"]) for r in mapping), key=lambda lc: lc[1])


# changes over time --------------------------------------------------------------


def number_fetches(pages: DataFrame, group: str = "url") -> DataFrame:
    """Add ``seq``: 0, 1, ... per ``group`` in (fetched_at, fetch_id) order.

    Numbering runs in buckets of one hour of fetch time, so a url fetched
    very often (a watch crawl) is spread over many tasks; the table of bucket
    offsets has at most one row per url and hour.
    """
    hour = F.floor(F.unix_micros(F.col("fetched_at")) / F.lit(HOUR_MICROS))
    bucketed = pages.withColumn("_hour", hour)
    return dense_positions(bucketed, group, ["fetched_at", "fetch_id"], "_hour", name="seq").drop("_hour")


def with_previous(numbered: DataFrame, group: str, carry: list[str]) -> DataFrame:
    """Join each numbered row to the row before it in its group (``prev_`` columns).

    An equi-join on (group, seq) instead of a window: every key is unique, so
    no group is ever handled by one task.
    """
    prev = numbered.select(
        group,
        (F.col("seq") + 1).alias("seq"),
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    return numbered.join(prev, [group, "seq"], "left")


def attribute_change_log(attributes: DataFrame) -> DataFrame:
    """Every label whose value changed between consecutive good fetches of a url."""
    pages = attributes.select(
        "url", "slug", "fetch_id", "fetched_at", F.map_from_entries("attributes").alias("attrs")
    )
    paired = with_previous(number_fetches(pages), "url", ["fetch_id", "attrs"]).where(
        F.col("prev_fetch_id").isNotNull()
    )
    labels = F.array_distinct(F.concat(F.map_keys("attrs"), F.map_keys("prev_attrs")))
    changes = F.filter(
        F.transform(
            labels,
            lambda lab: F.struct(
                lab.alias("label"),
                F.try_element_at(F.col("prev_attrs"), lab).alias("old_value"),
                F.try_element_at(F.col("attrs"), lab).alias("new_value"),
                F.map_contains_key(F.col("prev_attrs"), lab).alias("_in_old"),
                F.map_contains_key(F.col("attrs"), lab).alias("_in_new"),
            ),
        ),
        lambda c: (c["_in_old"] != c["_in_new"]) | ~c["old_value"].eqNullSafe(c["new_value"]),
    )
    flagged = paired.select("slug", "fetch_id", "fetched_at", "prev_fetch_id", changes.alias("_c"))
    return inline_rows(
        flagged, ["slug", "fetch_id", "fetched_at", "prev_fetch_id"], "_c", "label"
    ).select("slug", "fetch_id", "fetched_at", "prev_fetch_id", "label", "old_value", "new_value")


def attribute_history(pages: DataFrame) -> DataFrame:
    """Versions of every label's value per slug, with the times between which each held.

    pages has slug, fetch_id, fetched_at and attributes of the fetches that count. A version
    starts at a fetch whose predecessor lacks the label or has another value, and ends before the
    next fetch that does. Fetches meet their neighbours by number, so a page that is fetched all
    the time is spread over many tasks; only starts and ends are ranked.
    """
    numbered = checkpointed(
        number_fetches(pages.select("slug", "fetch_id", "fetched_at", F.map_from_entries("attributes").alias("attrs")), "slug")
    )
    following = numbered.select(
        "slug", (F.col("seq") - 1).alias("seq"), F.col("attrs").alias("next_attrs"), F.col("fetched_at").alias("next_at")
    )
    paired = with_previous(numbered, "slug", ["attrs"]).join(following, ["slug", "seq"], "left")

    def turns(beside: str, kept: list) -> DataFrame:
        differs = lambda label, value: ~F.coalesce(F.try_element_at(F.col(beside), label) == value, F.lit(False))
        rows = paired.select("slug", "seq", *kept, F.explode(F.map_filter("attrs", differs)).alias("label", "value"))
        order = Window.partitionBy("slug", "label").orderBy("seq")
        return rows.withColumn("version", F.row_number().over(order)).drop("seq")

    starts = turns("prev_attrs", [F.col("fetched_at").alias("valid_from")])
    ends = turns("next_attrs", [F.col("next_at").alias("valid_to")]).drop("value")
    return starts.join(ends, ["slug", "label", "version"]).select("slug", "label", "version", "value", "valid_from", "valid_to")


def unchanged_page_skips(detail_pages: DataFrame) -> DataFrame:
    """Per url: good fetches, and how many repeat the previous good fetch's body.

    Bodies are compared by SHA-256 digest and length, so the bodies
    themselves never cross a shuffle.
    """
    ok = distinct_fetches(
        detail_pages.where(F.col("status") == 200).select(
            "fetch_id",
            "url",
            "fetched_at",
            F.sha2(F.col("html"), 256).alias("digest"),
            F.length("html").alias("size"),
        )
    )
    paired = with_previous(number_fetches(checkpointed(ok)), "url", ["digest", "size"])
    same = (F.col("digest") == F.col("prev_digest")) & (F.col("size") == F.col("prev_size"))
    return paired.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_ok"), F.count_if(F.coalesce(same, F.lit(False))).alias("n_unchanged")
    )


def top_attribute_values(current: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most common values per label across slugs, ties at the cut kept."""
    counts = current.groupBy("label", "value").agg(F.count_distinct("slug").alias("n_athletes"))
    return top_ranked(counts, ["label"], "n_athletes", top)
