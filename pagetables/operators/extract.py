"""Extraction from stored pages: cards, totals, sections, label/value pairs.

Each page is parsed once, inside an Arrow batch task on the executors
(``mapInArrow``), directly after the scan: the HTML never crosses a shuffle.
The parse returns raw strings in arrays; everything after it (cleaning,
voiding sections, pairing, percentage rules, keep-last merging of labels) is
native Spark expressions over those arrays, so it needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions import html as _html
from pagetables.functions import pagescan as _pagescan
from pagetables.functions.text import (
    clean_text,
    digits_to_long,
    first_token,
    percent_true_value,
    percent_two_chars,
    strip_text,
)
from pagetables.operators.common import distinct_fetches, keep_latest, slug_of_detail_url
from pagetables.site import ATHLETE_DIRECTORY, VALUE_FIRST_TOKEN, VALUE_PERCENT, SiteSpec

# Executors may not have this package installed; ship the parsing code with
# the task instead of importing it there.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(_pagescan)

SECTION_ENTRY = T.StructType(
    [
        T.StructField("section", T.IntegerType()),
        T.StructField("container_pos", T.IntegerType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)


def inline_rows(df: DataFrame, keys: list, array_col: str, present: str) -> DataFrame:
    """One row per struct of ``array_col``, with ``keys``.

    Uses the outer form and drops the empty placeholder rows by ``present``
    (a field that is never null): the plain form makes the optimizer add a
    ``size(array) > 0`` filter that evaluates the whole array expression a
    second time.
    """
    return df.select(*keys, F.inline_outer(array_col)).where(F.col(present).isNotNull())


#: Pages per task when pages are dealt out anew.
PAGES_PER_TASK = 10_000


def spread_pages(pages: DataFrame) -> DataFrame:
    """Deal pages out anew before parsing if some task would parse over twice its core's share of them.

    A scan is split by bytes, but a file's row groups are read whole: a large table of few row
    groups has many partitions, nearly all of them empty. So rows are counted, without their texts.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    counts = pages.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"))
    total, largest = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    if largest * cores > 2 * total:
        return pages.repartition(max(cores, total // PAGES_PER_TASK))
    return pages


def _sel(selector) -> tuple:
    return (selector.tag, selector.cls, selector.regex)


def _keep_fields(df: DataFrame, keep: list[str]) -> list[T.StructField]:
    return [df.schema[name] for name in keep]


# page parsing ---------------------------------------------------------------


def parse_listing_pages(
    pages: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY, keep=None, links: bool = False
) -> DataFrame:
    """Parse listing pages: ``keep`` columns + ``total_text`` + ``cards`` (+ ``links``).

    ``total_text`` is the full text of the first total element (null when the
    page has none).  ``cards`` holds one struct of raw field strings per card,
    in document order.
    """
    keep = list(keep or [c for c in pages.columns if c != "html"])
    fields = tuple((f.name, _sel(f.selector), f.attr) for f in spec.card_fields)
    card_type = T.StructType([T.StructField(f.name, T.StringType()) for f in spec.card_fields])
    out = _keep_fields(pages, keep) + [
        T.StructField("total_text", T.StringType()),
        T.StructField("cards", T.ArrayType(card_type)),
    ]
    if links:
        out.append(T.StructField("links", T.ArrayType(T.StringType())))
    total_sel, card_sel = _sel(spec.total), _sel(spec.card)
    scan = _pagescan.scan_listing_batches

    def run(batches):
        return scan(batches, keep, total_sel, card_sel, fields, links)

    cols = keep + ["html"] + (["url"] if links and "url" not in keep else [])
    return spread_pages(pages.select(*cols)).mapInArrow(run, T.StructType(out))


def parse_detail_pages(
    pages: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY, keep=None, links: bool = False
) -> DataFrame:
    """Parse detail pages: ``keep`` columns + ``sections`` (+ ``links``).

    ``sections`` holds one entry per section container, in section order and
    then document order: section number, container position, label texts and
    value texts (unstripped).
    """
    keep = list(keep or [c for c in pages.columns if c != "html"])
    sections = tuple((_sel(s.container), _sel(s.label), _sel(s.value)) for s in spec.sections)
    out = _keep_fields(pages, keep) + [T.StructField("sections", T.ArrayType(SECTION_ENTRY))]
    if links:
        out.append(T.StructField("links", T.ArrayType(T.StringType())))
    scan = _pagescan.scan_detail_batches

    def run(batches):
        return scan(batches, keep, sections, links)

    cols = keep + ["html"] + (["url"] if links and "url" not in keep else [])
    return spread_pages(pages.select(*cols)).mapInArrow(run, T.StructType(out))


def parse_links(pages: DataFrame, keep) -> DataFrame:
    """Every ``a`` href of each page, resolved against its url: ``keep`` + ``links``."""
    keep = list(keep)
    out = _keep_fields(pages, keep) + [T.StructField("links", T.ArrayType(T.StringType()))]
    scan = _pagescan.scan_link_batches

    def run(batches):
        return scan(batches, keep)

    cols = keep + ["html"] + (["url"] if "url" not in keep else [])
    return spread_pages(pages.select(*cols)).mapInArrow(run, T.StructType(out))


# listing pages --------------------------------------------------------------


def listing_run_pages(listing_pages: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """The page each run keeps per page number: its latest status-200 fetch.

    Output: run_id, page_no, fetch_id, fetched_at, total_text, cards.  Stored
    copies of a fetch collapse into one.
    """
    ok = listing_pages.where(F.col("status") == 200).select(
        "fetch_id", "run_id", "page_no", "fetched_at", "html"
    )
    parsed = parse_listing_pages(ok, spec, keep=["fetch_id", "run_id", "page_no", "fetched_at"])
    return keep_latest(parsed, ["run_id", "page_no"], ["fetched_at", "fetch_id"])


def cards_of_pages(run_pages: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """One row per card of the given pages, fields cleaned where the spec says."""
    exploded = run_pages.select(
        "run_id", "page_no", "fetch_id", F.posexplode("cards").alias("card_pos", "card")
    )
    fields = []
    for f in spec.card_fields:
        value = F.col("card")[f.name]
        fields.append((clean_text(value) if f.clean else value).alias(f.name))
    return exploded.select(
        "run_id", "page_no", F.col("card_pos").cast("int").alias("card_pos"), "fetch_id", *fields
    )


def extract_cards(listing_pages: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """The athlete cards of every run page, one row per card in page order.

    Output: run_id, page_no, card_pos, fetch_id and the card fields (img,
    nick_name, name, weight_class, record for the athlete directory).
    """
    return cards_of_pages(listing_run_pages(listing_pages, spec), spec)


def listing_totals(run_pages: DataFrame) -> DataFrame:
    """The advertised total of every run page, raw and as a number, with its card count."""
    return run_pages.select(
        "run_id",
        "page_no",
        F.col("total_text").alias("raw_text"),
        digits_to_long(first_token("total_text")).alias("total"),
        F.size("cards").cast("long").alias("n_cards"),
    )


# detail pages ---------------------------------------------------------------


def detail_page_sections(detail_pages: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Every distinct status-200 detail fetch with its parsed section containers.

    Output: fetch_id, run_id, url, fetched_at, slug, sections.  One row per
    fetch; stored copies collapse into one.
    """
    ok = detail_pages.where(F.col("status") == 200).select(
        "fetch_id", "run_id", "url", "fetched_at", "html"
    )
    parsed = parse_detail_pages(ok, spec, keep=["fetch_id", "run_id", "url", "fetched_at"])
    marker = spec.detail_path
    return distinct_fetches(parsed).withColumn("slug", slug_of_detail_url(F.col("url"), marker))


def extract_sections(page_sections: DataFrame) -> DataFrame:
    """One row per fetch, section and container with raw label and value texts."""
    return inline_rows(page_sections, ["fetch_id"], "sections", "section")


def _knowing_void_sections(result: Callable[[Column], Column]) -> Column:
    """``result`` of a page's void sections, those with a label-less container; they are found once per page."""
    unlabelled = F.filter("sections", lambda e: F.size(e["labels"]) == 0)
    # An array of one element, as this is how an expression names a value that it uses often.
    return F.get(F.transform(F.array(F.transform(unlabelled, lambda e: e["section"])), result), 0)


def indices(n: Column) -> Column:
    """The array 0, 1, ..., n - 1; empty when n is 0 (``sequence`` would count down)."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _positional_pairs(entry: Column) -> Column:
    """The i-th label with the i-th value of a container, up to the shorter list."""
    n = F.least(F.size(entry["labels"]), F.size(entry["values"]))
    return F.transform(
        indices(n),
        lambda i: F.struct(
            entry["section"].alias("section"),
            entry["container_pos"].alias("container_pos"),
            i.alias("pair_pos"),
            strip_text(F.get(entry["labels"], i)).alias("label"),
            strip_text(F.get(entry["values"], i)).alias("value"),
        ),
    )


def _pair_candidates(void_sections: bool) -> Column:
    """All positional pairs of a page, in precedence order, without those of voided sections."""
    entries = F.col("sections")
    usable = _knowing_void_sections(lambda void: F.filter(entries, lambda e: ~F.array_contains(void, e["section"]))) if void_sections else entries
    nonempty = F.filter(usable, lambda e: F.size(e["labels"]) > 0)
    return F.flatten(F.transform(nonempty, _positional_pairs))


def _apply_value_rules(pair: Column, spec: SiteSpec, percent: Callable[[Column], Column]) -> Column:
    """The pair's value under its section's rule; null when a percentage can't be read."""
    value = pair["value"]
    rules = {i: s.value_rule for i, s in enumerate(spec.sections)}
    result = value
    for number, rule in rules.items():
        if rule == VALUE_PERCENT:
            result = F.when(
                (pair["section"] == number) & F.contains(value, F.lit("%")),
                percent(value).cast("string"),
            ).otherwise(result)
        elif rule == VALUE_FIRST_TOKEN:
            result = F.when(pair["section"] == number, first_token(value)).otherwise(result)
    return result


def page_pairs(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY, mended: bool = False) -> DataFrame:
    """Page rows with ``pairs``: the kept label/value pairs in precedence order.

    ``mended`` leaves the site's reading rules for true ones: percentages are
    read whole, unreadable ones stay as null, and a container without labels
    loses only itself instead of its section.
    """
    candidates = _pair_candidates(void_sections=not mended)
    percent = percent_true_value if mended else percent_two_chars
    ruled = F.transform(
        candidates,
        lambda p: F.struct(
            p["section"].alias("section"),
            p["container_pos"].alias("container_pos"),
            p["pair_pos"].alias("pair_pos"),
            p["label"].alias("label"),
            _apply_value_rules(p, spec, percent).alias("value"),
        ),
    )
    kept = F.filter(ruled, lambda p: (p["label"] != "") & (F.lit(mended) | p["value"].isNotNull()))
    return page_sections.withColumn("pairs", kept)


def extract_pairs(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """One row per kept pair: fetch_id, section, container_pos, pair_pos, label, value."""
    return inline_rows(page_pairs(page_sections, spec), ["fetch_id"], "pairs", "label")


def _last_per_label(pairs: Column) -> Column:
    """Keep the last pair of each label; pairs are already in precedence order."""
    backwards = F.reverse(F.transform(pairs, lambda p: p["label"]))
    # An array of one element, as this is how an expression names a value that it uses often.
    last = lambda labels: F.filter(pairs, lambda p, i: F.array_position(labels, p["label"]) == F.size(labels) - i)
    return F.get(F.transform(F.array(backwards), last), 0)


def page_attributes(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Page rows with ``attributes``: one (label, value) per label, later sections winning.

    The merge happens inside each page's row, so it needs no shuffle.
    """
    merged = _last_per_label(F.col("pairs"))
    attrs = F.transform(
        merged, lambda p: F.struct(p["label"].alias("label"), p["value"].alias("value"))
    )
    return page_pairs(page_sections, spec).withColumn("attributes", attrs).drop("pairs")


def yielding_pages(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """The pages that yield at least one attribute.

    Whether a page has pairs tells it; a filter on the merged ``attributes`` would pair the page again for each label.
    """
    return page_pairs(page_sections, spec).where(F.size("pairs") > 0).drop("pairs")


def merge_attributes(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """One row per fetch and label: fetch_id, run_id, slug, label, value."""
    return inline_rows(
        page_attributes(page_sections, spec), ["fetch_id", "run_id", "slug"], "attributes", "label"
    )


def section_containers(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Per fetch and section number: containers, labels, values, and voiding."""
    entries = F.col("sections")
    numbers = F.sequence(F.lit(0), F.lit(len(spec.sections) - 1))

    def summary(s):
        mine = F.filter(entries, lambda e: e["section"] == s)
        return F.struct(
            s.alias("section"),
            F.size(mine).cast("long").alias("n_containers"),
            F.aggregate(mine, F.lit(0).cast("long"), lambda acc, e: acc + F.size(e["labels"])).alias(
                "n_labels"
            ),
            F.aggregate(mine, F.lit(0).cast("long"), lambda acc, e: acc + F.size(e["values"])).alias(
                "n_values"
            ),
            F.exists(mine, lambda e: F.size(e["labels"]) == 0).alias("voided"),
        )

    return page_sections.select("fetch_id", F.transform(numbers, summary).alias("_s")).select(
        "fetch_id", F.inline("_s")
    )


def dropped_pairs(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Every label or value that yields no kept pair, with the reason.

    Reasons: ``voided_section`` (each label of a section voided by a
    label-less container), ``no_value`` (a label past the container's last
    value), ``no_label`` (a value past its last label), ``empty_label`` (a
    pair whose stripped label is empty) and ``bad_percent`` (a percentage
    whose two leading characters are not a number).
    """
    entries = F.col("sections")
    percent_sections = [i for i, s in enumerate(spec.sections) if s.value_rule == VALUE_PERCENT]

    def rows_of(e, void):
        voided = F.array_contains(void, e["section"])
        nl, nv = F.size(e["labels"]), F.size(e["values"])
        label_rows = F.transform(
            e["labels"],
            lambda lab, i: F.struct(
                e["section"].alias("section"),
                e["container_pos"].alias("container_pos"),
                i.alias("pos"),
                F.when(voided, F.lit("voided_section"))
                .when(i >= nv, F.lit("no_value"))
                .when(_is_bad_percent(e, i, percent_sections), F.lit("bad_percent"))
                .when(strip_text(lab) == "", F.lit("empty_label"))
                .alias("reason"),
                lab.alias("label"),
                F.get(e["values"], i).alias("value"),
            ),
        )
        value_rows = F.transform(
            e["values"],
            lambda val, j: F.struct(
                e["section"].alias("section"),
                e["container_pos"].alias("container_pos"),
                j.alias("pos"),
                F.when(j >= nl, F.lit("no_label")).alias("reason"),
                F.lit(None).cast("string").alias("label"),
                val.alias("value"),
            ),
        )
        return F.concat(label_rows, value_rows)

    everything = _knowing_void_sections(lambda void: F.flatten(F.transform(entries, lambda e: rows_of(e, void))))
    flagged = page_sections.select(
        "fetch_id", F.filter(everything, lambda r: r["reason"].isNotNull()).alias("_rows")
    )
    rows = inline_rows(flagged, ["fetch_id"], "_rows", "reason")
    return rows.withColumns({side: strip_text(side) for side in ("label", "value")})


def _is_bad_percent(entry: Column, i: Column, percent_sections: list[int]) -> Column:
    if not percent_sections:
        return F.lit(False)
    value = strip_text(F.get(entry["values"], i))
    return (
        entry["section"].isin(*percent_sections)
        & F.contains(value, F.lit("%"))
        & percent_two_chars(value).isNull()
    )


def percent_audit(page_sections: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """Percentages as the two-character rule reads them next to their true values."""
    percent_sections = [i for i, s in enumerate(spec.sections) if s.value_rule == VALUE_PERCENT]
    entries = F.col("sections")
    in_scope = F.filter(
        entries, lambda e: e["section"].isin(*percent_sections) & (F.size(e["labels"]) > 0)
    )
    pairs = F.flatten(F.transform(in_scope, _positional_pairs))
    with_voiding = _knowing_void_sections(
        lambda void: F.transform(
            pairs,
            lambda p: F.struct(
                p["container_pos"].alias("container_pos"),
                p["pair_pos"].alias("pair_pos"),
                p["label"].alias("label"),
                p["value"].alias("raw"),
                F.when(
                    ~F.array_contains(void, p["section"]) & (p["label"] != ""),
                    percent_two_chars(p["value"]),
                ).alias("rule_value"),
            ),
        )
    )
    audited = page_sections.select(
        "fetch_id", F.filter(with_voiding, lambda p: F.contains(p["raw"], F.lit("%"))).alias("_rows")
    )
    rows = inline_rows(audited, ["fetch_id"], "_rows", "raw")
    true_value = percent_true_value(F.col("raw"))
    return rows.select(
        "fetch_id",
        "container_pos",
        "pair_pos",
        "label",
        "raw",
        "rule_value",
        true_value.alias("true_value"),
        (F.col("rule_value").isNull() | ~F.col("rule_value").eqNullSafe(true_value)).alias("differs"),
    )
