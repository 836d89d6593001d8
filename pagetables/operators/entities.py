"""Entity keys and the roster: slugs, key overrides, keep-last dedup, numbering.

A card's key (its slug) is derived from the cleaned name.  Override rules
rewrite the slug of namesakes whose nickname matches, before duplicates are
removed; then, per run and slug, the card latest in listing order (page, then
position on the page) wins whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions.text import record_part, slugify
from pagetables.operators.common import keep_latest, top_ranked
from pagetables.site import ATHLETE_DIRECTORY, SiteSpec
from pagetables.sources.storage import written

CARD_FIELDS = ["img", "nick_name", "name", "weight_class", "record"]
ROSTER_COLUMNS = ["run_id", "slug", *CARD_FIELDS]
# Pages per numbering bucket when numbering roster rows in listing order.
NUMBERING_BUCKET_PAGES = 64


def distinct_rules(key_overrides: DataFrame) -> DataFrame:
    """Override rules as distinct (slug, nick_name) pairs: several identical rules rewrite a card once.
    """
    return key_overrides.select(
        F.col("slug").alias("rule_slug"), F.col("nick_name").alias("rule_nick_name")
    ).distinct()


def override_keys(cards: DataFrame, key_overrides: DataFrame) -> DataFrame:
    """Add ``base_slug`` (from the name) and ``slug`` (after override rules).

    Where a card's base slug and nickname both equal a rule's exactly, the
    slug becomes ``lower(base_slug + '-' + nick_name)``; spaces in the
    nickname are kept.
    """
    with_base = cards.withColumn("base_slug", slugify("name"))
    rules = distinct_rules(key_overrides)
    joined = with_base.join(
        rules,
        (with_base["base_slug"] == rules["rule_slug"])
        & (with_base["nick_name"] == rules["rule_nick_name"]),
        "left",
    )
    hit = F.col("rule_slug").isNotNull()
    return joined.withColumn(
        "slug",
        F.when(hit, F.lower(F.concat_ws("-", "base_slug", "nick_name"))).otherwise(F.col("base_slug")),
    ).drop("rule_slug", "rule_nick_name")


def dedup_keep_last(cards: DataFrame, keys=("run_id", "slug")) -> DataFrame:
    """Keep, per key, the card with the greatest (page_no, card_pos), whole."""
    return keep_latest(cards, list(keys), ["page_no", "card_pos"])


def roster_from_cards(cards: DataFrame, key_overrides: DataFrame) -> DataFrame:
    """The roster with positions: ROSTER_COLUMNS + page_no, card_pos, listing_fetch_id."""
    keyed = override_keys(cards, key_overrides).drop("base_slug")
    return dedup_keep_last(keyed).select(
        *ROSTER_COLUMNS, "page_no", "card_pos", F.col("fetch_id").alias("listing_fetch_id")
    )


def dense_positions(
    df: DataFrame, group: str, order: list[str], bucket: str, name: str = "row_index"
) -> DataFrame:
    """Number rows 0..n-1 per ``group`` in ``order`` without one task per group.

    Rows are numbered inside buckets of ``(group, bucket)``; each bucket then
    adds the count of all earlier buckets of its group, taken from a small
    table of bucket counts.  ``bucket`` must be non-decreasing in ``order``.
    """
    counts = df.groupBy(group, bucket).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, bucket, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(group, bucket).orderBy(*order)
    numbered = df.withColumn("_local", F.row_number().over(local) - 1)
    return (
        numbered.join(offsets, [group, bucket])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_offset", "_local")
    )


def with_row_index(roster: DataFrame) -> DataFrame:
    """Roster rows with row_index: their number from 0 in listing order per run."""
    bucketed = roster.withColumn("_bucket", F.floor(F.col("page_no") / NUMBERING_BUCKET_PAGES))
    return dense_positions(bucketed, "run_id", ["page_no", "card_pos"], "_bucket").drop("_bucket")


def renumber_rows(roster: DataFrame) -> DataFrame:
    """run_id, slug, row_index: roster rows numbered from 0 in listing order per run."""
    return with_row_index(roster).select("run_id", "slug", "row_index")


def split_record(roster: DataFrame, record_col: str = "record") -> DataFrame:
    """Add integer ``wins``, ``losses`` and ``draws`` read from the record text.

    The record's text before its first space is split on '-'; each of the
    first three parts becomes a long when it is ASCII digits, else null.
    """
    return roster.select(
        "*",
        record_part(record_col, 1).alias("wins"),
        record_part(record_col, 2).alias("losses"),
        record_part(record_col, 3).alias("draws"),
    )


def athlete_records(roster: DataFrame) -> DataFrame:
    """run_id, slug, name, weight_class, wins, losses, draws per roster row."""
    return split_record(roster).select(
        "run_id", "slug", "name", "weight_class", "wins", "losses", "draws"
    )


def athletes_per_division(records: DataFrame) -> DataFrame:
    """Athletes and summed record parts per run and weight class."""
    unreadable = F.col("wins").isNull() | F.col("losses").isNull() | F.col("draws").isNull()
    return records.groupBy("run_id", "weight_class").agg(
        F.count(F.lit(1)).alias("n_athletes"),
        F.coalesce(F.sum("wins"), F.lit(0)).cast("long").alias("total_wins"),
        F.coalesce(F.sum("losses"), F.lit(0)).cast("long").alias("total_losses"),
        F.coalesce(F.sum("draws"), F.lit(0)).cast("long").alias("total_draws"),
        F.count_if(unreadable).alias("n_unreadable"),
    )


def division_leaders(records: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` athletes by wins per weight class, ties at the cut kept.

    ``rank`` is 1 plus the number of athletes of the class with more wins.
    """
    ranked = top_ranked(records.where(F.col("wins").isNotNull()), ["run_id", "weight_class"], "wins", top)
    return ranked.select("run_id", "weight_class", "slug", "name", "wins", "rank")


def dedup_losers(keyed_cards: DataFrame) -> DataFrame:
    """Cards that keep-last deduplication discards, with the winner's position.

    The winners are written first, so that Spark can split the join where very
    many cards have one slug (such as those without a name).
    """
    kept = written(
        dedup_keep_last(keyed_cards).select(
            "run_id",
            "slug",
            F.col("page_no").alias("kept_page_no"),
            F.col("card_pos").alias("kept_card_pos"),
            *[F.col(c).alias(f"kept_{c}") for c in CARD_FIELDS],
        )
    )
    joined = keyed_cards.join(kept, ["run_id", "slug"])
    losers = joined.where(
        (F.col("page_no") != F.col("kept_page_no")) | (F.col("card_pos") != F.col("kept_card_pos"))
    )
    same = F.lit(True)
    for c in CARD_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"kept_{c}"))
    return losers.select(
        "run_id", "page_no", "card_pos", "slug", "kept_page_no", "kept_card_pos", same.alias("same_fields")
    )


def namesake_collisions(keyed_cards: DataFrame) -> DataFrame:
    """Slugs that several different cards of one run map to."""
    tuple_col = F.struct(*CARD_FIELDS)
    grouped = keyed_cards.groupBy("run_id", "slug").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count_distinct(tuple_col).alias("n_distinct"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )
    return grouped.where(F.col("n_distinct") >= 2)


def page_shift_duplicates(keyed_cards: DataFrame) -> DataFrame:
    """Slugs shown on more than one listing page of the same run."""
    grouped = keyed_cards.groupBy("run_id", "slug").agg(
        F.array_sort(F.collect_set("page_no")).alias("pages"),
        F.max("page_no").alias("kept_page"),
    )
    return grouped.where(F.size("pages") >= 2)


def override_hits(cards: DataFrame, key_overrides: DataFrame) -> DataFrame:
    """Per run with cards and per rule: how many cards the rule rewrote.

    Rules with no hit appear with 0, so dead rules surface.  The rule table is
    hand-kept configuration: it is read as a literal list, and
    every run with cards gets one row per rule by exploding that list, so no
    join pairs the two tables.
    """
    rules = key_overrides.select(
        "rule_id",
        F.col("slug").alias("rule_slug"),
        F.col("nick_name").alias("rule_nick_name"),
        F.lower(F.concat_ws("-", "slug", "nick_name")).alias("new_slug"),
    )
    listed = rules.select("rule_id", "new_slug").collect()
    with_base = cards.select("run_id", slugify("name").alias("base_slug"), "nick_name")
    hits = (
        with_base.join(
            rules,
            (F.col("base_slug") == F.col("rule_slug")) & (F.col("nick_name") == F.col("rule_nick_name")),
        )
        .groupBy("run_id", "rule_id")
        .agg(F.count(F.lit(1)).alias("n_hits"))
    )
    rule_list = F.array(
        *[F.struct(F.lit(r["rule_id"]).cast("long").alias("rule_id"), F.lit(r["new_slug"]).alias("new_slug"))
          for r in listed]
    ).cast("array<struct<rule_id:bigint,new_slug:string>>")
    grid = cards.select("run_id").distinct().select("run_id", F.inline(rule_list))
    return grid.join(hits, ["run_id", "rule_id"], "left").select(
        "run_id", "rule_id", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_cards"), "new_slug"
    )


def quarantine_cards(cards: DataFrame) -> DataFrame:
    """Cards whose fields break the roster's expectations, with the problems found."""
    bad_record = (
        record_part("record", 1).isNull()
        | record_part("record", 2).isNull()
        | record_part("record", 3).isNull()
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("name") == "", F.lit("no_name")),
            F.when(bad_record, F.lit("bad_record")),
            F.when(F.col("img") == "", F.lit("no_image")),
            F.when(F.col("weight_class") == "", F.lit("no_weight_class")),
        )
    )
    return (
        cards.select("run_id", "page_no", "card_pos", "name", "record", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def detail_urls(roster: DataFrame, spec: SiteSpec = ATHLETE_DIRECTORY) -> DataFrame:
    """run_id, slug, url: the detail page URL of every roster athlete, unescaped."""
    return roster.select(
        "run_id", "slug", F.concat(F.lit(spec.detail_url_prefix()), F.col("slug")).alias("url")
    )
