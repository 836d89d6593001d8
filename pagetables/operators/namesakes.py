"""Override rules that would keep namesakes apart, proposed from the cards that share a slug."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.common import keep_latest
from pagetables.sources.storage import written


def propose_overrides(keyed_cards: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """One row per athlete whom deduplication drops because another has the same slug.

    Cards of one run and slug with different pictures are namesakes; the last such run of a slug
    counts. There the last card keeps the slug, and every other picture gets a rule from the
    nickname of its own last card. A rule is ``usable`` if it tells the two apart and its new slug
    is free: no card of any run has it, and no other row proposes it. ``keyed_cards`` holds each
    card's slug before (``base_slug``) and after the present rules, which rewrite no card here again.
    """
    cards = written(keyed_cards.select("run_id", "page_no", "card_pos", "base_slug", "slug", "img", "name", "nick_name"))
    runs = crawl_runs.select("run_id", "started_at")
    open_cards = cards.where("slug = base_slug and slug != '' and img != ''").drop("base_slug").join(runs, "run_id")
    last = written(keep_latest(open_cards, ["run_id", "slug", "img"], ["page_no", "card_pos"]))
    position = F.struct("page_no", "card_pos")
    shared = last.groupBy("slug", "run_id", "started_at").agg(
        F.max_by(F.struct("img", "nick_name"), position).alias("keeper"), (F.min("img") != F.max("img")).alias("several")
    )
    latest = shared.where("several").groupBy("slug").agg(F.max_by(F.struct("run_id", "keeper"), F.struct("started_at", "run_id")).alias("in"))
    latest = written(latest.select("slug", "in.run_id", "in.keeper"))
    new_slug = F.when(F.col("nick_name") != "", F.lower(F.concat_ws("-", "slug", "nick_name")))
    rules = written(last.join(latest, ["slug", "run_id"]).where("img != keeper.img").withColumn("new_slug", new_slug))
    proposed = rules.where("new_slug is not null").groupBy("new_slug").agg(F.count("*").alias("rows"))
    free = written(proposed.where("rows = 1").join(cards.select(F.col("slug").alias("new_slug")), "new_slug", "left_anti").select("new_slug", F.lit(True).alias("free")))
    usable = F.coalesce(F.col("free") & (F.col("nick_name") != F.col("keeper.nick_name")), F.lit(False))
    return rules.join(free, "new_slug", "left").select("slug", "img", "name", "nick_name", "new_slug", usable.alias("usable"))
