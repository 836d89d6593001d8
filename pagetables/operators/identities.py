"""One athlete under several slugs: links between names that were listed with the same picture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.components import components
from pagetables.sources.storage import written


def athlete_identities(keyed_cards: DataFrame) -> DataFrame:
    """slug, athlete_id (the least slug of its group) and n_slugs for every slug ever listed.

    Slugs are linked if cards of both have the same picture, whatever the run; links chain. A
    picture that one run shows under several slugs is a placeholder and links nothing. Cards
    without a slug or a picture are no evidence. A picture links at most one slug a run, so what
    is gathered per picture is bounded by the number of runs.
    """
    named = keyed_cards.where("slug != ''")
    per_run = named.where("img != ''").groupBy("img", "run_id").agg(F.min("slug").alias("slug"), (F.min("slug") != F.max("slug")).alias("several"))
    pictures = per_run.groupBy("img").agg(F.collect_set(F.when(~F.col("several"), F.col("slug"))).alias("slugs"), F.bool_or("several").alias("placeholder"))
    links = pictures.where(~F.col("placeholder") & (F.size("slugs") > 1)).select(F.explode("slugs").alias("node"), F.array_min("slugs").alias("other"))
    slugs = named.select("slug").distinct()
    found = written(
        slugs.join(components(links), F.col("slug") == F.col("node"), "left").select("slug", F.coalesce("root", "slug").alias("athlete_id"))
    )
    return found.join(found.groupBy("athlete_id").agg(F.count("*").alias("n_slugs")), "athlete_id").select("slug", "athlete_id", "n_slugs")
