"""Nearest neighbours by measures, some of which may be missing, within groups of any size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.operators.ranks import even_blocks

#: Halvings that make up a sort key: enough to order a thousand million rows.
HALVINGS = 20
#: Rows of a block that are compared with all of it at a time: few enough for a core's cache.
ROWS_AT_ONCE = 32


def sort_keys(points: np.ndarray, orders: int) -> np.ndarray:
    """One key per point and order: on which side of random planes through the middle it lies.

    Points near each other share the first sides in some of the orders, and so are sorted near each other.
    """
    planes = np.random.default_rng(0).normal(size=(points.shape[1], orders * HALVINGS))
    sides = (np.nan_to_num(points - 0.5) @ planes > 0).reshape(len(points), orders, HALVINGS)
    return sides @ (1 << np.arange(HALVINGS)[::-1])


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Mean difference of each of ``rows`` from all ``points`` over the measures that either has; 1 where only one has it."""
    # Values are at most 1, so a missing one as 2 is 0 from another missing one and at least 1, cut to 1, from any value.
    total = np.zeros((len(rows), len(points)))
    apart = np.empty_like(total)
    for ours, theirs in zip(np.nan_to_num(rows, nan=2).T, np.nan_to_num(points, nan=2).T):
        np.subtract(ours[:, None], theirs, out=apart)
        np.abs(apart, out=apart)
        total += np.minimum(apart, 1, out=apart)
    lack_both = np.isnan(rows).astype(float) @ np.isnan(points).T.astype(float)
    return total / np.maximum(points.shape[1] - lack_both, 1)


def nearest_in_block(block: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest others of every row of a block, or all others."""
    slugs, points = block["slug"].to_numpy(), np.stack(block["point"]).astype(float)
    count = min(count, len(slugs) - 1)
    near, apart = np.empty((len(slugs), count), int), np.empty((len(slugs), count))
    for start in range(0, len(slugs), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        found = distances(points[rows], points)
        found[np.arange(len(found)), np.arange(start, start + len(found))] = np.inf
        near[rows] = np.argpartition(found, max(count - 1, 0), axis=1)[:, :count]
        apart[rows] = np.take_along_axis(found, near[rows], 1)
    return pd.DataFrame({"slug": slugs.repeat(count), "similar_slug": slugs[near].ravel(), "distance": apart.ravel()})


def similar(points: DataFrame, group: str, count: int = 5, orders: int = 16, block_rows: int = 2000) -> DataFrame:
    """slug, similar_slug, position and distance of the ``count`` nearest others in each row's ``group``.

    ``points`` holds a unique slug and ``point``, an array of values from 0 to 1 or null, of one length.
    A group is sorted in several random ways and cut into blocks; only rows of one block are compared,
    so work grows in proportion to the rows. Groups of up to ``block_rows`` are one block and exact.
    In larger ones a few neighbours may be missed for slightly farther ones: with these settings,
    under 1 % in groups of 20,000. Distances are always exact.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(list(sort_keys(np.stack(values).astype(float), orders)), dtype=object)

    sorted_ways = points.select("slug", group, "point", F.posexplode(keys("point")).alias("way", "key"))
    blocks = even_blocks(sorted_ways.withColumn("tie", F.xxhash64("slug")), [group, "way"], ["key", "tie"], block_rows, "block", "blocks")
    needed = blocks.where("way = 0 or blocks > 1")  # one block holds the whole group, whatever its order
    schema = "slug string, similar_slug string, distance double"
    found = needed.select("slug", "point", group, "way", "block").groupBy(group, "way", "block").applyInPandas(lambda block: nearest_in_block(block, count), schema)
    found = found.repartition("slug")  # where a row's neighbours from all blocks meet, once for both steps that follow
    place = F.row_number().over(Window.partitionBy("slug").orderBy("distance", "similar_slug"))
    ranked = found.dropDuplicates(["slug", "similar_slug"]).withColumn("position", place)
    return ranked.where(F.col("position") <= count).select("slug", "similar_slug", "position", "distance")
