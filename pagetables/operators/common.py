"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the whole row with the greatest ``order`` tuple.

    This is an aggregation, not a window: each map task first keeps only its
    own latest row per key, so a key holding a large share of the rows (a hot
    page, or many stored copies of one fetch) shrinks before the shuffle and
    never lands whole in one task.  Rows tied on ``order`` must be equal.
    """
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest"))
        .select(*keys, *[F.col("_latest")[c].alias(c) for c in rest])
    )


def top_ranked(df: DataFrame, group: list[str], score: str, top: int) -> DataFrame:
    """Rows with at most ``top`` - 1 rows of greater ``score`` in their group, and that ``rank``.

    Only the distinct scores of a group are ranked, by how many rows have
    each. The few that stay are broadcast to the rows, so rows with equal
    scores never have to meet in one task.
    """
    best = Window.partitionBy(*group).orderBy(F.desc(score))
    scores = df.groupBy(*group, score).agg(F.count(F.lit(1)).alias("_rows"))
    scores = scores.withColumn("_place", F.dense_rank().over(best)).where(F.col("_place") <= top)
    greater = F.sum("_rows").over(best.rowsBetween(Window.unboundedPreceding, -1))
    ranks = scores.withColumn("rank", (F.coalesce(greater, F.lit(0)) + 1).cast("int")).where(F.col("rank") <= top)
    keys = [*group, score]
    ranks = ranks.select(*[F.col(c).alias(f"_top_{c}") for c in keys], "rank")
    same = [F.col(c).eqNullSafe(F.col(f"_top_{c}")) for c in keys]
    return df.join(F.broadcast(ranks), same).select(*df.columns, "rank")


#: Numbers made from one row at a time. The square of it is the longest range.
RANGE_BLOCK = 1 << 20


def exploded_range(df: DataFrame, count: str, name: str) -> DataFrame:
    """One row per number 0 to ``count`` - 1 of each row, as ``name``, with its other columns.

    Ranges are made block by block, so no row ever holds a long one whole. A
    null count gives no rows, nor does one beyond 2^40: nothing that is
    counted here is so large, so it is a misread number.
    """
    others = [c for c in df.columns if c != count]
    last = F.col(count) - 1
    some = df.where((F.col(count) > 0) & (F.col(count) <= RANGE_BLOCK**2))
    blocks = some.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / RANGE_BLOCK))).alias("_block"))
    start = F.col("_block") * RANGE_BLOCK
    return blocks.repartition("_block", *others).select(*others, F.explode(F.sequence(start, F.least(start + RANGE_BLOCK - 1, last))).alias(name))


def distinct_fetches(df: DataFrame) -> DataFrame:
    """Drop stored copies: rows equal in ``fetch_id`` are the same fetch.

    A page that one run took over from another counts for both.
    """
    return df.dropDuplicates([c for c in ("fetch_id", "run_id") if c in df.columns])


def slug_of_detail_url(url: Column, marker: str = "/athlete/") -> Column:
    """The text after the first ``marker`` in a detail URL, or null without one."""
    pos = F.instr(url, marker)
    return F.when(pos > 0, F.substring(url, pos + len(marker), F.length(url)))


def unix_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
