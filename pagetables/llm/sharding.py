"""Weighted rendezvous hashing: every record goes to the shard that draws the highest lot for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _lot(key: Column, shard: int, weight: float) -> Column:
    """A draw that is highest with a chance in proportion to the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(weight) / -F.log(uniform)


def with_shard(records: DataFrame, key: str, weights: Sequence[float], column: str = "shard") -> DataFrame:
    """records with a shard from 0 to len(weights) - 1, decided by the key and the weights alone.

    A shard that is added, or gains weight, takes records only into itself; one that goes gives
    up only its own. Equal keys share a shard, so do records without one.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("give at least one shard, and positive weights")
    lots = [F.struct(_lot(F.col(key), shard, weight).alias("lot"), F.lit(shard).alias("shard")) for shard, weight in enumerate(weights)]
    return records.withColumn(column, F.greatest(*lots).shard if len(lots) > 1 else F.lit(0))


def with_slots(records: DataFrame, shard: str, key: str, column: str = "slot", block_rows: int = 10_000, blocks: Column | None = None) -> DataFrame:
    """records numbered from 0 within each shard, without gaps.

    A shard is numbered in blocks of about block_rows records, each moved up by the size of those
    before it, so no task sorts a whole shard. Where shards differ much in size, blocks gives the
    number of blocks for each record's shard.
    """
    free = "_" * (1 + max(map(len, records.columns)))  # names that no column has
    block, start, row = free + "block", free + "start", free + "row"
    if blocks is None:
        counted = records.agg(F.count("*"), F.approx_count_distinct(shard)).first()
        blocks = F.lit(counted[0] // (block_rows * max(1, counted[1])) + 1)
    blocked = records.withColumn(block, F.pmod(F.xxhash64(F.lit("block"), F.col(key)), blocks))
    sizes = blocked.groupBy(shard, block).agg(F.count("*").alias(row))
    before = Window.partitionBy(shard).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, block, F.coalesce(F.sum(row).over(before), F.lit(0)).alias(start))
    order = Window.partitionBy(shard, block).orderBy(*(c for c in [key, *records.columns] if c != shard))
    numbered = blocked.withColumn(row, F.row_number().over(order) - 1)
    return numbered.join(starts, [shard, block]).withColumn(column, F.col(start) + F.col(row)).drop(block, start, row)
