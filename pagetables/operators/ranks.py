"""Ranks within groups of any size, from counts of their distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.sources.storage import written


def percentiles(df: DataFrame, groups: list[str], value: str, size: str = "group_size", name: str = "percentile") -> DataFrame:
    """``df`` with each row's group size and the share of the group with at most its value.

    Values and groups aren't null. Only distinct values are sorted, in ranges that each add the
    counts of the ranges before them, so no task sorts a whole group and ties never meet in one.
    """
    counts = df.groupBy(*groups, value).agg(F.count("*").alias("_rows"))
    ranged = written(counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()))
    order = Window.partitionBy(*groups).orderBy("_range")
    ranges = ranged.groupBy(*groups, "_range").agg(F.sum("_rows").alias("_own")).select(
        *groups,
        "_range",
        F.coalesce(F.sum("_own").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_own").over(Window.partitionBy(*groups)).alias(size),
    )
    within = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_upto", F.sum("_rows").over(within)).join(ranges, [*groups, "_range"])
    shares = written(ranked.select(*groups, value, size, ((F.col("_before") + F.col("_upto")) / F.col(size)).alias(name)))
    return df.join(shares, [*groups, value])


def even_blocks(df: DataFrame, groups: list[str], order: list[str], rows: int, name: str = "block", count: str = "blocks") -> DataFrame:
    """``df`` with the number of each row's block, and how many blocks its group has.

    Each group, sorted by ``order``, is cut into blocks of nearly equal size, of at most ``rows``.
    Rows are sorted in ranges that each start where the one before ends, so no task sorts a whole group.
    """
    ranged = written(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*groups, "_range").agg(F.count("*").alias("_own")).select(
        *groups, "_range", F.coalesce(F.sum("_own").over(before), F.lit(0)).alias("_before"), F.sum("_own").over(Window.partitionBy(*groups)).alias("_rows")
    )
    within = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order))
    placed = ranged.withColumn("_within", within).join(ranges, [*groups, "_range"]).withColumn(count, F.ceil(F.col("_rows") / rows))
    block = F.floor((F.col("_before") + F.col("_within") - 1) * F.col(count) / F.col("_rows"))
    return placed.select(*df.columns, block.alias(name), count)
