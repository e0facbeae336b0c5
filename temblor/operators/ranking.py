"""Ordered results with a 1-based ``rank`` column.

Top-k results rank at most k rows after a distributed ``TakeOrderedAndProject``.
Unbounded results get a global rank without funnelling rows through one task:
the sorted rows are checkpointed once, each partition's row count gives its
offset, and a row's rank is its partition offset plus its index inside the
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import shared_root


# Up to this many rows, a top-k result is ranked in one task after the distributed top-k.
TOP_K_IN_ONE_TASK = 100_000


def top_ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` (a total order), with rank 1..n."""
    if n > TOP_K_IN_ONE_TASK:
        return globally_ranked(df, order, rank_col).where(F.col(rank_col) <= n)
    top = df.orderBy(*order).limit(n)
    # At most n rows reach this window, so one partition is fine.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def globally_ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows of ``df`` with rank 1, 2, ... under ``order`` (a total order)."""
    shared_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # One row per partition: the partition count bounds this side, so broadcasting is safe.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"), "_first")
    ranked = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    )
    return ranked.drop("_part", "_row", "_offset", "_first")
