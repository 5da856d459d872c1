"""Ordering, ranking and top-k.

``top_k`` uses ``orderBy().limit()``, which Spark plans as a distributed
TakeOrderedAndProject: each task keeps its own best k and only k rows per task
reach the final merge. ``global_rank`` numbers a table of any size without
moving it into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonground.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_small(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Numbers rows 1, 2, ... of an input already bounded in size (a top-k result)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``; ``order`` must be a total order."""
    return rank_small(df.orderBy(*order).limit(k), order, rank_col)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Numbers every row 1..N in ``order`` (a total order) with no single-partition step.

    The table is range-partitioned and sorted, each row gets its partition
    index and position, and the result is checkpointed so the numbering is
    fixed. A table with one row per partition then gives each partition its
    offset; it is bounded by the partition count, so broadcasting it is safe.
    """
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    checkpoint_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(part, _ROW_BITS)
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(rank_col, (F.col("_offset") + local + 1).cast("int"))
        .drop("_row_id", "_part", "_offset")
    )
