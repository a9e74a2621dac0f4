"""Numbering all rows of a table in one order, without a task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: 1, 2, 3 and so on in the given ``order``, which must leave no ties.

    Rows are dealt to partitions by ranges of the order and sorted there; each partition starts
    after the number of rows before it. Only these counts, one per partition, meet in one place.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, before = [], 0
    for r in counts:
        starts.append((r["part"], before))
        before += r["count"]
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _before long")
    inside = F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(offsets), part == F.col("_part")).withColumn(name, F.col("_before") + inside + 1).drop("_at", "_part", "_before")
