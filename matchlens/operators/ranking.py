"""Exact global ranking without moving every row into one task.

A ``Window`` without ``partitionBy`` ranks on a single task.  Here rows are
sorted with Spark's range-partitioned sort instead, the sorted result is
checkpointed (so both passes below see the same partitions), each partition
counts its rows, and a row's position is the number of rows in earlier
partitions plus its index inside its own partition.  Only one count per
partition is ever gathered and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.session import shared_dir

# monotonically_increasing_id puts the partition index above the low 33 bits.
ROW_INDEX_BITS = 33


def with_positions(frame: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` should be a total order (end with a unique key) for the
    positions to be deterministic.
    """
    shared_dir(frame.sparkSession)
    ordered = frame.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_row_id", F.monotonically_increasing_id())
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), ROW_INDEX_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + index).cast("bigint"))
        .drop("_part", "_row_id", "_offset")
    )


def rank_within(frame: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row within ``group`` under ``order``, computed with a global sort.

    The group column leads the sort, so each group is a contiguous run of
    positions; the group's first position comes from one small aggregate.
    """
    positioned = with_positions(frame, [F.col(group).asc(), *order], "_pos")
    starts = positioned.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (
        positioned.join(F.broadcast(starts), group)
        .withColumn(name, (F.col("_pos") - F.col("_start") + 1).cast("int"))
        .drop("_pos", "_start")
    )
