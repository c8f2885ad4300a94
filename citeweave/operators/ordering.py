"""Positions in feed order without sorting a whole file (or the whole feed) in one task.

A window ``row_number() OVER (PARTITION BY file ORDER BY record_no)`` puts every
record of a file into one task, and a global ``ORDER BY`` puts the whole feed
into one. Here rows are cut into fixed-size blocks of positions; only the
small table of per-block counts is ordered end to end, and each row's rank is
its block's offset plus its rank inside the block, whose size is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def rank_in_order(
    df: DataFrame,
    group_cols: list[str],
    prefix_cols: list[str],
    position_col: str,
    out: str = "rank",
    block: int = BLOCK,
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``group_cols`` ordered by
    ``prefix_cols`` then ``position_col`` (an integer, unique within the prefix).
    """
    blocked = df.withColumn("_block", F.floor(F.col(position_col) / F.lit(block)))
    block_keys = group_cols + prefix_cols + ["_block"]
    counts = blocked.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    order_window = Window.orderBy(*(prefix_cols + ["_block"])).rowsBetween(Window.unboundedPreceding, -1)
    if group_cols:
        order_window = (
            Window.partitionBy(*group_cols)
            .orderBy(*(prefix_cols + ["_block"]))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
    offsets = counts.select(*block_keys, F.coalesce(F.sum("_n").over(order_window), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*block_keys).orderBy(position_col)
    ranked = blocked.withColumn("_inside", F.row_number().over(inside))
    return (
        ranked.join(offsets, block_keys)
        .withColumn(out, (F.col("_before") + F.col("_inside")).cast("bigint"))
        .drop("_block", "_before", "_inside")
    )
