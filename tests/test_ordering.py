"""Block-wise ranking equals a plain window rank, whatever the block size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citeweave.operators.ordering import rank_in_order


@pytest.mark.parametrize("block", [1, 3, 7, 4096])
def test_rank_in_order_matches_window(spark, block):
    # Positions with gaps, groups of very different sizes, and one group spread over many blocks.
    rows = [("g1", "a", p) for p in range(0, 200, 3)] + [("g1", "b", p) for p in (5, 1, 9)] + [("g2", "a", p) for p in range(50)]
    df = spark.createDataFrame(rows, "grp string, part string, pos long")
    got = rank_in_order(df, ["grp"], ["part"], "pos", out="r", block=block)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("grp").orderBy("part", "pos")).cast("bigint"))
    assert sorted(map(tuple, got.select("grp", "part", "pos", "r").collect())) == sorted(map(tuple, want.collect()))
    whole = rank_in_order(df, [], ["grp", "part"], "pos", out="r", block=block)
    want_all = df.withColumn("r", F.row_number().over(Window.orderBy("grp", "part", "pos")).cast("bigint"))
    assert sorted(map(tuple, whole.select("grp", "part", "pos", "r").collect())) == sorted(map(tuple, want_all.collect()))
