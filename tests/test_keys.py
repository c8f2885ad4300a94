"""Natural, surrogate and identity keys."""


from citeweave.functions.keys import composite_key, id_collisions, identity_key, surrogate_id


def test_keys_keep_null_positions_apart(spark):
    rows = [(None, "a"), ("a", None), ("a", "a"), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    out = df.select(surrogate_id("x", "y").alias("s"), identity_key("x", "y").alias("i")).collect()
    assert len({r.s for r in out}) == 4
    assert len({(r.i.h1, r.i.h2) for r in out}) == 4


def test_id_collisions_reports_shared_ids(spark):
    # Ids are made up for the test: 7 stands for two different keys.
    rows = [(7, "a", None), (7, "b", None), (7, "a", None), (8, "c", "d")]
    df = spark.createDataFrame(rows, "author_id long, last_name string, first_name string")
    got = [tuple(r) for r in id_collisions(df, "author_id", ["last_name", "first_name"]).collect()]
    assert got == [(7, 2)]


def test_composite_key_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("x", "y", "z"), ("x", None, "z")], "a string, b string, c string")
    got = [r.k for r in df.select(composite_key("a", "b", "c").alias("k")).collect()]
    assert got == ["0:x|1:y|2:z", None]
