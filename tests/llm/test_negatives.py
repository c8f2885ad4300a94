"""Hard negatives against a comparison with every row."""

import math
import os
import random

import pytest

from citeweave.llm import negatives
from citeweave.session import table_path


def _plain(rows, anchors, k=5):
    """All hard negatives of the given anchor ids, by scoring every row."""
    out = set()
    usable = [(i, lab, v) for i, lab, v in rows if None not in (i, lab, v)]
    for a, label, vector in {r[0]: r for r in usable if r[0] in anchors}.values():
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, lab, v in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            hard = [(s, i) for s, i, lab in scored if lab != label and 80 * -p <= 100 * -s <= 100 * -p][:k]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_negatives_of_the_embeddings(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = []
    for r in spark.read.parquet(table_path(folder, "embeddings")).collect():
        vector = r.embedding if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding) else None
        label = r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10
        rows.append((r.vec_id, label, None if vector is None else [math.floor(256 * x) for x in vector]))
    found = [tuple(r) for r in negatives.embedding_negatives(spark, folder).collect()]
    assert found and len(found) == len(set(found)) and set(found) == _plain(rows, {r[0] for r in rows if r[0] % 100 == 0})


def test_many_shards_ties_and_odd_rows(spark):
    """A third of the rows share one vector; others are short, null or repeated; anchors come in several blocks."""
    rng = random.Random(7)
    rows = [(k, rng.randrange(3), [1, 2, 3, 4] if k % 3 == 0 else [rng.randrange(-9, 10) for _ in range(4)]) for k in range(3_000)]
    rows += [(5_000, None, [1, 1, 1, 1]), (5_001, 1, None), (None, 1, [9, 9, 9, 9]), (5_002, 1, [8, 8]), (5_003, 2, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, vector array<long>, shard string, low int")
    anchors = table.where("vec_id % 50 = 0 OR vec_id > 4000")
    ids = {r.vec_id for r in anchors.collect()}
    found = negatives.mine(table, anchors.unionByName(anchors.limit(3)), shard_rows=150, block_rows=20, pilot_rows=60)
    assert {tuple(r) for r in found.collect()} == _plain(rows, ids)
    assert negatives.mine(table.limit(0), anchors).collect() == [] and negatives.mine(table, anchors.limit(0)).collect() == []
