"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are laid out in tiles, sort-tile-recursive: cut along the coordinate
that varies most, then each slab along the next. A tile becomes an R-tree whose
boxes hold the smallest and largest value of every coordinate, with the label
as one coordinate more. For any anchor, a box thus gives an interval for its
inner products.

An anchor is sent only to trees whose interval reaches its score window. There,
the box that promises most comes first, and boxes outside the window or
strictly below the current k-th score are skipped. One search finds the
positives, a second one the negatives just below each of them. Components are
whole numbers, so scores and ties are exact.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.llm.columns import bounded_sample
from citeweave.llm.topk import products, whole
from citeweave.session import cut_lineage, table_path

LEAF = 128
FAN = 8
_LOW, _HIGH = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    if (vectors.map(len) == width).all():
        return np.array(vectors.tolist(), dtype=np.int64).reshape(len(vectors), width)
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], dtype=np.int64).reshape(len(vectors), width)


def intervals(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest inner product that each vector can have with a point of each box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


@dataclass
class Tree:
    """An R-tree over rows in tile order. Level 0 has a box for each run of LEAF rows, the next for each run of FAN boxes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]  # of each level, low and high corners, the label first


def _tiled(rows: np.ndarray, points: np.ndarray, order: list[int]) -> list[np.ndarray]:
    """Rows in sort-tile-recursive order: cut into slabs along the first coordinate, then each along the next."""
    leaves = -(-len(rows) // LEAF)
    rows = rows[np.argsort(points[rows, order[0]], kind="stable")]
    if leaves <= 1 or len(order) == 1:
        return [rows]
    slab = LEAF * -(-leaves // max(2, round(leaves ** (1 / min(3, len(order))))))
    return [part for k in range(0, len(rows), slab) for part in _tiled(rows[k : k + slab], points, order[1:])]


def build(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Pack rows into a tree: by label first, then by the coordinates that vary most."""
    widest = np.argsort(-vectors.astype(np.float64).var(axis=0), kind="stable")[:4]
    rows = np.concatenate([part for label in np.unique(labels) for part in _tiled(np.flatnonzero(labels == label), vectors, widest.tolist())])
    ids, labels, vectors = ids[rows], labels[rows], vectors[rows]
    low = high = np.column_stack([labels, vectors])
    levels, step = [], LEAF
    while not levels or len(low) > 1:
        starts = np.arange(0, len(low), step)
        low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
        levels.append((low, high))
        step = FAN
    return Tree(ids, labels, vectors, levels)


class Search:
    """The best ``k`` rows for each query within its score window. Equal scores go to the smaller id.

    ``same`` asks for rows of the query's own label, else for those of others.
    """

    def __init__(self, queries: pd.DataFrame, vectors: np.ndarray, same: bool, k: int) -> None:
        # Queries of one anchor share its products.
        self.anchors, first, self.anchor = np.unique(queries["anchor_id"].to_numpy(np.int64), return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        self.labels, self.low, self.high = (queries[c].to_numpy(np.int64) for c in ("label", "low", "high"))
        self.same, self.k = same, k
        self.scores = np.full((len(queries), k), _LOW, dtype=np.int64)
        self.found = np.full((len(queries), k), _HIGH, dtype=np.int64)

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which boxes can hold a row that some query wants, and the largest inner product each box may give it."""
        anchors, own = np.unique(self.anchor[queries], return_inverse=True)
        least, most = (x[own] for x in intervals(self.vectors[anchors], low[:, 1:], high[:, 1:]))
        label = self.labels[queries][:, None]
        fits = (low[:, 0] <= label) & (label <= high[:, 0]) if self.same else (low[:, 0] != label) | (high[:, 0] != label)
        return fits & (most >= self.low[queries][:, None]) & (least <= self.high[queries][:, None]), most

    def add(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, own = np.unique(self.anchor[queries], return_inverse=True)
        scores = products(self.vectors[anchors], vectors)[own]
        usable = (labels == self.labels[queries][:, None]) == self.same
        usable &= (scores >= self.low[queries][:, None]) & (scores <= self.high[queries][:, None]) & (ids != self.anchors[self.anchor[queries]][:, None])
        better = usable.any(axis=1)
        queries, usable = queries[better], usable[better]
        if not len(queries):
            return
        scores = np.concatenate([self.scores[queries], np.where(usable, scores[better], _LOW)], axis=1)
        found = np.concatenate([self.found[queries], np.where(usable, ids, _HIGH)], axis=1)
        order = np.lexsort((found, ~scores), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(found, order, axis=1)
        # From now on, nothing strictly below the k-th score is of use.
        self.low[queries] = np.maximum(self.low[queries], self.scores[queries, -1])

    def visit(self, tree: Tree) -> None:
        """Take the queries through a tree, the box with the largest possible score first."""
        turn = count()
        waiting = [(0, next(turn), len(tree.levels), 0, np.arange(len(self.low)), np.full(len(self.low), _HIGH))]
        while waiting:
            _, _, level, box, queries, most = heapq.heappop(waiting)
            queries = queries[most >= self.low[queries]]
            if not len(queries):
                continue
            if level == 0:
                rows = slice(box * LEAF, (box + 1) * LEAF)
                self.add(queries, tree.ids[rows], tree.labels[rows], tree.vectors[rows])
                continue
            low, high = tree.levels[level - 1]
            inner = slice(box * FAN, (box + 1) * FAN)
            fits, bounds = self.reached(queries, low[inner], high[inner])
            for k in np.flatnonzero(fits.any(axis=0)):
                some = fits[:, k]
                heapq.heappush(waiting, (-int(bounds[some, k].max()), next(turn), level - 1, box * FAN + int(k), queries[some], bounds[some, k]))

    def results(self, queries: pd.DataFrame) -> pd.DataFrame:
        row, place = np.nonzero(self.found != _HIGH)
        found = {"found_id": self.found[row, place], "score": self.scores[row, place]}
        return pd.DataFrame({c: queries[c].to_numpy()[row] for c in ("anchor_id", "positive_id", "positive_score")} | found)


def _tiles(rows: DataFrame, n: int, width: int, shard_rows: int, max_shards: int) -> Callable[[pd.Series], np.ndarray]:
    """A function from vectors to tile numbers, with cuts that Spark takes from all rows. There are ``max_shards`` cuts at most."""
    shards = max(1, min(max_shards, n // shard_rows))
    slabs = max(1, round(shards**0.5))
    parts = max(1, shards // slabs)
    if shards == 1:
        return lambda vectors: np.zeros(len(vectors), dtype=np.int64)
    item = [F.coalesce(F.get("vector", F.lit(c)), F.lit(0)) for c in range(width)]
    spread = rows.agg(*[F.var_pop(x).alias(str(c)) for c, x in enumerate(item)]).first()
    one, two, *_ = [*sorted(range(width), key=lambda c: (-spread[c], c)), 0]

    def cuts(x: Column, pieces: int) -> Column:
        return F.percentile_approx(x, [k / pieces for k in range(1, pieces)] or [0.5], F.lit(10_000))

    outer = np.array(rows.agg(cuts(item[one], slabs)).first()[0] if slabs > 1 else [], dtype=np.int64)
    slab = F.size(F.filter(F.lit(outer.tolist()).cast("array<long>"), lambda c: c < item[one])) if slabs > 1 else F.lit(0)
    inner = {r.slab: np.array(r.cuts, dtype=np.int64) for r in rows.groupBy(slab.alias("slab")).agg(cuts(item[two], parts).alias("cuts")).collect()}

    def tile(vectors: pd.Series) -> np.ndarray:
        points = _matrix(vectors, width)
        slab = np.searchsorted(outer, points[:, one], side="left")
        out = slab * (parts + 1)
        for s in np.unique(slab):
            out[slab == s] += np.searchsorted(inner.get(s, outer[:0]), points[slab == s, two], side="left")
        return out

    return tile


def _numbered(tile: Callable[[pd.Series], np.ndarray]) -> Column:
    return F.pandas_udf(lambda vectors: pd.Series(tile(vectors)), "long")(F.col("vector"))


def _search(trees: DataFrame, boxes: tuple[np.ndarray, np.ndarray, np.ndarray], queries: DataFrame, width: int, same: bool, k: int, pilot: Tree | None) -> DataFrame:
    """The best ``k`` rows per query: anchor_id, positive_id, positive_score, found_id, score and rank.

    ``queries`` have ``block``, the group of anchors that travel together.
    """
    shard, low, high = boxes

    def send(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query to every shard that may hold one of its results. The pilot rows tell how high a result must score at least."""
        for rows in groups:
            for start in range(0, len(rows), 1_024):
                some = rows.iloc[start : start + 1_024]
                search = Search(some, _matrix(some["vector"], width), same, k)
                if pilot is not None:
                    search.visit(pilot)
                fits, most = search.reached(np.arange(len(some)), low, high)
                query, to = np.nonzero(fits & (most >= search.low[:, None]))
                for part in range(0, len(query), 1_024):
                    sent = some.iloc[query[part : part + 1_024]]
                    yield sent.assign(low=search.low[query[part : part + 1_024]], shard=shard[to[part : part + 1_024]])

    def scan(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        for start in range(0, len(asked) if len(own) else 0, 1_024):
            some = asked.iloc[start : start + 1_024]
            search = Search(some, _matrix(some["vector"], width), same, k)
            search.visit(pickle.loads(own["tree"].iloc[0]))
            found.append(search.results(some))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "positive_score", "found_id", "score")})

    columns = "anchor_id long, positive_id long, positive_score long, label long, vector array<long>, low long, high long, block int"
    sent = queries.select(*[c.split()[0] for c in columns.split(", ")]).mapInPandas(send, f"{columns}, shard long")
    # A tree goes once to each block of anchors that needs it.
    asking = sent.select(F.col("shard").alias("to_shard"), F.col("block").alias("to_block")).distinct()
    needed = trees.select("shard", "tree").join(asking, F.col("shard") == F.col("to_shard")).select("to_shard", "to_block", "tree")
    result = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
    found = sent.groupBy("shard", "block").cogroup(needed.groupBy("to_shard", "to_block")).applyInPandas(scan, result)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
    shard_rows: int = 8_192, max_shards: int = 4_096, block_rows: int = 8_192, pilot_rows: int = 2_048,
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Both inputs have vec_id, label and ``vector`` (whole numbers). An anchor's
    positives are the ``positives`` other rows of its label with the largest
    inner products. Of the rows with other labels that score from ``percent``
    percent of a positive's score up to that score, the first ``negatives`` are
    returned, fewer if there are fewer. Ties go to the smaller id. Rows with a
    null id, label or vector take no part, a vec_id that occurs again among the
    anchors counts once, and shorter vectors count as ending in zeros.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector").where(usable)
    anchors = anchors.select("vec_id", F.col("label").cast("long").alias("label"), "vector").where(usable).dropDuplicates(["vec_id"])
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    m, wide = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, width or 0, wide or 0)
    tile = _tiles(rows, n, width, shard_rows, max_shards)

    # Equal vectors share a tile, so one that has grown too large is dealt out by id. There are about max_shards tiles.
    tiled = rows.withColumn("tile", _numbered(tile))
    parts = {r.tile: -(-r["count"] // (2 * shard_rows)) for r in tiled.groupBy("tile").count().collect() if r["count"] > 2 * shard_rows}
    split = F.coalesce(F.get(F.lit([parts.get(t, 1) for t in range(max(parts, default=0) + 1)]), F.col("tile").cast("int")), F.lit(1))
    sharded = tiled.withColumn("shard", F.col("tile") * (1 << 32) + F.pmod(F.xxhash64("vec_id"), split))

    def plant(own: pd.DataFrame) -> pd.DataFrame:
        tree = build(own["vec_id"].to_numpy(np.int64), own["label"].to_numpy(np.int64), _matrix(own["vector"], width))
        low, high = tree.levels[-1]
        return pd.DataFrame({"shard": [own["shard"].iloc[0]], "low": [low[0]], "high": [high[0]], "tree": [pickle.dumps(tree)]})

    trees = cut_lineage(sharded.groupBy("shard").applyInPandas(plant, "shard long, low array<long>, high array<long>, tree binary"))
    outer = trees.select("shard", "low", "high").toPandas()  # one row per shard
    boxes = outer["shard"].to_numpy(np.int64), _matrix(outer["low"], width + 1), _matrix(outer["high"], width + 1)
    pilot = bounded_sample(rows, "vec_id", pilot_rows).toPandas()  # bounded by pilot_rows
    known = build(pilot["vec_id"].to_numpy(np.int64), pilot["label"].to_numpy(np.int64), _matrix(pilot["vector"], width)) if len(pilot) else None

    blocks = -(-m // block_rows) or 1
    asked = anchors.select(
        F.col("vec_id").alias("anchor_id"), F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"), "label", "vector",
        F.lit(_LOW).alias("low"), F.lit(_HIGH).alias("high"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    nearest = _search(trees, boxes, asked, width, True, positives, known)
    nearest = cut_lineage(nearest.where("score >= 0").select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Below a negative score, the window is empty.
    least = F.expr(f"(positive_score * {percent} + 99) div 100")
    again = asked.drop("positive_id", "positive_score", "low", "high").join(nearest, "anchor_id").withColumns({"low": least, "high": F.col("positive_score")})
    return _search(trees, boxes, again, width, False, negatives, known).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with the label of every seventh one moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", label.alias("label"), whole("embedding", 256).alias("vector"))
    return mine(rows, rows.where("vec_id % 100 = 0"))
