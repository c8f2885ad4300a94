"""Exact top-k search by inner product, with ball trees and shared bounds.

Candidates are dealt to the nearest of some sampled centres. Each such region
has a ball around its centre, which bounds the inner product that a query can
have with any of its vectors. A region becomes one shard or several, and each
shard a ball tree.

A query first goes to the region with the largest bound. The k-th score found
there, or among a small sample of the candidates, rules out every region whose
bound is lower, and the query is sent to the others only. Within a tree, the
ball with the largest bound comes first, and balls below the current k-th score
are left out. Components are integers, so scores and ties are exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.llm.columns import bounded_sample
from citeweave.session import cut_lineage, table_path

_NONE = np.iinfo(np.int64).min
_EXACT = 2.0**53


def whole(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component, as integers; null if the vector is null or a component is null or not finite."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where no sum can lose a digit, which is faster."""
    peak = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if peak < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    parts: list[Ball]


def build(vectors: np.ndarray, leaf: int = 128) -> Ball:
    """A ball tree over the rows, halved along the line between two far-apart vectors."""

    def ball(rows: np.ndarray) -> Ball:
        own = vectors[rows].astype(np.float64)
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        radius = float(away.max())
        if len(rows) <= leaf or radius == 0:
            return Ball(centre, radius, rows, [])
        one = own[away.argmax()]
        two = own[np.linalg.norm(own - one, axis=1).argmax()]
        order = np.argsort(own @ (two - one), kind="stable")
        half = len(rows) // 2
        return Ball(centre, radius, None, [ball(rows[order[:half]]), ball(rows[order[half:]])])

    return ball(np.arange(len(vectors)))


class Search:
    """The best ``k`` of a block of queries so far. Equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray | None = None) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.scores = np.full((len(ids), k), _NONE, dtype=np.int64)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max, dtype=np.int64)
        self.floor = np.full(len(ids), _NONE, dtype=np.int64) if floor is None else floor

    def add(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors[queries], vectors)
        usable = (scores >= self.floor[queries][:, None]) & (ids[None, :] != self.ids[queries][:, None])
        better = usable.any(axis=1)
        queries = queries[better]
        if not len(queries):
            return
        scores = np.concatenate([self.scores[queries], np.where(usable[better], scores[better], _NONE)], axis=1)
        found = np.concatenate([self.found[queries], np.where(usable[better], ids[None, :], np.iinfo(np.int64).max)], axis=1)
        order = np.lexsort((found, ~scores), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(found, order, axis=1)
        self.floor[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])

    def bounds(self, queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have with a vector of each ball."""
        most = self.vectors[queries] @ centres.T + self.norms[queries][:, None] * radii
        return most + np.abs(most) * 1e-9 + 1  # one part in 10^9 and one unit make up for rounding

    def visit(self, tree: Ball, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take every query through the tree, the ball with the largest bound first."""

        def bound(ball: Ball, queries: np.ndarray) -> np.ndarray:
            return self.bounds(queries, ball.centre[None, :], np.array([ball.radius]))[:, 0]

        waiting = [(tree, np.arange(len(self.ids)))]
        while waiting:
            ball, queries = waiting.pop()
            queries = queries[bound(ball, queries) >= self.floor[queries]]
            if not len(queries):
                continue
            if ball.rows is not None:
                self.add(queries, ids[ball.rows], vectors[ball.rows])
            else:
                waiting += sorted(((part, queries) for part in ball.parts), key=lambda p: bound(*p).mean())

    def results(self) -> pd.DataFrame:
        query, place = np.nonzero(self.found != np.iinfo(np.int64).max)
        return pd.DataFrame({"query_id": self.ids[query], "vec_id": self.found[query, place], "score": self.scores[query, place]})


class Regions:
    """Vectors by the nearest of some centres. Centres with neighbouring numbers lie close together."""

    def __init__(self, centres: np.ndarray) -> None:
        def leaves(ball: Ball) -> list[np.ndarray]:
            return [ball.rows] if ball.rows is not None else [rows for part in ball.parts for rows in leaves(part)]

        self.centres = centres[np.concatenate(leaves(build(centres, leaf=1)))].astype(np.float64)
        self.radii = np.zeros(len(centres))

    def nearest(self, vectors: pd.Series) -> pd.DataFrame:
        """Region of each vector and its distance from the centre."""
        out = []
        for start in range(0, len(vectors), 1_024):
            points = _matrix(vectors.iloc[start : start + 1_024], self.centres.shape[1]).astype(np.float64)
            region = ((self.centres**2).sum(axis=1) - 2 * points @ self.centres.T).argmin(axis=1)
            out.append(pd.DataFrame({"region": region, "away": np.linalg.norm(points - self.centres[region], axis=1)}))
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"region": [], "away": []})

    def place(self, rows: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
        """``rows`` with their region, and for each region its number of rows and the largest distance from its centre."""
        placed = rows.select("*", F.pandas_udf(self.nearest, "region int, away double")("vector").alias("at")).select(*rows.columns, "at.*")
        sizes = placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).toPandas()  # one row per centre
        return placed.drop("away"), sizes.set_index("region").reindex(range(len(self.centres)), fill_value=0)


def _of_region(values: pd.Series | np.ndarray) -> Column:
    return F.get(F.lit([int(v) for v in values]), F.col("region"))


def send(queries: DataFrame, regions: Regions, k: int, pilot: tuple[np.ndarray, np.ndarray], first: bool) -> DataFrame:
    """Each query (vec_id, vector, block, floor) with the regions that it must search, and the score that a result must reach.

    The first time, that is the region with the largest bound; then, all others whose bound reaches the floor.
    """

    def run(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups:
            for start in range(0, len(rows), 1_024):
                some = rows.iloc[start : start + 1_024]
                every = np.arange(len(some))
                search = Search(some["vec_id"].to_numpy(np.int64), _matrix(some["vector"], regions.centres.shape[1]), k, some["floor"].to_numpy(np.int64).copy())
                search.add(every, *pilot)
                bounds = search.bounds(every, regions.centres, regions.radii)
                best = np.arange(len(regions.radii)) == bounds.argmax(axis=1)[:, None]
                query, region = np.nonzero(best if first else ~best & (bounds >= search.floor[:, None]))
                for part in range(0, len(query), 1_024):
                    sent = query[part : part + 1_024]
                    yield some.iloc[sent].assign(floor=search.floor[sent], region=region[part : part + 1_024])

    return queries.select("vec_id", "vector", "block", "floor").mapInPandas(run, "vec_id long, vector array<long>, block int, floor long, region int")


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 16_384, block_rows: int = 8_192, pilot_rows: int = 2_048) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` largest inner products of each query, fewer if there are fewer.

    Both inputs have vec_id and ``vector`` (whole numbers). Rows with a null
    id or vector take no part; a candidate with the query's own id is left
    out. Vectors shorter than others count as ending in zeros.

    There are ``pilot_rows`` regions at most. Shards have about ``shard_rows``
    candidates, and as many as ``block_rows`` queries near each other share a
    copy of a shard.
    """
    candidates = candidates.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
    queries = queries.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["vec_id"])
    n, width = candidates.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    wide = queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    width = max(1, width, wide)

    sample = bounded_sample(candidates, "vec_id", pilot_rows).orderBy(F.xxhash64("vec_id"), "vec_id").toPandas()  # bounded by pilot_rows
    pilot = sample["vec_id"].to_numpy(np.int64), _matrix(sample["vector"], width)
    regions = Regions(np.unique(pilot[1][: max(1, n // shard_rows)], axis=0) if len(sample) else np.zeros((1, width), dtype=np.int64))
    placed, sizes = regions.place(candidates)
    regions.radii = sizes["radius"].to_numpy()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    shards = np.maximum(1, np.ceil(sizes["n"] / (2 * shard_rows)))

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _matrix(rows["vector"], width)
        tree = pickle.dumps((build(vectors), rows["vec_id"].to_numpy(np.int64), vectors))
        return pd.DataFrame({"region": rows["region"].iloc[:1], "shard": rows["shard"].iloc[:1], "tree": [tree]})

    sharded = placed.withColumn("shard", F.floor(share * _of_region(shards)).cast("int"))
    trees = cut_lineage(sharded.groupBy("region", "shard").applyInPandas(plant, "region int, shard int, tree binary"))

    def scan(asked: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        tree = pickle.loads(trees["tree"].iloc[0]) if len(trees) and len(asked) else None
        for start in range(0, len(asked) if tree else 0, 1_024):
            some = asked.iloc[start : start + 1_024]
            search = Search(some["vec_id"].to_numpy(np.int64), _matrix(some["vector"], width), k, some["floor"].to_numpy(np.int64).copy())
            search.visit(*tree)
            found.append(search.results())
        return pd.concat(found[1:] or found)

    def search(asked: DataFrame, first: bool) -> DataFrame:
        sent = send(asked, regions, k, pilot, first)
        # A shard goes once to each block of queries that needs it.
        asking = sent.select(F.col("region").alias("to_region"), F.col("block").alias("to_block")).distinct()
        needed = trees.join(asking, F.col("region") == F.col("to_region")).select("to_region", F.col("shard").alias("to_shard"), "to_block", "tree")
        spread = sent.withColumn("shard", F.explode(F.sequence(F.lit(0), _of_region(shards - 1))))
        pairs = spread.groupBy("region", "shard", "block").cogroup(needed.groupBy("to_region", "to_shard", "to_block"))
        return pairs.applyInPandas(scan, "query_id long, vec_id long, score long")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # Queries of neighbouring regions share a block, and those of a crowded one are split over several.
    homes, asked = regions.place(queries)
    before = asked["n"].cumsum() - asked["n"]
    blocked = homes.withColumn("block", F.floor((_of_region(before) + share * _of_region(asked["n"])) / block_rows).cast("int")).drop("region")
    nearby = cut_lineage(best(search(blocked.withColumn("floor", F.lit(_NONE)), True)))
    known = nearby.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    again = blocked.join(known, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(_NONE)))
    return best(nearby.drop("rank").unionByName(search(again, False))).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth embedding."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", whole("embedding", 1024).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
