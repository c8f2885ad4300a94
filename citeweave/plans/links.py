"""Many-to-many links between any two tables, with ids from a register that never gives one twice.

An entity is known by the columns that a user names. Its id is a hash of them,
which needs no counter and no ordering. If two entities share a hash, the later
one gets another. The register keeps every id that was given, so an entity has
the same id in all loads, and all ids of a register are different.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.keys import composite_key
from citeweave.plans.load import write_table, write_tables
from citeweave.session import cut_lineage, list_subdirs, path_exists

ENTITY_SCHEMA = "entity string, entity_id bigint"


def hashed(entity: Column, attempt: int) -> Column:
    """The id to try for an entity; each attempt gives another."""
    return F.xxhash64(entity, F.lit(attempt)) if attempt else F.xxhash64(entity)


class Register:
    """The entities below ``root`` and their ids. One load at a time may add to it."""

    def __init__(self, spark: SparkSession, root: str, candidate: Callable[[Column, int], Column] = hashed) -> None:
        self.spark, self.root, self.candidate = spark, root, candidate

    def entities(self) -> DataFrame:
        """entity and entity_id of everything registered so far."""
        done = [f"{self.root}/{n}" for n in list_subdirs(self.spark, self.root) if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]
        return self.spark.read.schema(ENTITY_SCHEMA).parquet(*done) if done else self.spark.createDataFrame([], ENTITY_SCHEMA)

    def add(self, entities: DataFrame) -> DataFrame:
        """Register what is new in ``entities`` (a column ``entity``, not null); returns the whole register."""
        known = self.entities()
        left = cut_lineage(entities.select("entity").distinct().join(known, "entity", "left_anti"))
        taken, given, attempt = known.select("entity_id"), [], 0
        while attempt == 0 or not left.isEmpty():
            tried = left.select("entity", self.candidate(F.col("entity"), attempt).alias("entity_id"))
            free = tried.join(taken, "entity_id", "left_anti")
            won = cut_lineage(free.groupBy("entity_id").agg(F.min("entity").alias("entity")).select("entity", "entity_id"))
            given.append(won)
            taken = taken.union(won.select("entity_id"))
            left = cut_lineage(left.join(won, "entity", "left_anti"))
            attempt += 1
        write_table(reduce(DataFrame.union, given), f"{self.root}/{uuid.uuid4().hex}")
        return self.entities()


def link_tables(source: DataFrame, left_id: str, keys: list[str], register: Register, out: str, extra: dict[str, Column] | None = None) -> dict[str, DataFrame]:
    """Link each row's ``left_id`` to the entity that its ``keys`` name. Writes and returns three tables below ``out``.

    ``entities`` has each right-hand entity once: entity_id and the key
    columns. ``links`` has one row per pair: left_id, entity_id and the
    ``extra`` columns, each with its smallest value where rows of a pair
    differ. ``rejected`` has the source rows without a left id or with a null
    among the keys, which link nothing.
    """
    extra = extra or {}
    entity = composite_key(*keys)
    keyed = source.withColumn("entity", F.when(F.col(left_id).isNotNull(), entity))
    known = register.add(keyed.where("entity IS NOT NULL"))
    usable = keyed.where("entity IS NOT NULL")
    pairs = usable.groupBy(F.col(left_id).alias("left_id"), "entity").agg(*[F.min(c).alias(n) for n, c in extra.items()] or [F.count(F.lit(1)).alias("rows")])
    named = usable.groupBy("entity").agg(*[F.first(k).alias(k) for k in keys])
    return write_tables(
        {
            "entities": named.join(known, "entity").select("entity_id", "entity", *keys),
            "links": pairs.join(known, "entity").select("left_id", "entity_id", *extra),
            "rejected": keyed.where("entity IS NULL").drop("entity"),
        },
        out,
    )
