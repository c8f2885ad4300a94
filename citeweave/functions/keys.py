"""Natural and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def journal_key(iso_abbreviation, issn, title) -> Column:
    """ISO abbreviation, then ``_`` and ISSN when there is one; ``_`` + ISSN alone; else the title."""
    iso = F.col(iso_abbreviation) if isinstance(iso_abbreviation, str) else iso_abbreviation
    sn = F.col(issn) if isinstance(issn, str) else issn
    ttl = F.col(title) if isinstance(title, str) else title
    return (
        F.when(iso.isNotNull() & sn.isNotNull(), F.concat(iso, F.lit("_"), sn))
        .when(iso.isNotNull(), iso)
        .when(sn.isNotNull(), F.concat(F.lit("_"), sn))
        .otherwise(ttl)
    )


def composite_key(*cols) -> Column:
    """``0:v0|1:v1|...`` over the given key columns, texts as written.

    A NULL part makes the whole key NULL (``concat`` semantics), so callers can
    count and reject keys with a missing part instead of silently skipping it.
    """
    parts = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        if i:
            parts.append(F.lit("|"))
        parts.append(F.lit(f"{i}:"))
        parts.append(c.cast("string"))
    return F.concat(*parts)


def surrogate_id(*cols) -> Column:
    """A stable 64-bit id for a natural key.

    Hashing the JSON form of the key struct keeps column positions and NULLs
    distinct (``(NULL, 'a')`` and ``('a', NULL)`` differ), needs no shuffle and
    gives the same id in every run and whatever other keys exist.
    """
    return F.xxhash64(F.to_json(F.struct(*cols)))


def identity_key(*cols) -> Column:
    """A 128-bit identity for a natural key: two differently seeded 64-bit hashes.

    For joins and grouping inside a job, where a 64-bit id could merge two
    keys once there are billions of them (the chance of any collision among
    n keys is about n^2 / 2^65); at 128 bits it is negligible.
    """
    text = F.to_json(F.struct(*cols))
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("identity"), text).alias("h2"))


def id_collisions(df: DataFrame, id_col: str, key_cols: list[str]) -> DataFrame:
    """Ids that stand for more than one natural key, with the number of keys behind each."""
    keys = df.select(id_col, *key_cols).dropDuplicates([id_col, *key_cols])
    return keys.groupBy(id_col).agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") > 1)
