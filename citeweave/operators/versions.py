"""Choosing the current version of each article.

Within a load each PMID keeps the valid record with the highest version; among
equal versions the earliest arrival in feed order (file name, then position)
wins. The choice is an aggregation, not a window: ``min_by`` over an ordering
struct is combined map-side, so a PMID that arrives millions of times costs one
row per map task in the shuffle instead of one giant sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feed_order(version: str = "version") -> Column:
    """Ordering key whose minimum is the record to keep: highest version, then earliest arrival."""
    return F.struct((-F.col(version)).alias("neg_version"), F.col("file_name"), F.col("record_no"))


def choose_current(valid: DataFrame, payload: dict[str, Column] | None = None, ties: str = "first") -> DataFrame:
    """One row per ``id``: the kept record's ``version``, ``file_name``, ``record_no``,
    the requested payload columns, and ``arrivals`` (valid records of that id).

    The highest version wins. Among equal versions the earliest arrival wins
    (``ties="first"``), or the latest (``ties="last"``), which lets a record
    re-issued with the same version replace the earlier one. Only the payload
    the caller names travels through the shuffle.
    """
    payload = payload or {}
    value = F.struct(
        F.col("version"),
        F.col("file_name"),
        F.col("record_no"),
        *[c.alias(name) for name, c in payload.items()],
    )
    if ties == "first":
        kept = F.min_by(value, feed_order())
    elif ties == "last":
        kept = F.max_by(value, F.struct(F.col("version"), F.col("file_name"), F.col("record_no")))
    else:
        raise ValueError(f"ties must be 'first' or 'last', not {ties!r}")
    chosen = valid.groupBy("id").agg(
        kept.alias("kept"),
        F.count(F.lit(1)).alias("arrivals"),
    )
    return chosen.select("id", "kept.*", "arrivals")


def keep_latest_stored(store: DataFrame) -> DataFrame:
    """One row per id of a stored article table: highest version, then latest ``loaded_at``.

    A stored table can hold an id twice after a retried write; this picks the
    row a reader should trust. Aggregated, so hot ids are combined map-side.
    """
    order = F.struct(F.col("version"), F.col("loaded_at"))
    cols = [c for c in store.columns if c != "id"]
    chosen = store.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("row"))
    return chosen.select("id", "row.*")
