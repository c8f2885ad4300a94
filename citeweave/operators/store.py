"""Keyed operations against the stored article table.

Requests arrive as a table of keys, so every lookup, existence test and
delete is a join of two tables rather than one statement per key. The store
is cut down to the requested ids first, then aggregated to one row per id,
which bounds the join for ids that were written more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared column ranges of the article table: unsigned widths of the source
# model (id 32-bit, version and day 8-bit, year 16-bit).
ID_MAX = 2**32 - 1
VERSION_MAX = 255
YEAR_MAX = 65535
DAY_MAX = 255


def loaded_ids(store: DataFrame) -> DataFrame:
    """Distinct stored ids with the best stored version and the number of copies."""
    return store.groupBy("id").agg(F.max("version").alias("version"), F.count(F.lit(1)).alias("copies"))


def key_violations(store: DataFrame) -> DataFrame:
    """Ids stored more than once, with the number of copies and of distinct versions."""
    return (
        store.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("version").alias("versions"))
        .where(F.col("copies") > 1)
    )


def validate_rows(store: DataFrame) -> DataFrame:
    """Rows breaking a declared rule, each with the names of the broken columns in rule order."""
    rules = [
        ("id", F.col("id").isNull() | (F.col("id") < 0) | (F.col("id") > ID_MAX)),
        ("version", F.col("version").isNull() | (F.col("version") < 0) | (F.col("version") > VERSION_MAX)),
        ("pub_year", F.col("pub_year").isNotNull() & ((F.col("pub_year") < 0) | (F.col("pub_year") > YEAR_MAX))),
        ("pub_day", F.col("pub_day").isNotNull() & ((F.col("pub_day") < 0) | (F.col("pub_day") > DAY_MAX))),
        (
            "date_revised",
            F.col("date_revised").isNotNull() & ((F.col("date_revised") < 10_000_000) | (F.col("date_revised") > 99_999_999)),
        ),
    ]
    errors = F.filter(
        F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]),
        lambda e: e.isNotNull(),
    )
    return store.select("id", errors.alias("errors")).where(F.size("errors") > 0)


def _requested(store: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored rows that some request names, so that the rest of the store is neither grouped nor shuffled."""
    return store.join(requests.select(F.col("pmid").alias("id")).distinct(), "id", "left_semi")


def _per_id(store: DataFrame) -> DataFrame:
    return store.groupBy("id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.first("title").alias("title"),
        F.first("version").alias("version"),
    )


def lookup_by_key(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Answer ``get`` requests: match count, status, and the row when exactly one matches."""
    gets = requests.where(F.col("action") == F.lit("get")).select("request_id", "pmid")
    per = _per_id(_requested(store, gets))
    joined = gets.join(per, gets["pmid"] == per["id"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0))
    one = matches == 1
    return joined.select(
        "request_id",
        "pmid",
        matches.alias("matches"),
        F.when(one, "found").when(matches == 0, "missing").otherwise("ambiguous").alias("status"),
        F.when(one, F.col("title")).alias("title"),
        F.when(one, F.col("version")).alias("version"),
    )


def exists_by_key(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Answer ``exists`` requests: whether the requested id is stored."""
    asks = requests.where(F.col("action") == F.lit("exists")).select("request_id", "pmid")
    ids = _requested(store.select("id"), asks).distinct().withColumn("present", F.lit(True))
    joined = asks.join(ids, asks["pmid"] == ids["id"], "left")
    return joined.select("request_id", "pmid", F.coalesce("present", F.lit(False)).alias("present"))


def deleted_keys(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("action") == F.lit("delete")) & F.col("pmid").isNotNull()).select(F.col("pmid").alias("id")).distinct()


def delete_by_key(requests: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``delete`` requests: ``(remaining rows, deleted keys that matched no row)``."""
    keys = deleted_keys(requests)
    remaining = store.join(keys, "id", "left_anti")
    missing = keys.join(store.select("id"), "id", "left_anti")
    return remaining, missing


def append_rows(candidates: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into ``(decisions, appended)`` against the stored ids.

    ``decisions`` has one row per candidate with ``appended``; ``appended``
    holds the accepted rows only. A candidate whose id is already stored is
    rejected, so the appended table never gains a duplicate key.
    """
    ids = store.select("id").distinct().withColumn("stored", F.lit(True))
    decided = candidates.join(ids, "id", "left").withColumn("appended", F.col("stored").isNull()).drop("stored")
    return decided, decided.where(F.col("appended")).drop("appended")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the keyed jobs above return; tests compare the jobs with these.

LOADED_IDS_SQL = """
SELECT id, max(version) AS version, count(*) AS copies
FROM article_store GROUP BY id
"""

KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT version) AS versions
FROM article_store GROUP BY id HAVING count(*) > 1
"""

VALIDATE_ROWS_SQL = """
SELECT id, errors FROM (
  SELECT id, list_filter([
    CASE WHEN id IS NULL OR id < 0 OR id > 4294967295 THEN 'id' END,
    CASE WHEN version IS NULL OR version < 0 OR version > 255 THEN 'version' END,
    CASE WHEN pub_year IS NOT NULL AND (pub_year < 0 OR pub_year > 65535) THEN 'pub_year' END,
    CASE WHEN pub_day IS NOT NULL AND (pub_day < 0 OR pub_day > 255) THEN 'pub_day' END,
    CASE WHEN date_revised IS NOT NULL AND (date_revised < 10000000 OR date_revised > 99999999) THEN 'date_revised' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM article_store
) WHERE len(errors) > 0
"""

LOOKUP_BY_KEY_SQL = """
WITH per AS (
  SELECT id, count(*) AS matches, any_value(title) AS title, any_value(version) AS version
  FROM article_store GROUP BY id
)
SELECT r.request_id, r.pmid, coalesce(p.matches, 0) AS matches,
  CASE WHEN coalesce(p.matches, 0) = 1 THEN 'found' WHEN coalesce(p.matches, 0) = 0 THEN 'missing' ELSE 'ambiguous' END AS status,
  CASE WHEN p.matches = 1 THEN p.title END AS title,
  CASE WHEN p.matches = 1 THEN p.version END AS version
FROM key_requests r LEFT JOIN per p ON r.pmid = p.id
WHERE r.action = 'get'
"""

EXISTS_BY_KEY_SQL = """
SELECT r.request_id, r.pmid, coalesce(r.pmid IN (SELECT id FROM article_store), false) AS present
FROM key_requests r WHERE r.action = 'exists'
"""

DELETE_BY_KEY_SQL = """
SELECT id, version, title, source_file, loaded_at FROM article_store
WHERE id NOT IN (SELECT pmid FROM key_requests WHERE action = 'delete' AND pmid IS NOT NULL)
"""
