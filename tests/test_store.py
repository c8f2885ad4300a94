"""Keyed jobs on the stored table and vocabulary against their reference SQL, run by DuckDB."""

import math
import os

import duckdb
import pytest

from citeweave import jobs
from citeweave.operators import analytics, citations, store

TABLES = ["feed_records", "feed_files", "mesh_vocab", "article_store", "key_requests"]

CASES = [
    ("loaded_ids", jobs.loaded_ids, store.LOADED_IDS_SQL),
    ("key_violations", jobs.key_violations, store.KEY_VIOLATIONS_SQL),
    ("validate_rows", jobs.validate_rows, store.VALIDATE_ROWS_SQL),
    ("lookup_by_key", jobs.lookup_by_key, store.LOOKUP_BY_KEY_SQL),
    ("exists_by_key", jobs.exists_by_key, store.EXISTS_BY_KEY_SQL),
    ("delete_by_key", jobs.delete_by_key, store.DELETE_BY_KEY_SQL),
    ("hot_requests", jobs.hot_requests, analytics.HOT_REQUESTS_SQL),
    ("load_vocabulary", jobs.load_vocabulary, analytics.LOAD_VOCABULARY_SQL),
    ("source_lineage", jobs.source_lineage, citations.SOURCE_LINEAGE_SQL),
    ("medline_years", jobs.medline_years, citations.MEDLINE_YEARS_SQL),
    ("scan_deletions", jobs.scan_deletions, citations.SCAN_DELETIONS_SQL),
]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, request, folder_fixture, name, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    cols, want = duck(folder, sql)
    df = job(spark, folder)
    assert df.columns == cols
    assert bag(tuple(r) for r in df.collect()) == bag(want)
