"""A table in id ranges: changes rewrite what they touch, lookups read what they need."""

import glob

import pyarrow.parquet as pq
import pytest

from citeweave.plans import ranges

# A citation made up for the test.
ARTICLE = '<PubmedArticle><MedlineCitation><PMID Version="{}">{}</PMID><Article><Journal><ISSN>1</ISSN></Journal><ArticleTitle>new</ArticleTitle></Article></MedlineCitation></PubmedArticle>'


@pytest.fixture
def table(spark, tmp_path):
    rows = spark.range(0, 50_000, 5).selectExpr("id", "2 AS version", "concat('t', id) AS title", "'f' AS source_file", "timestamp'2020-01-01' AS loaded_at")
    return ranges.create(ranges.stored_current(rows), str(tmp_path / "articles"), width=10_000)


def _folders(old, new):
    return {k for k in old.folders.keys() | new.folders.keys() if old.folders.get(k) != new.folders.get(k)}


def test_one_article_rewrites_one_range(spark, table):
    rows = [("u1", 1, ARTICLE.format(3, 20_005)), ("u1", 2, ARTICLE.format(2, 10)), ("u1", 3, ARTICLE.format(1, 20_000))]
    after = ranges.upsert_articles(table, spark.createDataFrame(rows, "file_name string, record_no int, record_xml string"))
    assert _folders(table, after) == {2}
    assert {r.id: r.title for r in after.rows().where("title = 'new'").collect()} == {20_005: "new"}
    assert after.rows().count() == table.rows().count() == 10_000
    again = ranges.upsert_articles(after, spark.createDataFrame(rows, "file_name string, record_no int, record_xml string"))
    assert _folders(after, again) == set() and again.version == 2


def test_deleted_keys(spark, table):
    keys = spark.createDataFrame([(5,), (6,), (5,), (49_995,), (None,), (900_000,)], "id bigint")
    after, missing = ranges.delete_keys(table, keys)
    assert _folders(table, after) == {0, 4} and {r.id for r in missing.where("id IS NOT NULL").collect()} == {6, 900_000}
    assert after.rows().count() == 9_998 and ranges.RangeTable(spark, table.root, 0).rows().count() == 10_000
    emptied, _ = ranges.delete_keys(after, after.rows())
    assert emptied.folders == {} and emptied.rows().count() == 0 and ranges.RangeTable(spark, table.root).version == 2


def test_lookup_reads_few_files(spark, table, monkeypatch):
    keys = spark.createDataFrame([(5,), (7,), (12_340,), (None,)], "id bigint")
    found = table.lookup(keys)
    assert {r.id for r in found.collect()} == {5, 12_340} and {f.split("id_range=")[1][0] for f in found.inputFiles()} == {"0", "1"}
    assert "PushedFilters: [In(id" in found._jdf.queryExecution().executedPlan().toString()
    column = pq.ParquetFile(glob.glob(f"{table.root}/data/*/id_range=0/*.parquet")[0]).metadata.row_group(0).column(0)
    assert column.path_in_schema == "id" and column.statistics.max < 10_000
    monkeypatch.setattr(ranges, "PUSHED_KEYS", 1)
    assert {r.id for r in table.lookup(keys).collect()} == {5, 12_340}
