"""Pruning the parse schema to what a job reads."""

from pyspark.sql import functions as F

from citeweave.functions.dates import publication_year
from citeweave.sources.schema import BASE_PATHS, has_path, pruned_schema, referenced_paths


def test_referenced_paths_from_expressions(spark):
    d = F.col("mc.Article.Journal.JournalIssue.PubDate")
    cols = [
        F.col("mc.Article")["Journal"]["ISSN"],
        publication_year(d["Year"], d["MedlineDate"]),
        F.transform("mc.MeshHeadingList.MeshHeading", lambda h: h["DescriptorName"]["_UI"]),
        F.col("pd.ArticleIdList.ArticleId"),
    ]
    paths = referenced_paths(cols)
    assert ("MedlineCitation", "Article", "Journal", "ISSN") in paths
    assert ("MedlineCitation", "Article", "Journal", "JournalIssue", "PubDate", "Year") in paths
    assert ("MedlineCitation", "MeshHeadingList", "MeshHeading") in paths
    assert ("PubmedData", "ArticleIdList", "ArticleId") in paths
    assert referenced_paths([F.col("mc")]) == {("MedlineCitation",)}
    assert referenced_paths([F.col("id"), F.col("file_name")]) == set()


def test_pruned_schema_keeps_base_and_requested_subtrees(spark):
    s = pruned_schema([("MedlineCitation", "KeywordList")])
    for path in BASE_PATHS:
        assert has_path(s, path)
    assert has_path(s, ("MedlineCitation", "KeywordList", "Keyword"))
    assert not has_path(s, ("MedlineCitation", "Article", "ArticleTitle"))
    assert not has_path(s, ("PubmedData",))
    assert "_corrupt_record" in s.fieldNames()
    full = pruned_schema(None)
    assert has_path(full, ("PubmedData", "ArticleIdList", "ArticleId"))
    assert pruned_schema([("MedlineCitation",)])["MedlineCitation"] == full["MedlineCitation"]
