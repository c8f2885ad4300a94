"""Spark jobs against the plain-Python reading of the same feed."""

import pytest

from citeweave import jobs
from tests import brute

FOLDERS = ["sf001", "odd"]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    cits = brute.citations(folder)
    return folder, cits, brute.current(cits)


def test_latest_version(spark, case):
    folder, _, cur = case
    got = rows(jobs.latest_version(spark, folder), "id", "version", "file_name", "record_no", "arrivals")
    want = sorted((k, c.version, c.file_name, c.record_no, n) for k, (c, n) in cur.items())
    assert got == want


def test_quarantine_reasons(spark, case):
    folder, cits, _ = case
    got = rows(jobs.quarantine_invalid(spark, folder), "file_name", "record_no", "reason")
    want = sorted((c.file_name, c.record_no, c.reason) for c in cits if c.reason)
    assert got == want


def test_project_articles(spark, case):
    folder, cits, _ = case
    got = rows(jobs.project_articles(spark, folder), "file_name", "record_no", "id", "version", "title", "pub_year", "retracted")
    want = sorted(
        (c.file_name, c.record_no, c.id, c.version, c.title(), c.pub_year(), c.retracted()) for c in cits if c.reason is None
    )
    assert got == want


def test_assemble_abstracts(spark, case):
    folder, cits, _ = case
    got = rows(jobs.assemble_abstracts(spark, folder), "file_name", "record_no", "full_abstract")
    want = sorted((c.file_name, c.record_no, c.abstract()) for c in cits if c.well_formed and c.article is not None)
    assert got == want


def test_unnest_keywords(spark, case):
    folder, _, cur = case
    got = rows(jobs.unnest_keywords(spark, folder), "article_id", "pos", "owner", "major_topic", "name")
    want = sorted((k, i, *kw) for k, (c, _) in cur.items() for i, kw in enumerate(c.keywords()))
    assert got == want


def test_unnest_authors(spark, case):
    folder, _, cur = case
    cols = ("article_id", "pos", "last_name", "first_name", "collective_name", "identifier", "identifier_source", "affiliation")
    got = rows(jobs.unnest_authors(spark, folder), *cols)
    want = sorted((k, i, *a) for k, (c, _) in cur.items() for i, a in enumerate(c.authors()))
    assert got == want


def test_citation_edges(spark, case):
    folder, _, cur = case
    got = rows(jobs.citation_edges(spark, folder), "article_id", "pos", "cited_pmid")
    want = sorted((k, pos, p) for k, (c, _) in cur.items() for pos, p in c.cites())
    assert got == want


def test_abstract_sections(spark, case):
    folder, _, cur = case
    got = rows(jobs.unnest_abstract_sections(spark, folder), "article_id", "ord", "label", "nlm_category", "text")
    want = sorted((k, i, *s) for k, (c, _) in cur.items() for i, s in enumerate(c.sections()))
    assert got == want


def test_article_journal(spark, case):
    folder, _, cur = case
    got = rows(jobs.article_journal(spark, folder), "article_id", "journal_key")
    want = sorted((k, c.journal_key()) for k, (c, _) in cur.items())
    assert got == want


def test_medline_years(spark, case):
    folder, _, _ = case
    got = rows(jobs.medline_years(spark, folder), "medline_date", "year")
    assert got and all(y == brute.medline_year(md) for md, y in got)
