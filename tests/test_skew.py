"""A PMID that arrives thousands of times is chosen correctly and combined before the shuffle."""

from citeweave.operators.citations import current_articles
from citeweave.sources.feed import with_kind

# Citations made up for the test: minimal records with a PMID, a version and a journal.
TEMPLATE = (
    '<PubmedArticle><MedlineCitation><PMID Version="{v}">{pmid}</PMID>'
    "<Article><Journal><ISSN>0000-0000</ISSN></Journal><ArticleTitle>t{n}</ArticleTitle></Article>"
    "</MedlineCitation></PubmedArticle>"
)


def test_hot_pmid(spark):
    rows = []
    for n in range(6000):
        # PMID 1 is the hot key; its versions cycle 0..6, so version 6 first appears at n = 6.
        rows.append(("f1.xml", n + 1, TEMPLATE.format(v=n % 7, pmid=1, n=n)))
    for n in range(50):
        rows.append(("f2.xml", n + 1, TEMPLATE.format(v=1, pmid=100 + n, n=n)))
    feed = with_kind(spark.createDataFrame(rows, "file_name string, record_no int, record_xml string"))
    cur = current_articles(feed, {})
    got = {r.id: (r.version, r.file_name, r.record_no, r.arrivals) for r in cur.collect()}
    assert got[1] == (6, "f1.xml", 7, 6000)
    assert len(got) == 51
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan
