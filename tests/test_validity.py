"""One rule decides which records are valid, whatever a job reads of them. All records here are made up."""

import pytest

from citeweave.operators import citations
from citeweave.plans import load

ARTICLE = (
    '<PubmedArticle><MedlineCitation><PMID Version="1">{pmid}</PMID><Article><Journal><ISSN>1</ISSN></Journal>'
    "<ArticleTitle>{title}</ArticleTitle><Abstract><AbstractText>{text}</AbstractText></Abstract></Article></MedlineCitation></PubmedArticle>{after}"
)
# Title, abstract, what follows the record, and the abstract that a load stores (None: the record is malformed).
CASES = [
    ("plain", "plain", "", " plain"),
    ("a <i>b</i> &lt; c", "x<sub>2</sub>", "", " x<sub>2</sub>"),
    ("salt & pepper", "bare ampersand in the title", "", None),
    ("an <b>unclosed tag", "text", "", None),
    ("line before", "\n<![CDATA[a < b]]>", "", " \na < b"),
    ("text around", "see <![CDATA[<i>this</i>]]> here", "", " see <i>this</i> here"),
    ("trailing text", "text", "</PubmedArticle>", None),
    ("trailing words", "text", " words", None),
    ("trailing comment", "text", "\n<!-- end -->\n", " text"),
    ("trailing comment with a tag", "text", "<!-- </PubmedArticle -->", " text"),
    ("section cut short", "see <![CDATA[this", "", None),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [("f1n1.xml", k, ARTICLE.format(pmid=k, title=title, text=text, after=after)) for k, (title, text, after, _) in enumerate(CASES, 1)]
    return spark.createDataFrame(rows, "file_name string, record_no int, record_xml string").cache()


def test_every_job_finds_the_same_valid_records(spark, records, tmp_path):
    valid = {k for k, case in enumerate(CASES, 1) if case[3] is not None}
    assert {r.id for r in citations.current_articles(records).collect()} == valid
    written = load.load_feed(records, str(tmp_path / "loaded"))
    assert {r.id for r in written["articles"].collect()} == valid
    assert {r.record_no for r in written["quarantine"].collect()} == set(range(1, len(CASES) + 1)) - valid
    assert {r.record_no for r in citations.quarantine_invalid(records).collect()} == set(range(1, len(CASES) + 1)) - valid
    counts = [r.quarantined for r in citations.load_statistics(records).collect()]
    assert counts == [len(CASES) - len(valid)] * 2


def test_texts_are_stored_as_written(records):
    got = {r.id: r.abstract for r in load.title_abstract(records).collect()}
    assert got == {k: case[3] for k, case in enumerate(CASES, 1) if case[3] is not None}


def test_a_child_table_reads_only_its_part_of_the_citations(records, tmp_path, capsys):
    current = load.load_feed(records, str(tmp_path / "parts"))["current"]
    load.child_tables(current)["genes"].explain("formatted")
    plan = capsys.readouterr().out
    assert "GeneSymbol" in plan
    assert "AuthorList" not in plan
