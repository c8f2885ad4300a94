"""The term index and descriptor mentions against a plain reading of every citation."""

import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citeweave import jobs
from citeweave.operators import search
from tests import brute


def _terms(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _texts(folder):
    """Current articles: id, terms of the title and of each abstract section, heading UIs."""
    raw = {(r["file_name"], r["record_no"]): r["record_xml"] for r in brute.table(folder, "feed_records")}
    for k, (c, _) in brute.current(brute.citations(folder)).items():
        article = ET.fromstring(raw[c.file_name, c.record_no]).find("MedlineCitation")
        title = article.find("Article/ArticleTitle")
        sections = article.findall("Article/Abstract/AbstractText")
        headings = {d.get("UI") for d in article.findall("MeshHeadingList/MeshHeading/DescriptorName")}
        yield k, _terms("" if title is None else "".join(title.itertext())), [_terms("".join(s.itertext())) for s in sections], headings


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_search_index(spark, folder):
    want = {}
    for k, title, sections, _ in _texts(folder):
        title, rest = Counter(title), Counter(t for s in sections for t in s)
        want |= {(t, k): (title[t], rest[t]) for t in title | rest}
    got = {(r.term, r.article_id): (r.title_hits, r.abstract_hits) for r in jobs.search_index(spark, folder).collect()}
    assert got == want


def test_terms_are_counted_article_by_article(spark, sf001):
    """Only the choice of current versions groups rows: a table of all terms of a task's articles would grow with the feed."""
    plan = search.search_index(jobs.read_feed(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_descriptor_mentions(spark, folder):
    phrases = {}
    for r in brute.table(folder, "mesh_vocab"):
        for name in [r["descriptor_name"], *(r["entry_terms"] if r["entry_terms"] is not None else [])]:
            if r["descriptor_ui"] is not None and name is not None and _terms(name):
                phrases.setdefault(tuple(_terms(name)), set()).add(r["descriptor_ui"])
    sizes, want = {len(p) for p in phrases}, {}
    for k, title, sections, headings in _texts(folder):
        places = {(ui, s, i) for s, text in enumerate([title, *sections]) for i in range(len(text)) for n in sizes for ui in phrases.get(tuple(text[i : i + n]), ()) if i + n <= len(text)}
        want |= {(k, ui): (n, ui in headings) for ui, n in Counter(p[0] for p in places).items()}
    got = {(r.article_id, r.descriptor_ui): (r.mentions, r.in_headings) for r in jobs.descriptor_mentions(spark, folder).collect()}
    assert want and got == want


def test_mentions_are_counted_article_by_article(spark, sf001):
    """Only the choice of current versions groups rows. A vocabulary too large for one task gives the same mentions."""
    records, vocabulary = jobs.read_feed(spark, sf001), jobs.read_table(spark, sf001, "mesh_vocab")
    found = search.descriptor_mentions(records, vocabulary)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    joined = search.descriptor_mentions(records, vocabulary, broadcast_phrases=0)
    assert sorted(found.collect()) == sorted(joined.collect())


def test_mentions_without_phrases_or_texts(spark, sf001):
    records, vocabulary = jobs.read_feed(spark, sf001), jobs.read_table(spark, sf001, "mesh_vocab")
    assert search.descriptor_mentions(records, vocabulary.limit(0)).isEmpty()
    assert search.descriptor_mentions(records.limit(0), vocabulary).isEmpty()


def test_markup_escapes_and_cdata(spark):
    # Texts made up for the test.
    texts = ["H<sub>2</sub>O", "a&amp;lt;b", "x<![CDATA[<i>&amp;y</i>]]>z", "caf&#233;s &#x1F600;&#xe9;", "<i a='>'>q</i><!-- no <b> -->r; s&gt;t", "A1 b-C", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r[0] for r in rows.orderBy("k").select(search.markup_terms(search.escape_cdata(F.col("t")))).collect()]
    assert got == [["h2o"], ["a", "lt", "b"], ["x", "i", "amp", "y", "i", "z"], ["cafés", "😀é"], ["qr", "s", "t"], ["a1", "b", "c"], []]


def test_finding_a_term_reads_part_of_the_index(spark, tmp_path):
    index = spark.range(20_000).selectExpr("concat('t', id % 5000) AS term", "id AS article_id", "1L AS title_hits", "0L AS abstract_hits")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that this little index has several files
    try:
        search.write_index(index, str(tmp_path / "index"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = search.articles_with(spark, str(tmp_path / "index"), "T17, t17!")
    assert [r.article_id for r in found.collect()] == [17, 5017, 10017, 15017]
    files = spark.read.parquet(str(tmp_path / "index")).select("term", F.input_file_name().alias("file"))
    assert files.where("term = 't17'").select("file").distinct().count() == 1 < files.select("file").distinct().count()
