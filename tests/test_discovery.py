"""Journal impact, hidden links and suggested headings against plain Python, or against what they promise."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from citeweave import jobs
from citeweave.operators import discovery
from tests import brute


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _current(folder):
    return {k: c for k, (c, _) in brute.current(brute.citations(folder)).items()}


def test_journal_impact(spark, folder):
    cur = {k: c for k, c in _current(folder).items() if c.pub_year() is not None}
    last = max(c.pub_year() for c in cur.values())
    items, cited = Counter(), Counter()
    for c in cur.values():
        items.update((c.journal_key(), y) for y in (c.pub_year() + 1, c.pub_year() + 2) if y <= last)
    for k, c in cur.items():
        cited.update((cur[i].journal_key(), c.pub_year()) for i in {pmid for _, pmid in c.cites()} & cur.keys() if c.pub_year() - cur[i].pub_year() in (1, 2))
    got = {(r.journal_key, r.year): (r.items, r.citations, r.impact) for r in jobs.journal_impact(spark, folder).collect()}
    assert got == {k: (n, cited[k], cited[k] / n) for k, n in items.items()}


def _hidden(sets, least, top):
    met = Counter(p for s in sets for p in combinations(sorted(s), 2))
    linked = defaultdict(set)
    for (a, b), n in met.items():
        if n >= least:
            linked[a].add(b)
            linked[b].add(a)
    found = [(-len(via), a, b, sorted(via)) for a, b in combinations(sorted(linked), 2) if (a, b) not in met and (via := linked[a] & linked[b])]
    return [(n, a, b, -count, via) for n, (count, a, b, via) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize(("least", "top", "block"), [(5, 100, 1_024), (1, 40, 50), (2, 7, 16)])
def test_hidden_links(spark, folder, least, top, block):
    sets = [{u for u in c.heading_uis() if u is not None} for c in _current(folder).values()]
    got = discovery.hidden_links(jobs.read_feed(spark, folder), least, top, block).orderBy("rnk").collect()
    assert [tuple(r) for r in got] == _hidden(sets, least, top)


def test_suggested_headings(spark, folder):
    rows = jobs.suggest_headings(spark, folder).collect()
    cur = {k: {u for u in c.heading_uis() if u is not None} for k, c in _current(folder).items()}
    learned = Counter(u for k, uis in cur.items() if k % 10 for u in uis)
    asked = {k: bool(uis) for k, uis in cur.items() if not uis or k % 10 == 0}
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.article_id, r.rnk)):
        assert r.test == asked[r.article_id]
        found[r.article_id].append(r)
    for k in asked:
        mine = found[k]
        assert [r.rnk for r in mine] == list(range(1, min(10, len(learned)) + 1)) and {r.descriptor_ui for r in mine} <= learned.keys()
        assert len({r.descriptor_ui for r in mine}) == len(mine) and all(a.score >= b.score for a, b in zip(mine, mine[1:]))
    usual = {u for u, _ in learned.most_common(10)}
    tests = [k for k, test in asked.items() if test]
    assert sum(r.descriptor_ui in cur[k] for k in tests for r in found[k]) >= 0.9 * sum(len(usual & cur[k]) for k in tests)


def test_a_telling_term_brings_its_heading(spark):
    # Made-up citations: headings D0 to D19 are everywhere, and D99 goes with the word "zebrafish".
    xml = (
        "<PubmedArticle><MedlineCitation><PMID>{}</PMID><Article><Journal><ISSN>1</ISSN></Journal><ArticleTitle>on {} of things</ArticleTitle></Article>"
        "<MeshHeadingList>{}</MeshHeadingList></MedlineCitation></PubmedArticle>"
    )
    heading = '<MeshHeading><DescriptorName UI="{}">x</DescriptorName></MeshHeading>'.format
    rows = []
    for k in range(1, 1_200):
        fish = k % 7 == 1
        uis = [f"D{(k + n) % 20}" for n in range(12)] + ["D99"] * fish
        rows.append(("n1", k, xml.format(k, "zebrafish" if fish or k == 1_196 else "mice", "".join(map(heading, uis)) if k < 1_190 else "")))
    got = discovery.suggest_headings(spark.createDataFrame(rows, "file_name string, record_no int, record_xml string")).where("NOT test").collect()
    assert {r.article_id for r in got if r.descriptor_ui == "D99"} == {1_191, 1_196, 1_198} and len(got) == 100


def test_pairs_of_terms_and_headings_are_counted_in_bounded_parts(monkeypatch):
    # Made-up articles. "b" counts only with headings of two articles or more.
    monkeypatch.setattr(discovery.PairCounter, "HELD", 3)
    articles = [(["a", "b", "rare"], ["D1", "D2"]), (["a"], ["D1"]), ([], ["D1"]), (["b", "a"], ["D1", "D3"])]
    batches = [pa.RecordBatch.from_pylist([{"terms": t, "uis": u} for t, u in part]) for part in (articles[:2], articles[2:])]
    counter = discovery.PairCounter(pa.array(["a", "b"]), pa.array(["D1", "D2", "D3"]), np.array([4, 1, 1]), np.array([0, 2]))
    parts, got = list(counter.count(iter(batches))), Counter()
    for row in (r for part in parts for r in part.to_pylist()):
        got[row["pair"]] += row["k"]
    assert len(parts) > 1 and got == {0: 3, 1: 1, 2: 1, 3: 2}


def test_pairs_leave_spark_counted(spark, sf001):
    """A row per article, term and heading would grow with the feed many times over."""
    plan = discovery.suggest_headings(jobs.read_feed(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(uis" not in plan
