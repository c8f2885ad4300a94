"""Reports over current articles against plain-Python computations of the same feed."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from citeweave import jobs
from citeweave.operators import analytics
from citeweave.session import checkpoint_root
from citeweave.sources.feed import read_feed
from tests import brute

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, brute.current(brute.citations(folder))


def as_dict(df, key, *values):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key)
        assert k not in out, f"key {k} twice"
        out[k] = tuple(r[c] for c in values)
    return out


def test_top_keywords_per_year(spark, case):
    folder, cur = case
    per = defaultdict(set)
    for k, (c, _) in cur.items():
        if c.retracted() or c.pub_year() is None:
            continue
        for _, _, name in c.keywords():
            per[(c.pub_year(), name)].add(k)
    by_year = defaultdict(list)
    for (year, name), ids in per.items():
        by_year[year].append((-len(ids), name))
    want = {}
    for year, items in by_year.items():
        for rnk, (neg, name) in enumerate(sorted(items)[:3], start=1):
            want[(year, rnk)] = (name, -neg)
    assert as_dict(jobs.top_keywords_per_year(spark, folder), ("pub_year", "rnk"), "name", "articles") == want


def _cited(cur):
    edges = set()
    for k, (c, _) in cur.items():
        for _, p in c.cites():
            if p != k:
                edges.add((k, p))
    return edges


def test_most_cited_articles(spark, case):
    folder, cur = case
    citing = defaultdict(int)
    for _, p in _cited(cur):
        citing[p] += 1
    ranked = sorted(citing.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    want = {(i,): (p, n, p in cur) for i, (p, n) in enumerate(ranked, start=1)}
    assert as_dict(jobs.most_cited_articles(spark, folder), ("rnk",), "cited_pmid", "citing", "in_feed") == want


def test_citation_counts(spark, case):
    folder, cur = case
    want = {(k,): (sum(1 for t, _ in c.comments() if t == "Cites"),) for k, (c, _) in cur.items()}
    assert as_dict(jobs.citation_counts(spark, folder), ("id",), "cites") == want


def test_journal_year_output(spark, case):
    folder, cur = case
    acc = defaultdict(lambda: [0, 0])
    for c, _ in cur.values():
        a = acc[(c.journal_key(), c.pub_year())]
        a[0] += 1
        a[1] += int(c.retracted())
    want = {k: (n, r, r / n) for k, (n, r) in acc.items()}
    got = as_dict(jobs.journal_year_output(spark, folder), ("journal_key", "pub_year"), "articles", "retracted", "retracted_share")
    assert got == want


def test_mesh_cooccurrence(spark, case):
    folder, cur = case
    sets = {k: {u for u in c.heading_uis() if u is not None} for k, (c, _) in cur.items()}
    with_any = sum(1 for c, _ in cur.values() if c.heading_uis())
    per_ui = defaultdict(int)
    pairs = defaultdict(int)
    for uis in sets.values():
        for u in uis:
            per_ui[u] += 1
        ordered = sorted(uis)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1 :]:
                pairs[(a, b)] += 1
    want = {p: n for p, n in pairs.items() if n >= 5}
    got = as_dict(jobs.mesh_cooccurrence(spark, folder), ("ui_a", "ui_b"), "articles", "lift")
    assert {k: v[0] for k, v in got.items()} == want
    for (a, b), (n, lift) in got.items():
        assert lift == pytest.approx(n * with_any / (per_ui[a] * per_ui[b]), rel=1e-12)


def _author_truth(cur):
    arts = defaultdict(set)
    members = defaultdict(set)
    for k, (c, _) in cur.items():
        for key in c.author_keys():
            arts[key].add(k)
            members[k].add(key)
    co = {key: set() for key in arts}
    for keys in members.values():
        for key in keys:
            co[key] |= keys
    return {key: (len(arts[key]), len(co[key]) - 1) for key in arts}


@pytest.mark.parametrize("heavy", [2, 64, 1_000_000])
def test_author_collaboration(spark, case, heavy):
    folder, cur = case
    df = analytics.author_collaboration(read_feed(spark, folder), heavy_authors=heavy)
    got = as_dict(df, ("last_name", "first_name", "collective_name", "identifier"), "articles", "coauthors")
    assert got == _author_truth(cur)


def test_large_articles_need_no_room_for_author_pairs(spark, monkeypatch):
    """Each of 60 articles, made up for the test, lists another half of 600 authors."""
    rng, co = random.Random(5), defaultdict(set)
    listed = {article: rng.sample(range(600), 300) for article in range(60)}
    for names in listed.values():
        for name in names:
            co[name].update(names)
    rows = [(article, str(name), None, None, None) for article, names in listed.items() for name in names]
    authors = spark.createDataFrame(rows, "article_id long, last_name string, first_name string, collective_name string, identifier string")
    monkeypatch.setattr(analytics, "current_with", lambda records, _: records)
    monkeypatch.setattr(analytics, "unnest_authors", lambda current: current)

    def stored():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*") if f.is_file())

    before = stored()
    got = {int(r.last_name): r.coauthors for r in analytics.author_collaboration(authors).collect()}
    assert got == {name: len(others) - 1 for name, others in co.items()}
    assert stored() - before < 2_000_000


def _graph(cur):
    nodes = sorted(cur)
    edges = {(s, d) for s, d in _cited(cur) if d in cur}
    return nodes, edges


def test_citation_components(spark, case):
    folder, cur = case
    nodes, edges = _graph(cur)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {(n,): (min(g), len(g)) for g in groups.values() for n in g}
    assert as_dict(jobs.citation_components(spark, folder), ("id",), "component", "size") == want


def test_citation_pagerank(spark, case):
    folder, cur = case
    nodes, edges = _graph(cur)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for s, d in edges:
        out[index[s]].append(index[d])
    rank = np.full(n, 1.0 / n)
    while True:
        new = np.zeros(n)
        dangling = 0.0
        for i in range(n):
            if out[i]:
                for j in out[i]:
                    new[j] += rank[i] / len(out[i])
            else:
                dangling += rank[i]
        new = (1 - 0.85) / n + 0.85 * (new + dangling / n)
        done = np.max(np.abs(new - rank)) <= 1e-10
        rank = new
        if done:
            break
    got = as_dict(jobs.citation_pagerank(spark, folder), ("id",), "rank")
    assert set(got) == {(x,) for x in nodes}
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0, abs=1e-9)
    for x in nodes:
        assert got[(x,)][0] == pytest.approx(rank[index[x]], abs=1e-9)


def test_heavy_keywords(spark, case):
    folder, cur = case
    uses = defaultdict(int)
    for c, _ in cur.values():
        for _, _, name in c.keywords():
            uses[name.strip(" ").lower()] += 1
    total = sum(uses.values())
    got = as_dict(jobs.heavy_keywords(spark, folder), ("name",), "uses")
    for name, n in uses.items():
        if n >= 0.001 * total:
            assert (name,) in got
        if n < 0.0009 * total:
            assert (name,) not in got
    for (name,), (est,) in got.items():
        assert uses[name] <= est <= uses[name] + 0.0001 * total


def test_approx_distinct_authors(spark, case):
    folder, cur = case
    per = defaultdict(set)
    for c, _ in cur.values():
        for key in c.author_keys():
            per[c.journal_key()].add(key)
    got = as_dict(jobs.approx_distinct_authors(spark, folder), ("journal_key",), "authors")
    assert set(got) == {(j,) for j in per}
    for j, keys in per.items():
        est, exact = got[(j,)][0], len(keys)
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_cites_retracted(spark, case):
    folder, cur = case
    want = {(k, p): (cur[k][0].retracted(),) for k, p in _cited(cur) if p in cur and cur[p][0].retracted()}
    assert as_dict(jobs.cites_retracted(spark, folder), ("article_id", "retracted_pmid"), "citing_retracted") == want


def test_keyword_trends(spark, case):
    folder, cur = case
    per = defaultdict(set)
    for k, (c, _) in cur.items():
        for _, _, name in c.keywords():
            per[(name, c.pub_year())].add(k)
    want = {key: (len(ids),) for key, ids in per.items()}
    assert as_dict(jobs.keyword_trends(spark, folder), ("name", "pub_year"), "articles") == want


@pytest.mark.parametrize("block", [2, 3])
def test_mesh_cooccurrence_small_blocks(spark, case, block):
    """Splitting heading lists into small blocks gives the same pairs and counts."""
    folder, _ = case
    feed = read_feed(spark, folder)
    want = as_dict(analytics.mesh_cooccurrence(feed), ("ui_a", "ui_b"), "articles", "lift")
    assert as_dict(analytics.mesh_cooccurrence(feed, block=block), ("ui_a", "ui_b"), "articles", "lift") == want
