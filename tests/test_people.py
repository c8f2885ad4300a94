"""Persons behind author mentions, against a comparison of every pair of mentions."""

import random
from itertools import combinations

import pytest

from citeweave import jobs


def _persons(rows):
    """rows: (article_id, pos, last_name, first_name, identifier, identifier_source, affiliation)."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = {(r[0], r[1]): (r[2].translate(fold), (r[3] or "").translate(fold), *r[4:]) for r in rows if r[2] is not None}
    listed, root = {}, {k: k for k in seen}
    for (article, _), m in seen.items():
        listed.setdefault(article, set()).add(m[:2])

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(seen), 2):
        x, y = seen[a], seen[b]
        same = bool(x[2]) and x[2:4] == y[2:4]
        if not same and a[0] != b[0] and x[0] == y[0] and (x[1].startswith(y[1]) or y[1].startswith(x[1])):
            same = bool(x[4]) and x[4] == y[4] or any(last != x[0] for last, _ in listed[a[0]] & listed[b[0]])
        if same:
            one, two = sorted((top(a), top(b)))
            root[two] = one
    articles = {}
    for k in seen:
        articles.setdefault(top(k), set()).add(k[0])
    return {(*k, *top(k), len(articles[top(k)])) for k in seen}


@pytest.mark.parametrize("name", ["smallest", "odd"])
def test_identified_authors(spark, smallest, odd, name):
    folder = {"smallest": smallest, "odd": odd}[name]
    authors = jobs.unnest_authors(spark, folder)
    rows = authors.select("article_id", "pos", "last_name", "first_name", "identifier", "identifier_source", "affiliation").collect()
    got = jobs.identify_authors(spark, folder).collect()
    assert len(got) == len({(r.article_id, r.pos) for r in got})
    assert {tuple(r) for r in got} == _persons([tuple(r) for r in rows])
