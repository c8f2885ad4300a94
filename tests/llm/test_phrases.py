"""Phrase mining against a plain count of every phrase."""

import os
import re
from collections import Counter

import pytest

from citeweave.llm import phrases
from citeweave.session import table_path


def _plain(rows, min_count=10, top=2_000):
    """What the collocations of (lang, text) rows are, by counting all phrases."""
    langs = {}
    for lang, text in rows:
        f, lower = langs.setdefault(lang or "und", Counter()), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = tuple(re.findall("[^ \t]+", piece))
            f.update(words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, f in langs.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {part for p, a in wanted.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        found = []
        for p, a in wanted.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, n, -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrases_of_the_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = spark.read.parquet(table_path(folder, "documents")).select("lang", "text").collect()
    assert {tuple(r) for r in phrases.document_phrases(spark, folder).collect()} == set(_plain(docs))


def test_odd_texts_and_small_buffers(spark, monkeypatch):
    """Overlaps, separators of every kind, odd bytes, repeated rows, nulls; the same counts however often a task empties its buffer."""
    rows = [
        ("en", "a a a a a a a a a a a a"),
        ("en", "New\tYork  City. new york\x0bcity new york, city hall new york city " * 6),
        ("en", "É\x00x É\x00x! É\x00x É\x00x\n" * 12),
        (None, "of the of the of the of the of the of the of the of the of the of the of the"),
        ("de", None),
        ("de", ""),
        ("de", " ,;. "),
    ] * 2
    docs = spark.createDataFrame([(k, *r, "x", 1) for k, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string, a int")
    expected = set(_plain(rows))
    assert expected and {tuple(r) for r in phrases.collocations(docs).collect()} == expected
    stripes = phrases.stripes
    monkeypatch.setattr(phrases, "stripes", lambda d, length, known=None: stripes(d, length, known, buffer_words=5))
    assert {tuple(r) for r in phrases.collocations(docs).collect()} == expected
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_scores_beyond_64_bits(spark):
    a, left, right = 123_456_789_012, 987_654_321_098, 223_456_789_017
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases._score("a", "l", "r").alias("s")).first()
    assert row.s == 10**6 * a * a // (left * right)
