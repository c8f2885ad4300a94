"""Fingerprints against the exact overlap of word runs."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeweave.llm import minhash
from citeweave.session import table_path


def _runs(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _overlap(one, two):
    one, two = _runs(one), _runs(two)
    return len(one & two) / len(one | two) if one | two else 1.0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fingerprints_of_the_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(table_path(folder, "documents")).collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    rows = minhash.document_fingerprints(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    errors, seen = [], {}
    for r in rows:
        text, other = texts[r.doc_id], texts[after[r.doc_id]]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert seen.setdefault(text, r.fingerprint) == r.fingerprint
        errors += [r.near_edited - _overlap(text, edited), r.near_next - _overlap(text, other)]
    # The error of 256 draws is 0.03 at most on average.
    assert abs(np.mean(errors)) < 0.01 and np.sqrt(np.mean(np.square(errors))) < 0.035


def test_short_and_odd_texts(spark):
    words = [f"w{k}" for k in range(40)]
    texts = [None, "", " \n\t ", "one", "One\n", "two", " ".join(words), " ".join(words[:24] + words[4:5] + words[25:]), "long " * 100_000, "a b c d e f g " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, "one")], "id long, text string")
    packed = {r.id: r.p for r in docs.select("id", minhash.fingerprint(F.col("text")).alias("p")).collect()}
    assert packed[0] == packed[1] == packed[2] == [] and packed[3] == packed[4] != packed[5]
    pairs = spark.createDataFrame([(a, b, packed[a], packed[b]) for a in packed for b in packed], "a int, b int, p array<long>, q array<long>")
    alike = {(r.a, r.b): r.s for r in pairs.select("a", "b", minhash.likeness(F.col("p"), F.col("q")).alias("s")).collect()}
    assert alike[0, 1] == 1 and alike[0, 3] == alike[3, 0] == 0 and alike[3, 5] < 0.15 and all(alike[k, k] == 1 for k in packed)
    assert abs(alike[6, 7] - _overlap(texts[6], texts[7])) < 0.15


def test_ring_of_ids(spark):
    docs = spark.createDataFrame([(k,) for k in (5, -3, 2**62, 5, None, 0)], "doc_id long")
    assert {tuple(r) for r in minhash.next_ids(docs).collect()} == {(2**62, 5), (5, 0), (0, -3), (-3, 2**62)}
    assert minhash.next_ids(docs.where("doc_id = 0")).collect() == [(0, 0)] and minhash.next_ids(docs.limit(0)).count() == 0
