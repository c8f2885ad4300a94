"""Every stage of the corpus pipeline, on documents with odd rows among them."""

import os

import pytest
import xxhash

import corpus_pipeline as pipeline
from citeweave.llm import contamination, simhash
from citeweave.session import table_path

WORDS = [f"word{k}" for k in range(60)]
STORY = " ".join(WORDS)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    """The documents, and made-up ones: null, empty and foreign texts, copies, a repeated row; with columns of names that the stages use."""
    real = spark.read.parquet(table_path(folder, "documents"))
    item = spark.read.parquet(table_path(folder, "benchmark")).orderBy("item_id").first().text
    odd = [(-1, None), (-2, ""), (-3, "これは知らない言語で書かれた文章です。" * 20), (-9, STORY), (-8, STORY), (-7, STORY + " more"), (-5, f"Before it. {item} After it."), (-6, "one"), (-6, "one")]
    rows = spark.createDataFrame([(k, t, None, None, None) for k, t in odd], real.schema)
    clashing = ["'a' AS leaked_text", "0.5 AS score", "1 AS bits", "'x' AS lang_pred", "2 AS n"]
    return real.unionByName(rows).selectExpr("*", *clashing).cache()


def _ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_columns_and_empty_tables(spark, docs, folder, name):
    stage = dict(pipeline.STAGES)[name]
    kept = stage(spark, docs, folder)
    assert name == "tokens" or kept.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_quality_stage(spark, docs, folder):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(table_path(folder, "labels")).collect() if r.quality is not None}
    kept = set(_ids(pipeline.keep_good_texts(spark, docs, folder)))
    right = [(doc in kept) == (quality == 1) for doc, quality in labels.items()]
    assert sum(right) > 0.95 * len(right)


def test_language_stage(spark, docs, folder):
    gone = set(_ids(docs)) - set(_ids(pipeline.keep_known_languages(spark, docs, folder)))
    assert {-1, -2, -3} <= gone and len(gone) < 0.01 * docs.count() + 10


def test_near_duplicate_stage(spark, docs, folder):
    kept = _ids(pipeline.keep_one_copy(spark, docs, folder))
    assert -9 in kept and -8 not in kept and kept.count(-6) == 2  # a repeated row is no other document
    groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert len(set(kept)) == groups


@pytest.mark.parametrize("group_items", [20_000, 15])
def test_benchmark_stage(spark, docs, folder, group_items):
    kept = _ids(pipeline.drop_benchmark_items(spark, docs, folder))
    assert -5 not in kept and {-1, -2, -3, -9, -8, -7} <= set(kept) and kept.count(-6) == 2
    items = contamination.split_items(spark.read.parquet(table_path(folder, "benchmark")))
    assert _ids(contamination.drop_leaks(docs, items, group_items, need_answer=False)) == kept


def test_token_stage(spark, docs, folder):
    rows = pipeline.tokenize(spark, docs, folder).collect()
    assert len(rows) == docs.count() and all(r.intact and r.n_tokens == len(r.ids) for r in rows)
    assert all((r.n_tokens == 0) == (r.doc_id in (-1, -2)) for r in rows if r.doc_id < 0)


def test_fingerprints_bit_by_bit(docs):
    """A bit is set if it is set in over half of the hashes of all three-word runs."""
    for r in docs.where("doc_id < 300").collect():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "").replace("\t", " ")
        for c in "\n\x0b\x0c\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        assert simhash.fingerprint(r.text or "") == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
