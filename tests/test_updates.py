"""Keyed changes to the stored article table against plain-Python merges of the same inputs."""

import datetime
import xml.etree.ElementTree as ET

import pytest

from citeweave import jobs
from citeweave.plans import load
from citeweave.sources.feed import read_feed, read_table
from tests import brute
from tests.brute import digits

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    records = sorted(brute.table(folder, "feed_records"), key=lambda r: (r["file_name"], r["record_no"]))
    return folder, records, brute.citations(folder), brute.table(folder, "article_store")


def stored_current(store):
    best = {}
    low = datetime.datetime.min
    for r in store:
        k = r["id"]
        if k not in best or (r["version"], r["loaded_at"] or low) > (best[k]["version"], best[k]["loaded_at"] or low):
            best[k] = r
    return best


def test_upsert_versioned(spark, case):
    folder, _, cits, store = case
    target = stored_current(store)
    batch = brute.current(cits)
    want = {}
    for k in set(target) | set(batch):
        t, b = target.get(k), batch.get(k)
        if t is None:
            want[k] = ("insert", b[0].version, b[0].file_name)
        elif b is not None and b[0].version > t["version"]:
            want[k] = ("replace", b[0].version, b[0].file_name)
        else:
            want[k] = ("keep", t["version"], t["source_file"])
    got = {r.id: (r.action, r.version, r.source_file) for r in jobs.upsert_versioned(spark, folder).collect()}
    assert got == want


def _sequential_updates(records, cits, store):
    by_pos = {(c.file_name, c.record_no): c for c in cits}
    state = {k: (r["version"], r["title"], r["source_file"], False) for k, r in stored_current(store).items()}
    missing = set()
    for r in records:
        if "u" not in r["file_name"]:
            continue
        kind = brute.kind(r["record_xml"])
        if kind == "DeleteCitation":
            for p in brute.raw_contents(r["record_xml"], "PMID"):
                if digits(p):
                    if int(p) not in state and int(p) not in {k for k, v in stored_current(store).items()}:
                        missing.add(int(p))
                    state.pop(int(p), None)
        elif kind == "PubmedArticle":
            c = by_pos[(r["file_name"], r["record_no"])]
            if c.reason is None and (c.id not in state or c.version > state[c.id][0]):
                state[c.id] = (c.version, c.title(), c.file_name, True)
    return state, missing


def test_load_updates(spark, case):
    folder, records, cits, store = case
    want, _ = _sequential_updates(records, cits, store)
    got = {r.id: (r.version, r.title, r.source_file, r.changed) for r in jobs.load_updates(spark, folder).collect()}
    assert got == want


def test_replace_children(spark, case):
    folder, _, cits, _ = case
    want = {}
    for k, (c, _) in brute.current(cits).items():
        for i, kw in enumerate(c.keywords()):
            want.setdefault((k, *kw), i)
    got = {(r.article_id, r.owner, r.major_topic, r.name): r.pos for r in jobs.replace_children(spark, folder).collect()}
    assert got == want


def test_append_rows(spark, case):
    folder, _, cits, store = case
    stored = {r["id"] for r in store}
    want = {k: (c.version, c.title(), k not in stored) for k, (c, _) in brute.current(cits).items()}
    got = {r.id: (r.version, r.title, r.appended) for r in jobs.append_rows(spark, folder).collect()}
    assert got == want


def test_load_feed_and_write_articles(spark, case):
    folder, _, cits, _ = case
    cur = brute.current(cits)
    want = {k: (c.version, c.title(), c.file_name, c.retracted(), c.pub_year()) for k, (c, _) in cur.items()}
    got = {r.id: (r.version, r.title, r.source_file, r.retracted, r.pub_year) for r in jobs.load_feed(spark, folder).collect()}
    assert got == want
    first = sorted(tuple(r) for r in jobs.write_articles(spark, folder).collect())
    assert [r[0] for r in first] == sorted(cur)
    assert sorted(tuple(r) for r in jobs.write_articles(spark, folder).collect()) == first


def test_evolve_tables_keeps_rows(spark, case):
    folder, _, _, store = case
    df = jobs.evolve_tables(spark, folder)
    assert {"journal_country", "journal_medline_ta", "journal_nlm_id"} <= set(df.columns)
    assert sorted((r.id, r.version, r.source_file) for r in df.collect()) == sorted((r["id"], r["version"], r["source_file"]) for r in store)

def test_update_file_summary(spark, case):
    folder, records, cits, store = case
    by_pos = {(c.file_name, c.record_no): c for c in cits}
    state = {k: r["version"] for k, r in stored_current(store).items() if k is not None}
    want = {}
    for name in sorted({r["file_name"] for r in records if "u" in r["file_name"]}):
        before, replaced = dict(state), set()
        mine = [r for r in records if r["file_name"] == name]
        for r in mine:
            c = by_pos.get((name, r["record_no"]))
            if c is not None and c.reason is None and (c.id not in state or c.version > state[c.id]):
                replaced.add(c.id)
                state[c.id] = c.version
        for r in mine:
            if brute.kind(r["record_xml"]) == "DeleteCitation":
                for pmid in ET.fromstring(r["record_xml"]).findall("PMID"):
                    if digits(pmid.text):
                        state.pop(int(pmid.text), None)
        both = before.keys() & state.keys()
        want[name] = (len(state.keys() - before.keys()), len(replaced & both), len(before.keys() - state.keys()), len(both - replaced))
    got = {r.file_name: (r.inserted, r.replaced, r.deleted, r.unchanged) for r in jobs.update_file_summary(spark, folder).collect()}
    assert got == want
    assert any(v[0] for v in want.values()) and any(v[1] for v in want.values())
