"""Article history and the rebased feed against the feed applied file by file."""

import os

import pytest

from citeweave import jobs
from citeweave.plans import load
from citeweave.session import table_path
from tests import brute
from tests.brute import digits


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _steps(folder):
    """After the baseline, and after each update file: its name and each article's record."""
    cits = brute.citations(folder)
    by_pos = {(c.file_name, c.record_no): c for c in cits}
    records = sorted({(r["file_name"], r["record_no"], r["record_xml"]) for r in brute.table(folder, "feed_records")})
    state = {k: c for k, (c, _) in brute.current([c for c in cits if "u" not in c.file_name]).items()}
    yield "", dict(state)
    for name in sorted({f for f, _, _ in records if "u" in f}):
        mine = [(n, xml) for f, n, xml in records if f == name]
        for n, xml in mine:
            c = by_pos[name, n] if brute.kind(xml) == "PubmedArticle" else None
            if c is not None and c.reason is None and (c.id not in state or c.version > state[c.id].version):
                state[c.id] = c
        for _, xml in mine:
            if brute.kind(xml) == "DeleteCitation":
                for p in brute.raw_contents(xml, "PMID"):
                    if digits(p):
                        state.pop(int(p), None)
        yield name, dict(state)


def test_article_history(spark, folder):
    place = lambda c: (c.id, c.version, c.file_name, c.record_no)
    want, now = {}, {}
    for name, state in _steps(folder):
        for k, c in now.items():
            if k not in state or place(state[k]) != place(c):
                want[place(c)] = (name, "replaced" if k in state else "deleted")
        want |= {place(c): (None, None) for k, c in state.items() if k not in now or place(now[k]) != place(c)}
        now = state
    dates = {r["file_name"]: r["published_at"] for r in brute.table(folder, "feed_files")}
    rows = jobs.article_history(spark, folder).collect()
    assert {(r.id, r.version, r.source_file, r.record_no): (r.until_file, r.ended_by) for r in rows} == want and len(rows) == len(want)
    assert all((r.valid_from is None) == (r.source_file not in dates) and (r.valid_to is None) == (r.until_file not in dates) for r in rows)


def test_rebase_feed(spark, folder, tmp_path):
    """The new files hold each article's record as it was; loading or rebasing them gives the same articles."""
    *_, (_, state) = _steps(folder)
    raw = {(r["file_name"], r["record_no"]): r["record_xml"] for r in brute.table(folder, "feed_records")}
    want = [(k, n // 1_000 + 1, n % 1_000 + 1, raw[c.file_name, c.record_no]) for n, (k, c) in enumerate(sorted(state.items()))]
    rows = jobs.rebase_feed(spark, folder)
    assert sorted(tuple(r) for r in rows.collect()) == want
    files = rows.selectExpr("concat('n', file_no) AS file_name", "record_no", "record_xml")
    os.makedirs(tmp_path / "again")
    files.write.parquet(table_path(str(tmp_path / "again"), "feed_records"))
    assert {(r.id, r.version) for r in load.current_rows(files).collect()} == {(k, c.version) for k, c in state.items()}
    assert sorted(tuple(r) for r in jobs.rebase_feed(spark, str(tmp_path / "again")).collect()) == want
