"""Feed-level jobs (scans, counts, parsing, deletions, loads) against plain-Python readings."""

import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from citeweave import jobs
from tests import brute
from tests.brute import digits, text

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    records = sorted(brute.table(folder, "feed_records"), key=lambda r: (r["file_name"], r["record_no"]))
    cits = brute.citations(folder)
    return folder, records, cits


def bag(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def srt(rows):
    return sorted(rows, key=repr)


def deletion_pmids(xml):
    """(pmid text, version text) of each PMID in a deletion notice, or [] when it does not parse."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return []
    return [(text(p), p.get("Version")) for p in root.findall("PMID")]


def num(s, limit=None):
    if not digits(s):
        return None
    v = int(s)
    return v if limit is None or v < limit else None


def test_scan_articles(spark, case):
    folder, _, cits = case
    want = []
    for c in cits:
        n = len(c.article.findall("AuthorList/Author")) if c.article is not None else 0
        want.append((c.file_name, c.record_no, c.pmid_text if c.well_formed else None, c.version_text, c.well_formed,
                     c.article is not None, n if c.well_formed else None))
    cols = ("file_name", "record_no", "pmid_text", "version_text", "well_formed", "has_article", "n_authors")
    assert bag(jobs.scan_articles(spark, folder), *cols) == srt(want)


def test_scan_deletions(spark, case):
    folder, records, _ = case
    want = []
    for r in records:
        if brute.kind(r["record_xml"]) == "DeleteCitation":
            for i, (p, v) in enumerate(deletion_pmids(r["record_xml"])):
                want.append((r["file_name"], r["record_no"], i, num(p), num(v)))
    assert bag(jobs.scan_deletions(spark, folder), "file_name", "record_no", "pos", "pmid", "version") == srt(want)


def _file_counts(records, cits):
    invalid = {(c.file_name, c.record_no) for c in cits if c.reason}
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for r in records:
        a = acc[r["file_name"]]
        k = brute.kind(r["record_xml"])
        if k == "PubmedArticle":
            a[0] += 1
            a[3] += (r["file_name"], r["record_no"]) in invalid
        elif k == "PubmedBookArticle":
            a[1] += 1
        elif k == "DeleteCitation":
            a[2] += len(deletion_pmids(r["record_xml"]))
    return acc


def test_load_statistics(spark, case):
    folder, records, cits = case
    acc = _file_counts(records, cits)
    want = {f: tuple(v) for f, v in acc.items()}
    want[None] = tuple(sum(v[i] for v in acc.values()) for i in range(4))
    got = {r.file_name: (r.articles, r.book_articles, r.deletion_pmids, r.quarantined) for r in jobs.load_statistics(spark, folder).collect()}
    assert got == want


def test_dry_run(spark, case):
    folder, records, cits = case
    acc = _file_counts(records, cits)
    kept = {(c.file_name, c.record_no) for c, _ in brute.current(cits).values()}
    want = {}
    for f, v in acc.items():
        fc = [c for c in cits if c.file_name == f]
        want[f] = (v[0], sum(1 for c in fc if c.reason is None), sum(1 for c in fc if (c.file_name, c.record_no) in kept), v[2])
    got = {r.file_name: (r.records, r.valid, r.kept, r.deletion_pmids) for r in jobs.dry_run(spark, folder).collect()}
    assert got == want


def test_apply_deletions(spark, case):
    folder, records, cits = case
    last = {}
    for r in records:
        if brute.kind(r["record_xml"]) == "DeleteCitation":
            for p, _ in deletion_pmids(r["record_xml"]):
                if digits(p):
                    last[int(p)] = max(last.get(int(p), ""), r["file_name"])
    remaining = [c for c in cits if c.reason is not None or c.id not in last or c.file_name > last[c.id]]
    want = srt((k, c.version, c.file_name) for k, (c, _) in brute.current(remaining).items())
    assert bag(jobs.apply_deletions(spark, folder), "id", "version", "file_name") == want


def test_first_n_per_file(spark, case):
    folder, _, cits = case
    seq = defaultdict(int)
    want = []
    for c in cits:
        seq[c.file_name] += 1
        if seq[c.file_name] <= 100:
            want.append((c.file_name, c.record_no, seq[c.file_name], c.pmid_text if c.well_formed else None))
    assert bag(jobs.first_n_per_file(spark, folder), "file_name", "record_no", "seq", "pmid_text") == srt(want)


def test_union_inputs(spark, case):
    folder, _, cits = case
    feed = {r["file_name"]: r["feed"] for r in brute.table(folder, "feed_files")}
    want = [(c.file_name, c.record_no, feed.get(c.file_name), i, c.pmid_text if c.well_formed else None) for i, c in enumerate(cits, start=1)]
    assert bag(jobs.union_inputs(spark, folder), "file_name", "record_no", "feed", "arrival", "pmid_text") == srt(want)


def test_filter_has_article_and_retracted(spark, case):
    folder, _, cits = case
    with_article = [c for c in cits if c.well_formed and c.article is not None]
    assert bag(jobs.filter_has_article(spark, folder), "file_name", "record_no", "pmid_text") == srt(
        (c.file_name, c.record_no, c.pmid_text) for c in with_article
    )
    assert bag(jobs.retracted_flag(spark, folder), "file_name", "record_no", "retracted") == srt(
        (c.file_name, c.record_no, c.retracted()) for c in with_article
    )


def _pubdate(c):
    return c.journal.find("JournalIssue/PubDate") if c.journal is not None else None


def test_parse_identifiers(spark, case):
    folder, _, cits = case
    want = []
    for c in cits:
        if not c.well_formed:
            continue
        pd = _pubdate(c)
        year = pd.find("Year") if pd is not None else None
        day = pd.find("Day") if pd is not None else None
        fields = [(c.pmid_text, 2**32), (c.version_text, 256), (text(year), 65536), (text(day), 256)]
        values = [num(t, lim) if t is not None else None for t, lim in fields]
        bad = sum(1 for (t, _), v in zip(fields, values) if t is not None and v is None)
        want.append((c.file_name, c.record_no, *values, bad))
    cols = ("file_name", "record_no", "pmid", "version", "pub_year", "pub_day", "bad_fields")
    assert bag(jobs.parse_identifiers(spark, folder), *cols) == srt(want)


def test_publication_date(spark, case):
    folder, _, cits = case
    want = []
    for c in cits:
        if not c.well_formed or c.journal is None:
            continue
        pd = _pubdate(c)
        month = text(pd.find("Month")) if pd is not None else None
        day = num(text(pd.find("Day"))) if pd is not None and pd.find("Day") is not None else None
        want.append((c.file_name, c.record_no, c.pub_year(), month, day))
    cols = ("file_name", "record_no", "pub_year", "pub_month", "pub_day")
    assert bag(jobs.publication_date(spark, folder), *cols) == srt(want)


def test_revision_dates(spark, case):
    folder, _, cits = case
    import datetime

    want = []
    for c in cits:
        if not c.well_formed:
            continue
        d = next((c.mc.find(t) for t in ("DateRevised", "DateCompleted", "DateCreated") if c.mc.find(t) is not None), None)
        n = on = None
        if d is not None:
            s = "".join(text(d.find(p)) or "" for p in ("Year", "Month", "Day"))
            n = int(s) if digits(s) else None
            if n is not None:
                try:
                    on = datetime.datetime.strptime(str(n), "%Y%m%d").date() if len(str(n)) == 8 else None
                except ValueError:
                    on = None
        want.append((c.file_name, c.record_no, n, on))
    assert bag(jobs.revision_dates(spark, folder), "file_name", "record_no", "date_revised") == srt(w[:3] for w in want)
    got = {(r.file_name, r.record_no): r.revised_on for r in jobs.revision_dates(spark, folder).collect()}
    for f, rno, n, on in want:
        if on is not None:
            assert got[(f, rno)] == on


TAG = re.compile(r"</?[A-Za-z][^<>]*>")


def test_strip_markup_laws(spark, case):
    folder, _, cits = case
    got = {(r.file_name, r.record_no): r.plain for r in jobs.strip_markup(spark, folder).collect()}
    for c in cits:
        if not (c.well_formed and c.article is not None):
            continue
        a = c.abstract()
        plain = got[(c.file_name, c.record_no)]
        if a is None:
            assert plain is None
            continue
        assert TAG.search(plain) is None
        assert plain == TAG.sub("", plain)
        assert plain.count("&lt;") == a.count("&lt;")


def test_bibliographic_fields(spark, case):
    folder, _, cits = case
    want = []
    for c in cits:
        if not (c.well_formed and c.article is not None):
            continue
        a, j = c.article, c.journal
        info = c.mc.find("MedlineJournalInfo")
        langs = [text(x) for x in a.findall("Language")]
        gi = lambda t: text(info.find(t)) if info is not None else None
        gj = lambda p: text(j.find(p)) if j is not None else None
        want.append((c.file_name, c.record_no, gj("JournalIssue/Volume"), gj("JournalIssue/Issue"), text(a.find("Pagination/MedlinePgn")),
                     langs[0] if langs else None, langs, text(c.mc.find("CoiStatement")), text(a.find("Abstract/CopyrightInformation")),
                     gi("Country"), gi("MedlineTA"), gi("NlmUniqueID")))
    cols = ("file_name", "record_no", "volume", "issue", "pagination", "language", "languages", "coi_statement", "copyright",
            "country", "medline_ta", "nlm_unique_id")
    assert bag(jobs.bibliographic_fields(spark, folder), *cols) == srt(want)


def test_major_topic_flags(spark, case):
    folder, _, cits = case
    acc = {"descriptor": [0, 0], "qualifier": [0, 0], "keyword": [0, 0]}
    for c in cits:
        if not c.well_formed:
            continue
        for kind, path in (("descriptor", "MeshHeadingList/MeshHeading/DescriptorName"),
                           ("qualifier", "MeshHeadingList/MeshHeading/QualifierName"), ("keyword", "KeywordList/Keyword")):
            for e in c.mc.findall(path):
                acc[kind][0 if e.get("MajorTopicYN") == "Y" else 1] += 1
    got = {r.kind: [r.major, r.other] for r in jobs.major_topic_flags(spark, folder).collect()}
    assert got == acc


def test_composite_keys(spark, case):
    folder, _, cits = case
    want = set()
    for c in cits:
        if c.well_formed and c.journal is not None:
            iso, issn, title = (text(c.journal.find(t)) for t in ("ISOAbbreviation", "ISSN", "Title"))
            if None not in (iso, issn, title):
                want.add((iso, issn, title, f"0:{iso}|1:{issn}|2:{title}"))
    assert bag(jobs.composite_keys(spark, folder), "iso_abbreviation", "issn", "title", "key") == srt(want)


def test_match_vocabulary(spark, case):
    folder, _, cits = case
    vocab = {}
    for r in brute.table(folder, "mesh_vocab"):
        if r["descriptor_ui"] is not None:
            vocab[r["descriptor_name"]] = max(vocab.get(r["descriptor_name"], ""), r["descriptor_ui"])
    per = defaultdict(list)
    for c, _ in brute.current(cits).values():
        for h in c.mc.findall("MeshHeadingList/MeshHeading"):
            d = h.find("DescriptorName")
            per[text(d)].append(d.get("UI") if d is not None else None)
    want = {}
    for name, uis in per.items():
        v = vocab.get(name)
        want[name] = (v, v is not None, len(uis), None if v is None else all(u == v for u in uis))
    got = {r.name: (r.vocab_ui, r.known, r.headings, r.ui_agrees) for r in jobs.match_vocabulary(spark, folder).collect()}
    assert got == want
