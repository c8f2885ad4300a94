"""Child, dimension and bridge tables of current articles against plain-Python readings."""

import re
from collections import defaultdict

import pytest

from citeweave import jobs
from tests import brute
from tests.brute import text

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    cits = brute.citations(folder)
    return folder, cits, brute.current(cits)


def bag(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def want_bag(rows):
    return sorted(rows, key=repr)


def yes(v):
    return v == "Y"


def per_article(cur, fn):
    return want_bag(row for k, (c, _) in cur.items() for row in fn(k, c))


def test_publication_types(spark, case):
    folder, _, cur = case
    fn = lambda k, c: [(k, i, t.get("UI"), text(t)) for i, t in enumerate(c.article.findall("PublicationTypeList/PublicationType"))]
    assert bag(jobs.unnest_publication_types(spark, folder), "article_id", "pos", "ui", "name") == per_article(cur, fn)


def _headings(c):
    return c.mc.findall("MeshHeadingList/MeshHeading")


def test_mesh_descriptors(spark, case):
    folder, _, cur = case

    def fn(k, c):
        out = []
        for i, h in enumerate(_headings(c)):
            d = h.find("DescriptorName")
            g = (lambda a: d.get(a)) if d is not None else (lambda a: None)
            out.append((k, i, text(d), g("UI"), g("Type"), yes(g("MajorTopicYN"))))
        return out

    got = bag(jobs.unnest_mesh_descriptors(spark, folder), "article_id", "pos", "name", "ui", "type", "major_topic")
    assert got == per_article(cur, fn)


def test_mesh_qualifiers(spark, case):
    folder, _, cur = case

    def fn(k, c):
        out = []
        for i, h in enumerate(_headings(c)):
            d = h.find("DescriptorName")
            for j, q in enumerate(h.findall("QualifierName")):
                out.append((k, i, j, d.get("UI") if d is not None else None, text(q), q.get("UI"), yes(q.get("MajorTopicYN"))))
        return out

    cols = ("article_id", "heading_pos", "pos", "descriptor_ui", "name", "ui", "major_topic")
    assert bag(jobs.unnest_mesh_qualifiers(spark, folder), *cols) == per_article(cur, fn)


def test_chemicals(spark, case):
    folder, _, cur = case

    def fn(k, c):
        out = []
        for i, ch in enumerate(c.mc.findall("ChemicalList/Chemical")):
            n = ch.find("NameOfSubstance")
            out.append((k, i, text(ch.find("RegistryNumber")), text(n), n.get("UI") if n is not None else None))
        return out

    assert bag(jobs.unnest_chemicals(spark, folder), "article_id", "pos", "registry", "name", "ui") == per_article(cur, fn)


def test_article_ids(spark, case):
    folder, _, cur = case

    def fn(k, c):
        pd = c.root.find("PubmedData")
        ids = pd.findall("ArticleIdList/ArticleId") if pd is not None else []
        return [(k, i, a.get("IdType"), text(a)) for i, a in enumerate(ids)]

    assert bag(jobs.unnest_article_ids(spark, folder), "article_id", "pos", "type", "other_article_id") == per_article(cur, fn)


def test_other_ids(spark, case):
    folder, _, cur = case
    fn = lambda k, c: [(k, i, o.get("Source"), text(o)) for i, o in enumerate(c.mc.findall("OtherID"))]
    assert bag(jobs.unnest_other_ids(spark, folder), "article_id", "pos", "source", "other_id") == per_article(cur, fn)


def test_data_banks(spark, case):
    folder, _, cur = case

    def fn(k, c):
        out = []
        for b, bank in enumerate(c.article.findall("DataBankList/DataBank")):
            nums = bank.findall("AccessionNumberList/AccessionNumber")
            name = text(bank.find("DataBankName"))
            if not nums:
                out.append((k, b, name, None, None))
            out.extend((k, b, name, i, text(n)) for i, n in enumerate(nums))
        return out

    assert bag(jobs.unnest_data_banks(spark, folder), "article_id", "bank_pos", "bank_name", "pos", "number") == per_article(cur, fn)


def test_elocations(spark, case):
    folder, _, cur = case
    fn = lambda k, c: [(k, i, e.get("EIdType"), yes(e.get("ValidYN")), text(e)) for i, e in enumerate(c.article.findall("ELocationID"))]
    assert bag(jobs.unnest_elocations(spark, folder), "article_id", "pos", "eid_type", "valid", "text") == per_article(cur, fn)


def test_suppl_mesh(spark, case):
    folder, _, cur = case
    fn = lambda k, c: [(k, i, s.get("Type"), s.get("UI"), text(s)) for i, s in enumerate(c.mc.findall("SupplMeshList/SupplMeshName"))]
    assert bag(jobs.unnest_suppl_mesh(spark, folder), "article_id", "pos", "type", "ui", "name") == per_article(cur, fn)


def test_genes(spark, case):
    folder, _, cur = case
    fn = lambda k, c: [(k, i, text(g)) for i, g in enumerate(c.mc.findall("GeneSymbolList/GeneSymbol"))]
    assert bag(jobs.unnest_genes(spark, folder), "article_id", "pos", "name") == per_article(cur, fn)


def test_truncation_flag(spark, case):
    folder, _, cur = case
    marker = "(ABSTRACT TRUNCATED AT 250 WORDS)"
    fn = lambda k, c: [(k, i, marker in s[2]) for i, s in enumerate(c.sections())]
    assert bag(jobs.unnest_abstract_sections(spark, folder), "article_id", "ord", "truncated_at_250") == per_article(cur, fn)


def test_bridge_table(spark, case):
    folder, _, cur = case
    want = {}
    for k, (c, _) in cur.items():
        for i, t in enumerate(c.article.findall("PublicationTypeList/PublicationType")):
            want.setdefault((k, t.get("UI")), (text(t), i))
    got = {(r.article_id, r.ui): (r.name, r.pos) for r in jobs.bridge_table(spark, folder).collect()}
    assert got == want


def test_dedupe_links(spark, case):
    folder, _, cur = case
    want = {}
    for k, (c, _) in cur.items():
        for i, ui in enumerate(c.heading_uis()):
            pos, n = want.get((k, ui), (i, 0))
            want[(k, ui)] = (pos, n + 1)
    got = {(r.article_id, r.ui): (r.pos, r.copies) for r in jobs.dedupe_links(spark, folder).collect()}
    assert got == want


def test_keyword_dimension_and_links(spark, case):
    folder, _, cur = case
    uses = defaultdict(int)
    links = {}
    for k, (c, _) in cur.items():
        for i, kw in enumerate(c.keywords()):
            uses[kw] += 1
            pos, n = links.get((k, *kw), (i, 0))
            links[(k, *kw)] = (pos, n + 1)
    got = {(r.owner, r.major_topic, r.name): r.uses for r in jobs.keyword_dimension(spark, folder).collect()}
    assert got == dict(uses)
    got_links = {
        (r.article_id, r.owner, r.major_topic, r.name): (r.pos, r.occurrences) for r in jobs.article_keywords(spark, folder).collect()
    }
    assert got_links == links


def test_surrogate_keys(spark, case):
    folder, _, _ = case
    rows = jobs.surrogate_keys(spark, folder).collect()
    ids = {(r.owner, r.major_topic, r.name): r.keyword_id for r in rows}
    assert len(set(ids.values())) == len(ids) == len(rows)
    again = {(r.owner, r.major_topic, r.name): r.keyword_id for r in jobs.surrogate_keys(spark, folder).collect()}
    assert again == ids


def test_chemical_dimension(spark, case):
    folder, cits, cur = case
    kept = {(c.file_name, c.record_no) for c, _ in cur.values()}
    want = {}
    arts = defaultdict(set)
    for c in cits:
        if (c.file_name, c.record_no) not in kept:
            continue
        for ch in c.mc.findall("ChemicalList/Chemical"):
            n = ch.find("NameOfSubstance")
            key = (text(ch.find("RegistryNumber")), text(n))
            want.setdefault(key, n.get("UI") if n is not None else None)
            arts[key].add(c.id)
    got = {(r.registry, r.name): (r.ui, r.articles) for r in jobs.chemical_dimension(spark, folder).collect()}
    assert got == {k: (ui, len(arts[k])) for k, ui in want.items()}


def test_journal_dimension(spark, case):
    folder, cits, _ = case
    first = {}
    ids = defaultdict(set)
    for c in cits:
        if c.reason is not None:
            continue
        key = c.journal_key()
        j, info = c.journal, c.mc.find("MedlineJournalInfo")
        g = (lambda t: text(info.find(t))) if info is not None else (lambda t: None)
        first.setdefault(key, (text(j.find("Title")), text(j.find("ISOAbbreviation")), text(j.find("ISSN")), g("Country"), g("MedlineTA"), g("NlmUniqueID")))
        ids[key].add(c.id)
    got = {
        r.journal_key: (r.title, r.iso_abbreviation, r.issn, r.country, r.medline_ta, r.nlm_unique_id, r.articles)
        for r in jobs.journal_dimension(spark, folder).collect()
    }
    assert got == {k: (*v, len(ids[k])) for k, v in first.items()}


def test_title_abstract(spark, case):
    folder, _, cur = case
    want = want_bag((k, c.title(), c.abstract(), c.file_name) for k, (c, _) in cur.items())
    assert bag(jobs.title_abstract(spark, folder), "id", "title", "abstract", "source_file") == want


def test_normalize_many_to_many(spark, case):
    folder, _, cur = case
    pos = {}
    arts = defaultdict(set)
    for k, (c, _) in cur.items():
        for i, key in enumerate(c.author_keys()):
            pos.setdefault((k, *key), i)
            arts[key].add(k)
    want = {link: (p, len(arts[link[1:]])) for link, p in pos.items()}
    got = {
        (r.article_id, r.last_name, r.first_name, r.collective_name, r.identifier): (r.pos, r.articles)
        for r in jobs.normalize_many_to_many(spark, folder).collect()
    }
    assert got == want


def test_write_articles_columns(spark, case):
    folder, _, cur = case
    want = {}
    for k, (c, _) in cur.items():
        a, j = c.article, c.journal
        info = c.mc.find("MedlineJournalInfo")
        langs = a.findall("Language")
        lists = c.mc.findall("KeywordList")
        gi = lambda t: text(info.find(t)) if info is not None else None
        want[k] = (
            text(j.find("JournalIssue/Volume")),
            text(j.find("JournalIssue/Issue")),
            text(a.find("Pagination/MedlinePgn")),
            text(langs[0]) if langs else None,
            text(c.mc.find("CoiStatement")),
            text(a.find("Abstract/CopyrightInformation")),
            lists[0].get("Owner") if lists else None,
            gi("Country"),
            gi("MedlineTA"),
            gi("NlmUniqueID"),
        )
    cols = ("volume", "issue", "pagination", "language", "coi_statement", "abstract_copyright_information", "keywords_owner",
            "journal_country", "journal_medline_ta", "journal_nlm_id")
    got = {r.id: tuple(r[c] for c in cols) for r in jobs.write_articles(spark, folder).collect()}
    assert got == want


def test_plain_corpus(spark, case):
    folder, _, cur = case
    tag = re.compile(r"</?[A-Za-z_][-A-Za-z0-9_.:]*(?:\s[^<>]*)?/?>")

    def strip(t):
        if t is None:
            return None
        while tag.search(t):
            t = tag.sub("", t)
        return t

    want = want_bag((k, strip(c.title()), strip(c.abstract())) for k, (c, _) in cur.items())
    assert bag(jobs.plain_corpus(spark, folder), "id", "title", "abstract") == want


def test_journal_variants(spark, case):
    folder, cits, _ = case
    variants = defaultdict(set)
    citations = defaultdict(int)
    for c in cits:
        if c.reason is not None:
            continue
        j, info = c.journal, c.mc.find("MedlineJournalInfo")
        g = (lambda t: text(info.find(t))) if info is not None else (lambda t: None)
        variants[c.journal_key()].add((text(j.find("Title")), text(j.find("ISOAbbreviation")), text(j.find("ISSN")), g("Country"), g("MedlineTA"), g("NlmUniqueID")))
        citations[c.journal_key()] += 1
    want = {k: (len(v), citations[k]) for k, v in variants.items() if len(v) > 1}
    got = {r.journal_key: (r.variants, r.citations) for r in jobs.journal_variants(spark, folder).collect()}
    assert got == want
