"""A slow, obviously-correct reading of the feed in plain Python, used to check the Spark jobs.

It reads the Parquet tables with pyarrow, parses each element with the
standard library's XML parser and takes verbatim element content (inner
markup and escapes kept) straight from the source text.
"""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

VERBATIM = ("ArticleTitle", "AbstractText", "Keyword")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def kind(xml: str) -> str:
    m = re.match(r"\s*<([A-Za-z_][-A-Za-z0-9_.]*)", xml)
    return m.group(1) if m else ""


def raw_contents(xml: str, tag: str) -> list[str]:
    """Inner text of every ``tag`` element in document order, as written; CDATA gives its inner text."""
    out = []
    for m in re.finditer(rf"<{tag}(?:\s[^>]*?)?(/>|>(.*?)</{tag}>)", xml, re.S):
        if m.group(1) == "/>":
            out.append("")
            continue
        inner = m.group(2)
        cd = re.fullmatch(r"<!\[CDATA\[(.*)\]\]>", inner, re.S)
        out.append(cd.group(1) if cd else inner)
    return out


def digits(s) -> bool:
    return s is not None and len(s) > 0 and all(c in "0123456789" for c in s)


def text(e):
    return None if e is None else (e.text or "")


def medline_year(md):
    if md is None:
        return None
    def num(s):
        return int(s) if digits(s) else None
    toks = md.split(" ")
    if md.startswith(("Summer", "Winter", "Spring", "Fall")):
        return num(toks[1]) if len(toks) >= 2 else None
    b = md.encode()
    if len(b) == 5:
        return num(md)
    if len(b) >= 5 and b[4:5] == b"-":
        pieces = md.split("-")
        pick = pieces[1] if len(pieces) >= 2 and len(pieces[1].encode()) == 4 else pieces[0]
        return num(pick)
    first = toks[0].encode()
    return num(first[:4].decode("utf-8", "replace")) if len(first) >= 4 else None


class Citation:
    def __init__(self, file_name, record_no, xml):
        self.file_name, self.record_no, self.xml = file_name, record_no, xml
        try:
            self.root = ET.fromstring(xml)
            self.well_formed = True
        except ET.ParseError:
            self.root = None
            self.well_formed = False
        mc = self.mc = self.root.find("MedlineCitation") if self.root is not None else None
        pmid = mc.find("PMID") if mc is not None else None
        self.pmid_text = text(pmid)
        self.version_text = pmid.get("Version") if pmid is not None else None
        self.article = mc.find("Article") if mc is not None else None
        self.journal = self.article.find("Journal") if self.article is not None else None

    @property
    def reason(self):
        if not self.well_formed:
            return "malformed"
        if not digits(self.pmid_text):
            return "bad_pmid"
        if self.article is None:
            return "no_article"
        if self.journal is None:
            return "no_journal"
        return None

    @property
    def id(self):
        return int(self.pmid_text)

    @property
    def version(self):
        return int(self.version_text) if digits(self.version_text) else 0

    def title(self):
        t = raw_contents(self.xml, "ArticleTitle")
        return t[0] if t else None

    def sections(self):
        elems = self.article.findall("Abstract/AbstractText") if self.article is not None else []
        raws = raw_contents(self.xml, "AbstractText")
        return [(e.get("Label"), e.get("NlmCategory"), raws[i]) for i, e in enumerate(elems)]

    def abstract(self):
        s = self.sections()
        return "".join(" " + x[2] for x in s) if s else None

    def pub_year(self):
        pd = self.journal.find("JournalIssue/PubDate") if self.journal is not None else None
        if pd is None:
            return None
        y = pd.find("Year")
        if y is not None:
            return int(y.text) if digits(y.text) else None
        md = pd.find("MedlineDate")
        return medline_year(text(md)) if md is not None else None

    def retracted(self):
        types = self.article.findall("PublicationTypeList/PublicationType") if self.article is not None else []
        return any(t.get("UI") in ("D016440", "D016441") for t in types)

    def keywords(self):
        raws = raw_contents(self.xml, "Keyword")
        out, i = [], 0
        for kl in self.mc.findall("KeywordList"):
            for k in kl.findall("Keyword"):
                out.append((kl.get("Owner"), k.get("MajorTopicYN") == "Y", raws[i]))
                i += 1
        return out

    def authors(self):
        out = []
        for a in self.article.findall("AuthorList/Author"):
            ident = a.find("Identifier")
            aff = a.find("Affiliation")
            if aff is None:
                aff = a.find("AffiliationInfo/Affiliation")
            out.append(
                (
                    text(a.find("LastName")),
                    text(a.find("ForeName")),
                    text(a.find("CollectiveName")),
                    text(ident),
                    ident.get("Source") if ident is not None else None,
                    text(aff),
                )
            )
        return out

    def cites(self):
        out = []
        for pos, c in enumerate(self.mc.findall("CommentsCorrectionsList/CommentsCorrections")):
            p = c.find("PMID")
            if c.get("RefType") == "Cites" and p is not None and digits(p.text):
                out.append((pos, int(p.text)))
        return out

    def comments(self):
        """(RefType, PMID text) of every CommentsCorrections element, in order."""
        return [
            (c.get("RefType"), text(c.find("PMID")))
            for c in self.mc.findall("CommentsCorrectionsList/CommentsCorrections")
        ]

    def heading_uis(self):
        """Descriptor UIs of the subject headings, in order (None where absent)."""
        out = []
        for h in self.mc.findall("MeshHeadingList/MeshHeading"):
            d = h.find("DescriptorName")
            out.append(d.get("UI") if d is not None else None)
        return out

    def author_keys(self):
        """Natural key (last, fore, collective, identifier) of every author, in order."""
        return [(a[0], a[1], a[2], a[3]) for a in self.authors()]

    def journal_key(self):
        iso, issn, ttl = (text(self.journal.find(t)) for t in ("ISOAbbreviation", "ISSN", "Title"))
        if iso is not None and issn is not None:
            return f"{iso}_{issn}"
        if iso is not None:
            return iso
        if issn is not None:
            return "_" + issn
        return ttl


def citations(folder: str) -> list[Citation]:
    rows = sorted(table(folder, "feed_records"), key=lambda r: (r["file_name"], r["record_no"]))
    return [Citation(r["file_name"], r["record_no"], r["record_xml"]) for r in rows if kind(r["record_xml"]) == "PubmedArticle"]


def current(cits: list[Citation]) -> dict[int, tuple[Citation, int]]:
    """PMID -> (kept citation, arrivals); input in feed order."""
    best: dict[int, tuple[Citation, int]] = {}
    for c in cits:
        if c.reason is not None:
            continue
        k = c.id
        if k not in best:
            best[k] = (c, 1)
        else:
            kept, n = best[k]
            best[k] = (c if c.version > kept.version else kept, n + 1)
    return best
