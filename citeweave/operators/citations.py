"""Per-record citation jobs: projections, typed fields, validation and feed bookkeeping.

All of these are narrow: they parse and project each record where it lies and
never shuffle, except where a per-file or per-key count is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.dates import medline_year, publication_year, revision_date, revision_date_number
from citeweave.functions.flags import is_retracted, is_yes
from citeweave.functions.keys import composite_key
from citeweave.functions.numbers import unsigned
from citeweave.functions.text import assemble_sections, strip_markup
from citeweave.operators.versions import choose_current
from citeweave.operators.ordering import rank_in_order
from citeweave.session import cut_lineage
from citeweave.sources.schema import referenced_paths
from citeweave.sources.feed import (
    ARTICLE,
    BOOK_ARTICLE,
    DELETION,
    invalid_reason,
    parse_citations,
    parse_elements,
    parse_deletions,
    valid_citations,
    with_kind,
)

KEY = ["file_name", "record_no"]


def _well_formed(records: DataFrame, *reads) -> DataFrame:
    """Well-formed citations, parsed with just the parts the ``reads`` expressions use."""
    return parse_citations(records, need=referenced_paths(reads)).where(F.col("well_formed"))


def current_articles(records: DataFrame, payload: dict | None = None) -> DataFrame:
    """Current version of every article (see :func:`choose_current`) with the named payload.

    Only the parts of each citation that the payload reads are parsed.
    """
    need = referenced_paths((payload or {}).values())
    return choose_current(valid_citations(parse_citations(records, need=need)), payload)


# ---------------------------------------------------------------- scanning


def scan_articles(records: DataFrame) -> DataFrame:
    """One typed row per PubmedArticle element, keeping its feed position."""
    p = parse_citations(records, need=[("MedlineCitation", "Article", "AuthorList", "Author")])
    return p.select(
        *KEY,
        "pmid_text",
        "version_text",
        "well_formed",
        (F.col("well_formed") & F.col("mc.Article").isNotNull()).alias("has_article"),
        F.when(F.col("well_formed"), F.coalesce(F.size("mc.Article.AuthorList.Author"), F.lit(0)))
        .cast("int")
        .alias("n_authors"),
    )


def scan_deletions(records: DataFrame) -> DataFrame:
    """PMIDs named in deletion notices, with the notice's position in the feed."""
    d = parse_deletions(records)
    return d.select(
        *KEY,
        F.col("pos").cast("int").alias("pos"),
        unsigned("pmid_text").alias("pmid"),
        unsigned("version_text", as_type="int").alias("version"),
    )


def source_lineage(records: DataFrame) -> DataFrame:
    """Source files with their citation counts and a file id in name order."""
    arts = (records if "element" in records.columns else with_kind(records)).where(F.col("element") == ARTICLE)
    per_file = arts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("citations"),
        F.min("record_no").alias("first_record"),
        F.max("record_no").alias("last_record"),
    )
    # One row per file: the window sorts the (small) file list, not the feed.
    return per_file.select(
        "file_name",
        F.row_number().over(Window.orderBy("file_name")).cast("bigint").alias("file_id"),
        "citations",
        "first_record",
        "last_record",
    )


def union_inputs(records: DataFrame, files: DataFrame) -> DataFrame:
    """All PubmedArticle elements of baseline and update files as one stream in feed order.

    ``arrival`` is the global 1-based rank in feed order (file name, then
    position): the rank inside the file, computed block-wise, plus the number
    of citations in earlier files, from one row per file. No task sorts a
    whole file or the whole feed.
    """
    parsed = cut_lineage(parse_citations(records, need=()).select(*KEY, "pmid_text"))  # three uses, one parse
    in_file = rank_in_order(parsed, ["file_name"], [], "record_no", out="in_file")
    # One row per file: the citations of all files before it in name order.
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).select(
        "file_name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    feed_of = files.groupBy("file_name").agg(F.min("feed").alias("feed"))
    ranked = in_file.join(offsets, "file_name").withColumn("arrival", (F.col("offset") + F.col("in_file")).cast("bigint"))
    return ranked.join(feed_of, "file_name", "left").select(*KEY, "feed", "arrival", "pmid_text")


def first_n_per_file(records: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` PubmedArticle elements of each file, counted before validation.

    Positions alone tell where each file's first ``n`` end; only the records
    up to there are shuffled and parsed.
    """
    arts = with_kind(records).where(F.col("element") == ARTICLE)
    ends = rank_in_order(arts.select(*KEY), ["file_name"], [], "record_no", out="seq").where(F.col("seq") <= n)
    few = arts.join(ends.groupBy("file_name").agg(F.max("record_no").alias("last")), "file_name").where("record_no <= last").drop("last")
    numbered = rank_in_order(few, ["file_name"], [], "record_no", out="seq").where(F.col("seq") <= n)
    parsed = parse_citations(numbered, carry=("seq",), need=())
    return parsed.select(*KEY, F.col("seq").cast("int").alias("seq"), "pmid_text")


def filter_has_article(records: DataFrame) -> DataFrame:
    """Well-formed citations that have an Article element."""
    return _well_formed(records).where(F.col("mc.Article").isNotNull()).select(*KEY, "pmid_text")


def quarantine_invalid(records: DataFrame, strict: bool = False) -> DataFrame:
    """Citations that cannot be loaded, with the first reason and the raw XML.

    With ``strict`` the job fails at the first unusable record instead, naming
    its file, position and reason, for loads that must not skip anything.
    """
    p = parse_citations(records, keep_raw=True, need=())
    bad = p.select(*KEY, invalid_reason().alias("reason"), F.col("record_xml").alias("raw")).where(F.col("reason").isNotNull())
    if strict:
        message = F.format_string("unusable citation %s #%d: %s", F.col("file_name"), F.col("record_no"), F.col("reason"))
        return bad.select(*KEY, F.coalesce(F.raise_error(message).cast("string"), F.col("reason")).alias("reason"), "raw")
    return bad


def load_statistics(records: DataFrame, with_total: bool = True) -> DataFrame:
    """Per-file element counts: articles, book articles, deletion PMIDs and quarantined articles.

    One pass: each element is parsed once and contributes its counts; a
    rollup adds the total row (``file_name`` NULL).
    """
    e = parse_elements(records, need=())
    contrib = e.select(
        "file_name",
        (F.col("element") == ARTICLE).cast("long").alias("articles"),
        (F.col("element") == BOOK_ARTICLE).cast("long").alias("book_articles"),
        F.col("deletion_pmids").cast("long").alias("deletion_pmids"),
        F.coalesce(invalid_reason().isNotNull(), F.lit(False)).cast("long").alias("quarantined"),
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("articles", "book_articles", "deletion_pmids", "quarantined")]
    if with_total:
        out = contrib.rollup("file_name").agg(*sums, F.grouping("file_name").alias("_total"))
        return out.where(F.col("file_name").isNotNull() | (F.col("_total") == 1)).drop("_total")
    return contrib.groupBy("file_name").agg(*sums)


# ---------------------------------------------------------------- typed fields


def parse_identifiers(records: DataFrame) -> DataFrame:
    """PMID, version, year and day parsed as range-checked unsigned decimals, with a count of failures."""
    p = _well_formed(records, F.col("mc.Article.Journal.JournalIssue.PubDate"))
    fields = {
        "pmid": (F.col("pmid_text"), 2**32, "bigint"),
        "version": (F.col("version_text"), 2**8, "int"),
        "pub_year": (F.col("mc.Article.Journal.JournalIssue.PubDate.Year"), 2**16, "int"),
        "pub_day": (F.col("mc.Article.Journal.JournalIssue.PubDate.Day"), 2**8, "int"),
    }
    cols = [unsigned(text, limit, t).alias(name) for name, (text, limit, t) in fields.items()]
    bad = sum(
        (F.when(text.isNotNull() & unsigned(text, limit, t).isNull(), 1).otherwise(0) for text, limit, t in fields.values()),
        F.lit(0),
    )
    return p.select(*KEY, *cols, bad.cast("int").alias("bad_fields"))


def publication_date(records: DataFrame) -> DataFrame:
    """Publication year, month and day of each well-formed citation with a Journal."""
    d = F.col("mc.Article.Journal.JournalIssue.PubDate")
    p = _well_formed(records, d).where(F.col("mc.Article.Journal").isNotNull())
    return p.select(
        *KEY,
        publication_year(d["Year"], d["MedlineDate"]).alias("pub_year"),
        d["Month"].alias("pub_month"),
        unsigned(d["Day"], as_type="int").alias("pub_day"),
    )


def medline_years(records: DataFrame) -> DataFrame:
    """Each distinct free-text MedlineDate with the year the feed's rules give it."""
    # Read straight from the element text, so dates inside records that are
    # cut short elsewhere are listed too.
    texts = records.select(F.explode(F.regexp_extract_all("record_xml", F.lit(r"<MedlineDate>([^<]*)</MedlineDate>"), 1)).alias("medline_date"))
    return texts.distinct().select("medline_date", medline_year("medline_date").alias("year"))


def retracted_flag(records: DataFrame) -> DataFrame:
    retracted = is_retracted("mc.Article.PublicationTypeList.PublicationType")
    p = _well_formed(records, retracted).where(F.col("mc.Article").isNotNull())
    return p.select(*KEY, retracted.alias("retracted"))


def assemble_abstracts(records: DataFrame) -> DataFrame:
    full = assemble_sections("mc.Article.Abstract.AbstractText")
    p = _well_formed(records, full).where(F.col("mc.Article").isNotNull())
    return p.select(*KEY, full.alias("full_abstract"))


def strip_abstract_markup(records: DataFrame) -> DataFrame:
    return assemble_abstracts(records).select(*KEY, strip_markup("full_abstract").alias("plain"))


def revision_dates(records: DataFrame) -> DataFrame:
    n = revision_date_number("mc.DateRevised", "mc.DateCompleted", "mc.DateCreated")
    p = _well_formed(records, n)
    return p.select(*KEY, n.alias("date_revised")).select(*KEY, "date_revised", revision_date("date_revised").alias("revised_on"))


def article_row_columns() -> list:
    """Flat article columns computed from a parsed citation (``mc``)."""
    d = F.col("mc.Article.Journal.JournalIssue.PubDate")
    return [
        F.col("mc.Article.ArticleTitle").alias("title"),
        revision_date_number("mc.DateRevised", "mc.DateCompleted", "mc.DateCreated").alias("date_revised"),
        publication_year(d["Year"], d["MedlineDate"]).alias("pub_year"),
        is_retracted("mc.Article.PublicationTypeList.PublicationType").alias("retracted"),
        F.element_at(F.col("mc.KeywordList"), 1)["_Owner"].alias("keywords_owner"),
    ]


def project_articles(records: DataFrame) -> DataFrame:
    """One flat article row per valid record, before any version choice."""
    cols = article_row_columns()
    v = valid_citations(parse_citations(records, need=referenced_paths(cols)))
    return v.select(*KEY, "id", "version", *cols)


def bibliographic_fields(records: DataFrame) -> DataFrame:
    a = F.col("mc.Article")
    p = _well_formed(
        records,
        a["Journal"]["JournalIssue"],
        a["Pagination"],
        a["Language"],
        a["Abstract"]["CopyrightInformation"],
        F.col("mc.CoiStatement"),
        F.col("mc.MedlineJournalInfo"),
    ).where(F.col("mc.Article").isNotNull())
    return p.select(
        *KEY,
        a["Journal"]["JournalIssue"]["Volume"].alias("volume"),
        a["Journal"]["JournalIssue"]["Issue"].alias("issue"),
        a["Pagination"]["MedlinePgn"].alias("pagination"),
        F.element_at(a["Language"], 1).alias("language"),
        F.coalesce(a["Language"], F.array().cast("array<string>")).alias("languages"),
        F.col("mc.CoiStatement").alias("coi_statement"),
        a["Abstract"]["CopyrightInformation"].alias("copyright"),
        F.col("mc.MedlineJournalInfo.Country").alias("country"),
        F.col("mc.MedlineJournalInfo.MedlineTA").alias("medline_ta"),
        F.col("mc.MedlineJournalInfo.NlmUniqueID").alias("nlm_unique_id"),
    )


def major_topic_flags(records: DataFrame) -> DataFrame:
    """Major-topic counts by element kind over all well-formed records, repeats included.

    Counted per record from its arrays and summed, so each record is parsed once.
    """
    p = _well_formed(records, F.col("mc.MeshHeadingList"), F.col("mc.KeywordList"))
    heads = F.coalesce(F.col("mc.MeshHeadingList.MeshHeading"), F.array())
    descriptor_flags = F.transform(heads, lambda h: h["DescriptorName"]["_MajorTopicYN"])
    qualifier_flags = F.flatten(
        F.transform(heads, lambda h: F.transform(F.coalesce(h["QualifierName"], F.array()), lambda q: q["_MajorTopicYN"]))
    )
    keyword_flags = F.flatten(
        F.transform(
            F.coalesce(F.col("mc.KeywordList"), F.array()),
            lambda l: F.transform(F.coalesce(l["Keyword"], F.array()), lambda k: k["_MajorTopicYN"]),
        )
    )

    def counts(flags):
        total = F.size(flags)
        major = F.size(F.filter(flags, lambda f: is_yes(f)))
        return major, total - major

    per_record = p.select(
        *[
            c.alias(f"{kind}_{part}")
            for kind, flags in (("descriptor", descriptor_flags), ("qualifier", qualifier_flags), ("keyword", keyword_flags))
            for part, c in zip(("major", "other"), counts(flags))
        ]
    )
    totals = per_record.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in per_record.columns])
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_major").alias("major"), F.col(f"{kind}_other").alias("other"))
                    for kind in ("descriptor", "qualifier", "keyword")
                ]
            )
        )
    )


def composite_keys(records: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Journal natural keys as ``0:iso|1:issn|2:title``; also the count of rejected occurrences.

    Returns ``(keys, rejected)`` where ``rejected`` is a one-row frame holding
    the number of Journal occurrences with a missing part. With
    ``materialize`` the journal triples are checkpointed once, so computing
    both results parses the feed a single time.
    """
    p = _well_formed(records, F.col("mc.Article.Journal")).where(F.col("mc.Article.Journal").isNotNull())
    j = p.select(
        F.col("mc.Article.Journal.ISOAbbreviation").alias("iso_abbreviation"),
        F.col("mc.Article.Journal.ISSN").alias("issn"),
        F.col("mc.Article.Journal.Title").alias("title"),
    )
    if materialize:
        j = cut_lineage(j)
    complete = F.col("iso_abbreviation").isNotNull() & F.col("issn").isNotNull() & F.col("title").isNotNull()
    keys = (
        j.where(complete)
        .distinct()
        .select("iso_abbreviation", "issn", "title", composite_key("iso_abbreviation", "issn", "title").alias("key"))
    )
    rejected = j.agg(F.count(F.when(~complete, 1)).alias("rejected"))
    return keys, rejected


def deletion_kinds() -> tuple[str, str, str]:
    return ARTICLE, BOOK_ARTICLE, DELETION


# Reference SQL (DuckDB dialect): per-file bookkeeping stated straight from the
# element names, without parsing XML.

SOURCE_LINEAGE_SQL = """
WITH arts AS (
  SELECT file_name, record_no FROM feed_records
  WHERE regexp_extract(record_xml, '^\\s*<([A-Za-z_][-A-Za-z0-9_.]*)', 1) = 'PubmedArticle'
)
SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_id, count(*) AS citations,
  min(record_no) AS first_record, max(record_no) AS last_record
FROM arts GROUP BY file_name
"""

# The year rules of medline_years, stated in SQL over the raw element text. The fifth byte is
# '-' when some prefix of one to four characters takes exactly four bytes and '-' follows it.
MEDLINE_YEARS_SQL = """
WITH dates AS (
  SELECT DISTINCT unnest(regexp_extract_all(record_xml, '<MedlineDate>([^<]*)</MedlineDate>', 1)) AS medline_date
  FROM feed_records
), picked AS (
  SELECT medline_date,
    CASE
      WHEN starts_with(medline_date, 'Summer') OR starts_with(medline_date, 'Winter')
        OR starts_with(medline_date, 'Spring') OR starts_with(medline_date, 'Fall')
        THEN split_part(medline_date, ' ', 2)
      WHEN strlen(medline_date) = 5 THEN medline_date
      WHEN (strlen(left(medline_date, 1)) = 4 AND substring(medline_date, 2, 1) = '-')
        OR (strlen(left(medline_date, 2)) = 4 AND substring(medline_date, 3, 1) = '-')
        OR (strlen(left(medline_date, 3)) = 4 AND substring(medline_date, 4, 1) = '-')
        OR (strlen(left(medline_date, 4)) = 4 AND substring(medline_date, 5, 1) = '-') THEN
        CASE WHEN strlen(split_part(medline_date, '-', 2)) = 4 THEN split_part(medline_date, '-', 2)
             ELSE split_part(medline_date, '-', 1) END
      WHEN strlen(split_part(medline_date, ' ', 1)) >= 4 THEN left(split_part(medline_date, ' ', 1), 4)
    END AS piece
  FROM dates
)
SELECT medline_date,
  CASE WHEN regexp_full_match(piece, '[0-9]+') THEN TRY_CAST(piece AS INTEGER) END AS year
FROM picked
"""

# PMIDs listed in deletion notices, read with a pattern over the notice text.
SCAN_DELETIONS_SQL = """
WITH notices AS (
  SELECT file_name, record_no,
    regexp_extract_all(record_xml, '<PMID(\\s[^>]*)?>([^<]*)</PMID>', 1) AS attrs,
    regexp_extract_all(record_xml, '<PMID(\\s[^>]*)?>([^<]*)</PMID>', 2) AS texts
  FROM feed_records
  WHERE regexp_extract(record_xml, '^\\s*<([A-Za-z_][-A-Za-z0-9_.]*)', 1) = 'DeleteCitation'
), listed AS (
  SELECT file_name, record_no, CAST(i - 1 AS INTEGER) AS pos, texts[i] AS pmid_text,
    nullif(regexp_extract(attrs[i], 'Version="([^"]*)"', 1), '') AS version_text
  FROM notices, range(1, len(texts) + 1) AS r(i)
)
SELECT file_name, record_no, pos,
  CASE WHEN regexp_full_match(pmid_text, '[0-9]+') THEN TRY_CAST(pmid_text AS BIGINT) END AS pmid,
  CASE WHEN regexp_full_match(version_text, '[0-9]+') THEN TRY_CAST(version_text AS INTEGER) END AS version
FROM listed
"""
