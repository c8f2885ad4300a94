"""Reading the citation feed.

The feed arrives as top-level XML elements, one row per element with its file
name and 1-based position (``file_name``, ``record_no``). Feed order is file
name order, then position; baseline files (``...n...``) sort before update
files (``...u...``).

Parsing runs ``from_xml`` with a fixed schema on each element, entirely in the
JVM. A malformed element becomes a corrupt record and costs only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.numbers import is_digits, unsigned
from citeweave.functions.text import CDATA, holds_markup, wrap_verbatim
from citeweave.session import table_path
from citeweave.sources.schema import DELETION_SCHEMA, PARSE_OPTIONS, VERBATIM_PATHS, WELL_FORMED_SCHEMA, has_path, pruned_schema

ARTICLE = "PubmedArticle"
BOOK_ARTICLE = "PubmedBookArticle"
DELETION = "DeleteCitation"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Give XML parsing of a stored table at least one task per core.

    Large feeds arrive as many files and row groups, which already yields
    plenty of scan tasks, and are left alone. A feed that lands in fewer
    splits than the cluster has cores is hash-partitioned on its row key
    before parsing, so parsing, the expensive step, runs in parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "file_name", "record_no")
    return df


# The citation's own PMID is the first child of MedlineCitation. The XML
# parser turns whitespace-only text into NULL, so a PMID written as blanks is
# read from the raw text to keep it as written.
_BLANK_PMID = r"<MedlineCitation(?:\s[^>]*)?>\s*<PMID(?:\s[^>]*)?>([ \t\r\n]+)</PMID>"


def element_kind(xml="record_xml"):
    """Name of the top-level element of a record."""
    c = F.col(xml) if isinstance(xml, str) else xml
    return F.regexp_extract(c, r"^\s*<([A-Za-z_][-A-Za-z0-9_.]*)", 1)


def with_kind(records: DataFrame) -> DataFrame:
    return records.withColumn("element", element_kind("record_xml"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed records table with each row's element name."""
    return with_kind(spread(read_table(spark, folder, "feed_records")))


def _sound(xml: str, wrapped: str, verbatim: list[str]):
    """Whether a citation is well-formed where the parse of its wrapped text does not look.

    Nothing but comments may follow the closing tag. Inline markup that is
    wrapped must be well-formed too, so records that have some are read once
    more as they stand, with a schema that keeps nothing.
    """
    rest = r"\s*+>(?s:\s|<!--.*?-->)*+$"
    end = F.locate(f"</{ARTICLE}", F.col(xml))
    # Almost every record passes the first look, which is much faster. A later tag may stand in a comment.
    suspect = F.col(xml).rlike(rf"</{ARTICLE}(?!{rest})")
    sound = F.when(suspect, F.substr(F.col(xml), end).rlike(rf"^</{ARTICLE}{rest}")).otherwise(True)
    if not verbatim:
        return sound
    as_written = F.from_xml(F.col(xml), WELL_FORMED_SCHEMA, PARSE_OPTIONS)["_corrupt_record"].isNull()
    hidden = holds_markup(F.col(wrapped)) | F.col(xml).contains(CDATA)
    return sound & F.when(hidden, as_written).otherwise(True)


def parse_elements(records: DataFrame, keep_raw: bool = False, carry: tuple = (), need=None) -> DataFrame:
    """Every feed element with its citation parsed when it is a ``PubmedArticle``.

    ``need`` lists the element paths the caller reads (see
    :func:`citeweave.sources.schema.referenced_paths`); the parse then uses a
    schema cut down to those, and wraps only the verbatim elements it keeps.
    ``None`` parses everything.

    Columns: ``file_name``, ``record_no``, ``element``, ``well_formed``, ``mc``
    (the MedlineCitation struct, NULL when malformed), ``pd`` (PubmedData),
    ``pmid_text``, ``version_text``, ``deletion_pmids`` (PMID entries of a
    ``DeleteCitation``, 0 for other elements) and, with ``keep_raw``,
    ``record_xml``, plus any ``carry`` columns. Non-article elements carry
    NULL citation columns.
    """
    if "element" not in records.columns:
        records = with_kind(records)
    is_article = F.col("element") == ARTICLE
    # The parse sits inside a generator so the optimizer never copies the
    # from_xml call into pushed-down filters: each record is parsed once.
    schema = pruned_schema(need)
    verbatim = [name for name, path in VERBATIM_PATHS.items() if has_path(schema, path)]
    # Wrapped once, ahead of the generator, which works out each of its parts anew.
    records = records.withColumn("wrapped", F.when(is_article, wrap_verbatim("record_xml", verbatim)))
    parsed = F.when(is_article, F.from_xml("wrapped", schema, PARSE_OPTIONS))
    notice = F.when(
        F.col("element") == DELETION,
        F.coalesce(F.size(F.from_xml(F.col("record_xml"), DELETION_SCHEMA, PARSE_OPTIONS)["PMID"]), F.lit(0)),
    ).otherwise(F.lit(0))
    blank_pmid = F.when(is_article, F.nullif(F.regexp_extract("record_xml", _BLANK_PMID, 1), F.lit("")))
    keep = ["file_name", "record_no", "element", *carry] + (["record_xml"] if keep_raw else [])
    both = F.struct(parsed.alias("x"), F.when(is_article, _sound("record_xml", "wrapped", verbatim)).alias("sound"))
    out = records.select(
        *keep, notice.alias("deletion_pmids"), blank_pmid.alias("blank_pmid"), F.explode(F.array(both)).alias("both")
    ).select(*keep, "deletion_pmids", "blank_pmid", "both.*")
    well_formed = F.when(is_article, F.col("x._corrupt_record").isNull() & F.col("sound"))
    ok = F.coalesce(well_formed, F.lit(False))
    return out.select(
        *keep,
        "deletion_pmids",
        well_formed.alias("well_formed"),
        F.when(ok, F.col("x.MedlineCitation")).alias("mc"),
        (F.when(ok, F.col("x.PubmedData")) if "PubmedData" in schema.fieldNames() else F.lit(None)).alias("pd"),
        F.when(ok, F.coalesce(F.col("x.MedlineCitation.PMID._VALUE"), F.col("blank_pmid"))).alias("pmid_text"),
        F.when(ok, F.col("x.MedlineCitation.PMID._Version")).alias("version_text"),
    )


def parse_citations(records: DataFrame, keep_raw: bool = False, carry: tuple = (), need=None) -> DataFrame:
    """One row per ``PubmedArticle`` element, parsed (see :func:`parse_elements`)."""
    if "element" not in records.columns:
        records = with_kind(records)
    articles = records.where(F.col("element") == ARTICLE)
    return parse_elements(articles, keep_raw, carry, need).drop("deletion_pmids")


def invalid_reason():
    """Why a parsed citation cannot be loaded, or NULL when it can.

    The first applicable reason wins: not well-formed XML, a PMID that is
    absent or not all ASCII digits (no trimming), no Article, no Journal.
    Elements other than ``PubmedArticle`` are never quarantined.
    """
    pmid_ok = F.coalesce(is_digits(F.col("pmid_text")), F.lit(False)) & F.col("pmid_text").try_cast("bigint").isNotNull()
    return (
        F.when(F.col("element") != F.lit(ARTICLE), F.lit(None).cast("string"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(~pmid_ok, F.lit("bad_pmid"))
        .when(F.col("mc.Article").isNull(), F.lit("no_article"))
        .when(F.col("mc.Article.Journal").isNull(), F.lit("no_journal"))
    )


def valid_citations(parsed: DataFrame) -> DataFrame:
    """Loadable citations with their typed key columns ``id`` and ``version``.

    ``version`` is the PMID ``Version`` attribute, 0 when absent.
    """
    valid = parsed.where(invalid_reason().isNull())
    return valid.select(
        F.col("pmid_text").try_cast("bigint").alias("id"),
        F.coalesce(unsigned(F.col("version_text"), as_type="int"), F.lit(0)).alias("version"),
        "*",
    )


def parse_deletions(records: DataFrame) -> DataFrame:
    """One row per PMID named in a ``DeleteCitation`` element.

    Columns: ``file_name``, ``record_no``, ``pos`` (0-based within the notice),
    ``pmid_text`` and ``version_text``.
    """
    if "element" not in records.columns:
        records = with_kind(records)
    notices = records.where(F.col("element") == DELETION)
    parsed = notices.select(
        "file_name",
        "record_no",
        F.explode(F.array(F.from_xml(F.col("record_xml"), DELETION_SCHEMA, PARSE_OPTIONS))).alias("x"),
    )
    return parsed.select(
        "file_name",
        "record_no",
        F.posexplode(F.col("x.PMID")).alias("pos", "p"),
    ).select(
        "file_name",
        "record_no",
        "pos",
        F.col("p._VALUE").alias("pmid_text"),
        F.col("p._Version").alias("version_text"),
    )
