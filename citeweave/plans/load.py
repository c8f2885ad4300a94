"""Batch and incremental loads of the citation feed.

A batch load parses every element once, stages the parsed rows, chooses the
current version of every article, and derives the article table and every
child, dimension and bridge table from the staged current rows, so children
of a superseded version never reach a bridge. Each load writes to a fresh
folder under the shared checkpoint root; nothing being read is overwritten,
and a retried load simply writes a new folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.dates import publication_year, revision_date_number
from citeweave.functions.flags import is_retracted
from citeweave.functions.keys import journal_key, surrogate_id
from citeweave.functions.numbers import unsigned
from citeweave.functions.text import assemble_sections, strip_markup
from citeweave.operators import children, entities
from citeweave.operators.citations import current_articles, source_lineage
from citeweave.operators.versions import choose_current
from citeweave.plans.tables import declared
from citeweave.session import cut_lineage
from citeweave.sources.feed import ARTICLE, BOOK_ARTICLE, DELETION, invalid_reason, parse_elements
from citeweave.sources.files import read_feed_folder

# Width of one id range partition of the article table.
ID_RANGE = 1_000_000


def article_fields() -> dict[str, Column]:
    """The article table's columns computed from a parsed citation (``mc``), by name."""
    a = F.col("mc.Article")
    d = F.col("mc.Article.Journal.JournalIssue.PubDate")
    return {
        "title": a["ArticleTitle"],
        "full_abstract": assemble_sections(a["Abstract"]["AbstractText"]),
        "date_revised": revision_date_number("mc.DateRevised", "mc.DateCompleted", "mc.DateCreated"),
        "pub_year": publication_year(d["Year"], d["MedlineDate"]),
        "pub_month": d["Month"],
        "pub_day": unsigned(d["Day"], as_type="int"),
        "retracted": is_retracted(a["PublicationTypeList"]["PublicationType"]),
        "keywords_owner": F.element_at(F.col("mc.KeywordList"), 1)["_Owner"],
        "journal_key": journal_key(a["Journal"]["ISOAbbreviation"], a["Journal"]["ISSN"], a["Journal"]["Title"]),
        "volume": a["Journal"]["JournalIssue"]["Volume"],
        "issue": a["Journal"]["JournalIssue"]["Issue"],
        "pagination": a["Pagination"]["MedlinePgn"],
        "language": F.element_at(a["Language"], 1),
        "coi_statement": F.col("mc.CoiStatement"),
        # The citation carries one copyright text, the abstract's; both
        # copyright columns of the article model hold it.
        "copyright_information": a["Abstract"]["CopyrightInformation"],
        "abstract_copyright_information": a["Abstract"]["CopyrightInformation"],
        "journal_country": F.col("mc.MedlineJournalInfo.Country"),
        "journal_medline_ta": F.col("mc.MedlineJournalInfo.MedlineTA"),
        "journal_nlm_id": F.col("mc.MedlineJournalInfo.NlmUniqueID"),
    }


def article_columns() -> list[Column]:
    return [c.alias(name) for name, c in article_fields().items()]


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # Naming the columns saves a job that looks them up in the files.
    reader = df.sparkSession.read if partition_by else df.sparkSession.read.schema(df.schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` (never over an existing one) and read it back."""
    return _write(df, path)


def write_tables(tables: dict[str, DataFrame], out_dir: str, concurrent: int = 4) -> dict[str, DataFrame]:
    """Write independent tables as ``out_dir/<name>``, several Spark jobs at a time.

    Child and bridge tables of one load share no work after their common
    input is materialized, so their jobs are submitted together and the
    cluster stays busy while small tables finish. Returns them read back.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        futures = {name: pool.submit(_write, df, f"{out_dir}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def write_partitioned_articles(articles: DataFrame, path: str) -> DataFrame:
    """Write articles partitioned by id range, range-partitioned on id so files are balanced.

    The range shuffle takes its partition count from ``spark.sql.shuffle.partitions``
    (coalesced by adaptive execution), so file sizes follow the data, not the
    cluster size; each task writes a contiguous run of ids, sorted.
    """
    shuffled = articles.withColumn("id_range", (F.col("id") / F.lit(ID_RANGE)).cast("bigint"))
    shuffled = shuffled.repartitionByRange("id").sortWithinPartitions("id")
    return _write(shuffled, path, partition_by="id_range")


def element_counts(staged: DataFrame) -> DataFrame:
    """Per-file counts of articles, book articles, deletion PMIDs and quarantined articles of a staged feed."""
    return staged.groupBy("file_name").agg(
        F.count(F.when(F.col("element") == ARTICLE, 1)).alias("articles"),
        F.count(F.when(F.col("element") == BOOK_ARTICLE, 1)).alias("book_articles"),
        F.coalesce(F.sum("deletion_pmids"), F.lit(0)).cast("bigint").alias("deletion_pmids"),
        F.count("reason").alias("quarantined"),
    )


def stage(records: DataFrame, path: str) -> DataFrame:
    """Parse every element once and write the parsed rows, each with a ``row_id`` of its own.

    Citations get their ``reason`` to be left out, or their typed ``id`` and
    ``version``. Raw XML is kept for invalid citations and deletion notices only.
    """
    e = parse_elements(records, keep_raw=True).withColumn("reason", invalid_reason())
    usable = (F.col("element") == ARTICLE) & F.col("reason").isNull()
    e = e.withColumns({
        "record_xml": F.when(F.col("reason").isNotNull() | (F.col("element") == DELETION), F.col("record_xml")),
        "row_id": F.monotonically_increasing_id(),
        "id": F.when(usable, F.col("pmid_text").try_cast("bigint")),
        "version": F.when(usable, F.coalesce(unsigned(F.col("version_text"), as_type="int"), F.lit(0))),
    })
    return _write(e, path)


def staged_citations(staged: DataFrame) -> DataFrame:
    """The loadable citations of a staged feed, all versions."""
    return staged.where(F.col("id").isNotNull()).select("id", "version", "file_name", "record_no", "row_id", "mc", "pd")


# Superseded records go to every task while there are no more of them than this, at eight bytes each.
BROADCAST_SUPERSEDED = 4_000_000


def current_records(staged: DataFrame, path: str, marks: DataFrame | None = None, broadcast_rows: int = BROADCAST_SUPERSEDED) -> DataFrame:
    """The current version of every article of a staged feed, as parsed citations.

    Versions are chosen on keys alone, and the choice is written to ``path``.
    The records that lost, few as a rule, are then left out where they lie, so
    that no citation is shuffled or stored again. ``marks`` are deletions to
    apply first (see :func:`citeweave.plans.updates.deletion_marks`).
    """
    keys = staged.where(F.col("id").isNotNull()).select("id", "version", "file_name", "record_no", "row_id")
    left = keys if marks is None else without_deleted(keys, marks)
    kept = _write(choose_current(left, {"row_id": F.col("row_id")}), f"{path}/kept")
    lost = _write(keys.select("row_id").join(kept.select("row_id"), "row_id", "left_anti"), f"{path}/superseded")
    if lost.count() <= broadcast_rows:
        lost = F.broadcast(lost)
    # An anti join would keep readers from reading just the parts of a citation that they use.
    marked = staged_citations(staged).join(lost.withColumn("superseded", F.lit(True)), "row_id", "left")
    return marked.where("superseded IS NULL").drop("superseded")


def without_deleted(valid: DataFrame, marks: DataFrame) -> DataFrame:
    """Drop every arrival of a deleted PMID in files up to and including the last file that deletes it."""
    joined = valid.join(marks.select("id", "deleted_through"), "id", "left")
    keep = F.col("deleted_through").isNull() | (F.col("file_name") > F.col("deleted_through"))
    return joined.where(keep).drop("deleted_through")


def split_quarantine(records: DataFrame, staged_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every citation once into ``staged_path``: ``(quarantined, valid)``.

    ``quarantined`` has file_name, record_no, reason and the raw XML of each
    unloadable PubmedArticle; ``valid`` the loadable ones with ``id``,
    ``version`` and the parsed citation, ready for version choice.
    """
    staged = stage(records, staged_path)
    return quarantine(staged), staged_citations(staged)


def quarantine(staged: DataFrame) -> DataFrame:
    """The unloadable citations of a staged feed, with the reason and their raw XML."""
    return staged.where(F.col("reason").isNotNull()).select("file_name", "record_no", "reason", F.col("record_xml").alias("raw"))


def child_tables(current: DataFrame) -> dict[str, DataFrame]:
    """Every entity, link and child table of current citations (``id``, ``mc``, ``pd`` and feed position).

    Their columns are those of the table model. Entities hold each natural key
    once; tables with an ``article_id`` belong to their article.
    """
    cur = current.select(
        "id", "file_name", "record_no", *[F.col(path).alias(name) for name, path in children.CHILD_LISTS.items()]
    )
    keyword_id, author_id = surrogate_id(*entities.KEYWORD_KEY), surrogate_id(*entities.AUTHOR_KEY)
    keywords, authors = children.unnest_keywords(cur), children.unnest_authors(cur)
    details = F.struct("identifier_source", "affiliation")
    chemicals = children.unnest_chemicals(cur, carry=("file_name", "record_no"))
    types = children.unnest_publication_types(cur)
    banks = children.unnest_data_banks(cur)
    out = {
        "keywords": keywords.select(*entities.KEYWORD_KEY).distinct().withColumn("keyword_id", keyword_id),
        "article_keyword": entities.article_links(keywords.withColumn("keyword_id", keyword_id), ["keyword_id"], count_as=None),
        "authors": authors.select(*entities.AUTHOR_KEY).distinct().withColumn("author_id", author_id),
        "article_author": authors.withColumn("author_id", author_id).groupBy("article_id", "author_id")
        .agg(F.min("pos").alias("pos"), F.min_by(details, "pos").alias("details"))
        .select("article_id", "author_id", "pos", "details.*"),
        "chemicals": entities.chemical_dimension(chemicals),
        "article_chemical": entities.article_links(chemicals, ["registry", "name"], count_as=None),
        "publication_types": types.groupBy("ui").agg(F.min("name").alias("name")),
        "article_publicationtype": entities.type_bridge(types),
        "mesh_descriptors": children.unnest_mesh_descriptors(cur),
        "mesh_qualifiers": children.unnest_mesh_qualifiers(cur),
        "citations": children.citation_edges(cur),
        "article_ids": children.unnest_article_ids(cur),
        "others": children.unnest_other_ids(cur),
        "data_banks": banks.select("article_id", "bank_pos", "bank_name").distinct(),
        "accession_numbers": banks.where("pos IS NOT NULL"),
        "abstract_sections": children.unnest_abstract_sections(cur),
        "elocation_ids": children.unnest_elocations(cur),
        "suppl_mesh": children.unnest_suppl_mesh(cur),
        "genes": children.unnest_genes(cur),
    }
    return {name: declared(df, name) for name, df in out.items()}


def load_feed(records: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Whole batch load into ``out_dir``; returns every written table, read back.

    Besides the tables of the model there are ``quarantine``,
    ``load_statistics`` and ``current``, the parsed current citations.

    The feed is parsed once into a staged table. Everything else derives from
    it in two waves of concurrent jobs: the quarantine, per-file counts,
    journals and source files beside the choice of versions; then the article
    table and every entity, link and child table of the current versions.
    """
    staged = stage(records, f"{out_dir}/staged")
    with ThreadPoolExecutor(max_workers=1) as pool:
        chosen = pool.submit(current_records, staged, f"{out_dir}/versions")
        first = write_tables(
            {
                "quarantine": quarantine(staged),
                "load_statistics": element_counts(staged),
                "journals": declared(entities.journal_dimension(staged_citations(staged)), "journals"),
                "source_files": declared(source_lineage(staged), "source_files"),
            },
            out_dir,
        )
        current = chosen.result()
    first["current"] = current
    articles = current.select("id", "version", *article_columns(), F.col("file_name").alias("source_file"), F.current_timestamp().alias("loaded_at"))
    written = dict(first)
    with ThreadPoolExecutor(max_workers=1) as pool:
        article_table = pool.submit(write_partitioned_articles, articles, f"{out_dir}/articles")
        written.update(write_tables(child_tables(current), out_dir))
        written["articles"] = article_table.result()
    return written


def load_folder(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """Load a folder of plain, gzip or bzip2 feed files; returns every written table, read back.

    Each load gets a folder of its own below ``target``, named by its time, so
    the last in name order is the newest and an earlier load stays readable.
    """
    name = f"load-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return load_feed(read_feed_folder(spark, source), f"{target.rstrip('/')}/{name}")


def current_rows(records: DataFrame) -> DataFrame:
    """The article rows a batch load would store (one per current PMID), without writing them."""
    cur = current_articles(records, article_fields())
    return cur.select("id", "version", *article_fields().keys(), F.col("file_name").alias("source_file"))


def load_result(articles: DataFrame) -> DataFrame:
    return articles.select("id", "version", "title", "source_file", "retracted", "pub_year")


def dry_run(records: DataFrame) -> DataFrame:
    """What a batch load would store, per file, without writing article rows."""
    e = parse_elements(records, need=())
    slim = e.select(
        "file_name",
        "record_no",
        "element",
        "deletion_pmids",
        (F.col("element") == ARTICLE).alias("is_article"),
        ((F.col("element") == ARTICLE) & invalid_reason().isNull()).alias("valid"),
        F.col("pmid_text").try_cast("bigint").alias("id"),
        F.coalesce(unsigned(F.col("version_text"), as_type="int"), F.lit(0)).alias("version"),
    )
    slim = cut_lineage(slim)
    kept = choose_current(slim.where(F.col("valid"))).select("file_name", "record_no").withColumn("kept", F.lit(True))
    marked = slim.join(kept, ["file_name", "record_no"], "left")
    return marked.groupBy("file_name").agg(
        F.count(F.when(F.col("is_article"), 1)).alias("records"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(F.col("kept"), 1)).alias("kept"),
        F.coalesce(F.sum("deletion_pmids"), F.lit(0)).cast("bigint").alias("deletion_pmids"),
    )


def title_abstract(records: DataFrame) -> DataFrame:
    """Text-only corpus: id, title, abstract and source file of every current article."""
    fields = article_fields()
    cur = current_articles(records, {"title": fields["title"], "abstract": fields["full_abstract"]})
    return cur.select("id", "title", "abstract", F.col("file_name").alias("source_file"))


def plain_corpus(records: DataFrame) -> DataFrame:
    """The text corpus with inline markup removed from title and abstract, for plain-text indexers.

    Entity escapes such as ``&lt;`` are kept; only element tags go.
    """
    return title_abstract(records).select(
        "id", strip_markup("title").alias("title"), strip_markup("abstract").alias("abstract"), "source_file"
    )


WRITE_COLUMNS = [
    "volume",
    "issue",
    "pagination",
    "language",
    "coi_statement",
    "abstract_copyright_information",
    "keywords_owner",
    "journal_country",
    "journal_medline_ta",
    "journal_nlm_id",
]


def write_articles(records: DataFrame, path: str) -> DataFrame:
    """Store the current version of each article with all its columns, partitioned by id range.

    The same input always yields the same rows, so rewriting a load gives an
    identical table.
    """
    cur = current_articles(records, article_fields())
    table = cur.select("id", "version", *article_fields().keys(), F.col("file_name").alias("source_file"))
    return write_partitioned_articles(table, path)
