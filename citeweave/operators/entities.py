"""Dimensions, surrogate keys and bridge tables.

Entities are interned by natural key with a grouped aggregation (combined
map-side, so a hot key costs one row per map task). Links between articles
and entities keep one row per (article, entity) with the smallest position.
Natural keys compare exactly; NULL parts of a key are values of their own
(grouping treats NULLs as equal; joins go through a hashed key id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.keys import journal_key, surrogate_id

KEYWORD_KEY = ["owner", "major_topic", "name"]
AUTHOR_KEY = ["last_name", "first_name", "collective_name", "identifier"]


def article_links(occurrences: DataFrame, key: list[str], count_as: str | None = "occurrences") -> DataFrame:
    """One link per (article, entity key): smallest position and, optionally, the repeat count."""
    aggs = [F.min("pos").cast("int").alias("pos")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return occurrences.groupBy("article_id", *key).agg(*aggs)


def keyword_dimension(keywords: DataFrame) -> DataFrame:
    """One keyword entity per (owner, major_topic, name) with its number of occurrences."""
    return keywords.groupBy(*KEYWORD_KEY).agg(F.count(F.lit(1)).alias("uses"))


def keyword_ids(dimension: DataFrame) -> DataFrame:
    return dimension.select(*KEYWORD_KEY, surrogate_id(*KEYWORD_KEY).alias("keyword_id"))


def author_tables(authors: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalize authors: ``(dimension, bridge, bridge_with_keys)``.

    ``dimension`` has one row per natural key with ``author_id`` and its
    number of distinct current articles; ``bridge`` links ``article_id`` to
    ``author_id`` with the smallest author position; ``bridge_with_keys`` is
    the bridge with natural key columns and the per-key article count.
    """
    keyed = authors.withColumn("author_id", surrogate_id(*AUTHOR_KEY))
    links = keyed.groupBy("article_id", "author_id", *AUTHOR_KEY).agg(F.min("pos").cast("int").alias("pos"))
    per_author = links.groupBy("author_id", *AUTHOR_KEY).agg(F.count(F.lit(1)).alias("articles"))
    bridge = links.select("article_id", "author_id", "pos")
    return per_author, bridge, bridge_with_keys(links, per_author)


def bridge_with_keys(links: DataFrame, dimension: DataFrame) -> DataFrame:
    """Author links (with their natural key) joined to each key's article count.

    The join matches the id and, null-safely, the whole natural key, so two
    keys that happen to share a 64-bit id are never mixed up.
    """
    d = dimension.select(F.col("author_id").alias("d_id"), *[F.col(c).alias(f"d_{c}") for c in AUTHOR_KEY], "articles")
    cond = [F.col("author_id") == F.col("d_id")] + [F.col(c).eqNullSafe(F.col(f"d_{c}")) for c in AUTHOR_KEY]
    return links.join(d, cond).select("article_id", *AUTHOR_KEY, "pos", "articles")


def type_bridge(types: DataFrame) -> DataFrame:
    """Article to publication type links keyed by (article_id, ui): first name and smallest position."""
    return types.groupBy("article_id", "ui").agg(
        F.min_by("name", "pos").alias("name"),
        F.min("pos").cast("int").alias("pos"),
    )


def dedupe_links(descriptors: DataFrame) -> DataFrame:
    """Collapse repeated (article, descriptor UI) links, counting the copies."""
    return descriptors.groupBy("article_id", "ui").agg(
        F.min("pos").cast("int").alias("pos"),
        F.count(F.lit(1)).alias("copies"),
    )


def journal_columns() -> list:
    j = F.col("mc.Article.Journal")
    info = F.col("mc.MedlineJournalInfo")
    return [
        journal_key(j["ISOAbbreviation"], j["ISSN"], j["Title"]).alias("journal_key"),
        j["Title"].alias("title"),
        j["ISOAbbreviation"].alias("iso_abbreviation"),
        j["ISSN"].alias("issn"),
        info["Country"].alias("country"),
        info["MedlineTA"].alias("medline_ta"),
        info["NlmUniqueID"].alias("nlm_unique_id"),
    ]


JOURNAL_ATTRS = ["title", "iso_abbreviation", "issn", "country", "medline_ta", "nlm_unique_id"]


def journal_dimension(valid: DataFrame) -> DataFrame:
    """One journal per natural key with the attributes of its first appearance in feed order.

    ``valid`` holds valid citations (``id``, ``file_name``, ``record_no``,
    ``mc``), repeats included.
    """
    rows = valid.select("id", "file_name", "record_no", *journal_columns())
    # One aggregation: Spark plans the distinct count as a partial aggregation
    # on (journal, id) followed by a combined count, so a hot journal never
    # lands its ids in one task unaggregated.
    agg = rows.groupBy("journal_key").agg(
        F.min_by(F.struct(*JOURNAL_ATTRS), F.struct("file_name", "record_no")).alias("first"),
        F.count_distinct("id").alias("articles"),
    )
    return agg.select("journal_key", *[F.col(f"first.{c}").alias(c) for c in JOURNAL_ATTRS], "articles")


def journal_variants(valid: DataFrame) -> DataFrame:
    """Journal keys whose other attributes differ between citations.

    The journal dimension keeps each key's first appearance; this lists the
    keys where later citations disagree, with the number of distinct
    attribute variants and of citations, so the dimension can be reviewed.
    Grouped with partial aggregation, so a hot journal stays spread out.
    """
    rows = valid.select("journal_key", F.struct(*JOURNAL_ATTRS).alias("variant"))
    per_variant = rows.groupBy("journal_key", "variant").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy("journal_key")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("citations"))
        .where(F.col("variants") > 1)
    )


def chemical_dimension(chemicals: DataFrame) -> DataFrame:
    """One chemical per (registry, name): UI of the first occurrence in feed order and distinct articles.

    ``chemicals`` carries ``file_name`` and ``record_no`` of each current
    article so occurrences can be ordered across the feed.
    """
    return chemicals.groupBy("registry", "name").agg(
        F.min_by("ui", F.struct("file_name", "record_no", "pos")).alias("ui"),
        F.count_distinct("article_id").alias("articles"),
    )
