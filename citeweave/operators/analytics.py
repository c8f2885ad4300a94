"""Reports over current articles and the request log.

Every report aggregates before it ranks: counts are combined map-side per key,
and top-k selections either run per partition first (``orderBy().limit()``) or
use a ``row_number`` filter that Spark turns into a partial per-partition
window limit ahead of the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.flags import is_retracted
from citeweave.functions.dates import publication_year
from citeweave.functions.keys import identity_key, surrogate_id
from citeweave.operators.children import citation_edges, current_with, unnest_authors, unnest_keywords, unnest_mesh_descriptors
from citeweave.operators.entities import AUTHOR_KEY, journal_columns
from citeweave.session import cut_lineage, store_rows

_PUBDATE = "mc.Article.Journal.JournalIssue.PubDate"


def _pub_year():
    return publication_year(F.col(f"{_PUBDATE}.Year"), F.col(f"{_PUBDATE}.MedlineDate"))


def _retracted():
    return is_retracted("mc.Article.PublicationTypeList.PublicationType")


def top_keywords_per_year(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` keyword names used by the most current, non-retracted articles in each publication year."""
    cur = current_with(records, "keywords", extra={"pub_year": _pub_year(), "retracted": _retracted()})
    cur = cur.where(~F.col("retracted") & F.col("pub_year").isNotNull())
    kw = unnest_keywords(cur, carry=("pub_year",))
    per_name = (
        kw.select("pub_year", "name", "article_id")
        .distinct()
        .groupBy("pub_year", "name")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    w = Window.partitionBy("pub_year").orderBy(F.desc("articles"), F.asc("name"))
    return (
        per_name.withColumn("rnk", F.row_number().over(w))
        .where(F.col("rnk") <= k)
        .select("pub_year", F.col("rnk").cast("int").alias("rnk"), "name", "articles")
    )


def most_cited(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` PMIDs cited by the most distinct current articles, with whether each is itself current.

    Nodes and edges come from one pass over the current articles: each article
    contributes itself as a node and its distinct cited PMIDs as edges, and a
    single aggregation per PMID yields both its in-degree and whether it is a
    current article.
    """
    cur = current_with(records, "comments")
    cited = F.array_distinct(
        F.transform(
            F.filter(
                F.coalesce(F.col("comments"), F.array()),
                lambda c: (c["_RefType"] == F.lit("Cites"))
                & (F.length(c["PMID"]["_VALUE"]) > 0)
                & (F.length(F.translate(c["PMID"]["_VALUE"], "0123456789", "")) == 0),
            ),
            lambda c: c["PMID"]["_VALUE"].try_cast("bigint"),
        )
    )
    rows = cur.select(
        F.explode(
            F.concat(
                F.array(F.struct(F.col("id").alias("pmid"), F.lit(None).cast("bigint").alias("citer"))),
                F.transform(F.filter(cited, lambda p: p.isNotNull() & (p != F.col("id"))), lambda p: F.struct(p.alias("pmid"), F.col("id").alias("citer"))),
            )
        ).alias("r")
    ).select("r.*")
    per_pmid = rows.groupBy("pmid").agg(
        F.count("citer").alias("citing"),
        F.max(F.col("citer").isNull()).alias("in_feed"),
    )
    top = per_pmid.where(F.col("citing") > 0).orderBy(F.desc("citing"), F.asc("pmid")).limit(k)
    w = Window.orderBy(F.desc("citing"), F.asc("pmid"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rnk"),
        F.col("pmid").alias("cited_pmid"),
        "citing",
        "in_feed",
    )


def journal_year_output(records: DataFrame) -> DataFrame:
    """Current articles per journal and publication year, with the retracted count and share."""
    cur = current_with(records, extra={"journal_key": journal_columns()[0], "pub_year": _pub_year(), "retracted": _retracted()})
    return cur.groupBy("journal_key", "pub_year").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count(F.when(F.col("retracted"), 1)).alias("retracted"),
    ).withColumn("retracted_share", F.col("retracted") / F.col("articles"))


def citation_counts(records: DataFrame) -> DataFrame:
    """Outgoing ``Cites`` references per current article, repeats counted, 0 when none."""
    cur = current_with(records, "comments")
    n = F.size(F.filter(F.coalesce(F.col("comments"), F.array()), lambda c: c["_RefType"] == F.lit("Cites")))
    return cur.select("id", n.cast("bigint").alias("cites"))


def cites_retracted(records: DataFrame) -> DataFrame:
    """Current articles that cite a retracted current article.

    One row per distinct (article_id, retracted_pmid), self-citations left out,
    with the citing article's own retraction flag, so reviews can find work
    that leans on withdrawn results. Both sides come from one pass over the
    current articles; the retracted ids are joined as a table (adaptive
    execution broadcasts them only when they are measured to be small).
    """
    cur = current_with(records, "comments", extra={"retracted": _retracted()})
    cur = cut_lineage(cur)
    edges = citation_edges(cur).select("article_id", "cited_pmid").where(F.col("article_id") != F.col("cited_pmid")).distinct()
    retracted = cur.where(F.col("retracted")).select(F.col("id").alias("cited_pmid"))
    citing = cur.select(F.col("id").alias("article_id"), F.col("retracted").alias("citing_retracted"))
    return (
        edges.join(retracted, "cited_pmid")
        .join(citing, "article_id")
        .select("article_id", F.col("cited_pmid").alias("retracted_pmid"), "citing_retracted")
    )


def keyword_trends(records: DataFrame) -> DataFrame:
    """Distinct current articles per keyword name and publication year.

    Names are compared exactly; articles without a publication year form a
    group of their own (``pub_year`` NULL). Counted with partial aggregation,
    so a keyword used everywhere never sits in one task.
    """
    cur = current_with(records, "keywords", extra={"pub_year": _pub_year()})
    kw = unnest_keywords(cur, carry=("pub_year",))
    return (
        kw.select("name", "pub_year", "article_id")
        .distinct()
        .groupBy("name", "pub_year")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def sorted_pairs(sets: DataFrame, key: str, values: str, block: int) -> DataFrame:
    """All ``(ui_a, ui_b)`` with ``ui_a < ui_b`` from each row's sorted, distinct ``values``.

    Lists of at most ``block`` values yield their pairs where they lie.
    Longer lists are cut into blocks of ``block`` values; each pair of blocks
    becomes a row of its own, spread over tasks by key and block pair, so no
    task expands a long list alone and no row yields more than ``block``
    squared pairs.
    """
    is_long = F.size(values) > block
    short = sets.where(~is_long).select(F.lit(True).alias("same"), F.col(values).alias("left"), F.col(values).alias("right"))
    n_blocks = F.ceil(F.size(values) / F.lit(block)).cast("int")
    spans = (
        sets.where(is_long)
        .select(key, values, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("bi"))
        .select(key, values, "bi", F.explode(F.sequence(F.col("bi"), n_blocks - 1)).alias("bj"))
        .repartition(key, "bi", "bj")
        .select(
            (F.col("bi") == F.col("bj")).alias("same"),
            F.slice(values, F.col("bi") * block + 1, block).alias("left"),
            F.slice(values, F.col("bj") * block + 1, block).alias("right"),
        )
    )
    within = F.flatten(
        F.transform("left", lambda a, i: F.transform(F.slice("left", i + 2, block), lambda b: F.struct(a.alias("ui_a"), b.alias("ui_b"))))
    )
    across = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.struct(a.alias("ui_a"), b.alias("ui_b")))))
    rows = short.unionByName(spans)
    return rows.select(F.explode(F.when(F.col("same"), within).otherwise(across)).alias("p")).select("p.*")


def mesh_cooccurrence(records: DataFrame, min_articles: int = 5, block: int = 64) -> DataFrame:
    """Descriptor UI pairs heading at least ``min_articles`` current articles together, with lift.

    Per article the distinct UIs form a set; only UIs that head at least
    ``min_articles`` articles can be part of a reported pair, so pairs are
    formed among those alone. Pairs never leave their own article's heading
    list, which is one record's worth of data.
    """
    cur = current_with(records, "headings")
    heads = cur.select(
        "id",
        F.coalesce(F.size("headings"), F.lit(0)).alias("n_headings"),
        F.array_sort(F.array_distinct(F.filter(F.transform("headings", lambda h: h["DescriptorName"]["_UI"]), lambda u: u.isNotNull()))).alias("uis"),
    )
    heads = cut_lineage(heads)
    with_any = heads.where(F.col("n_headings") > 0).count()
    per_ui = heads.select(F.explode("uis").alias("ui")).groupBy("ui").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_ui.where(F.col("n") >= min_articles)
    memberships = heads.select("id", F.explode("uis").alias("ui")).join(frequent.select("ui"), "ui")
    kept = memberships.groupBy("id").agg(F.array_sort(F.collect_list("ui")).alias("uis"))
    pairs = sorted_pairs(kept, "id", "uis", block)
    counted = pairs.groupBy("ui_a", "ui_b").agg(F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= min_articles)
    a = frequent.select(F.col("ui").alias("ui_a"), F.col("n").alias("n_a"))
    b = frequent.select(F.col("ui").alias("ui_b"), F.col("n").alias("n_b"))
    return (
        counted.join(a, "ui_a")
        .join(b, "ui_b")
        .select(
            "ui_a",
            "ui_b",
            "articles",
            (F.col("articles") * F.lit(with_any) / (F.col("n_a") * F.col("n_b"))).cast("double").alias("lift"),
        )
    )


def author_collaboration(records: DataFrame, heavy_authors: int = 64) -> DataFrame:
    """For each author natural key: distinct current articles and distinct co-author keys.

    An author of one article has all its other authors as co-authors. For the
    rest, author lists are united. Pairs of authors are never stored or
    shuffled, since large articles have too many of them:

    - Authors are dealt into groups by their first article, so that authors who
      publish together tend to share a group. On average, a group has at most as
      many author pairs as a thousand articles of ``heavy_authors`` authors.
    - A group gets each author list that it needs once, for all its authors.
    """
    authors = unnest_authors(current_with(records, "authors"))
    links = store_rows(authors.select("article_id", *AUTHOR_KEY).distinct(), "author_collaboration")
    slim = links.select("article_id", identity_key(*AUTHOR_KEY).alias("author_id"))
    # Half of an identity tells the authors of a few lists apart.
    lists = slim.groupBy("article_id").agg(F.collect_list("author_id.h1").alias("authors"))
    keys = links.groupBy(*AUTHOR_KEY).agg(F.count(F.lit(1)).alias("articles"), F.min("article_id").alias("home"))
    keys = keys.withColumn("author_id", identity_key(*AUTHOR_KEY))
    once = keys.where("articles = 1").join(lists.select(F.col("article_id").alias("home"), (F.size("authors") - 1).cast("bigint").alias("coauthors")), "home")

    pairs = lists.agg(F.sum(F.pow(F.size("authors"), F.lit(2)))).first()[0] or 0
    groups = max(records.sparkSession.sparkContext.defaultParallelism, int(pairs / (1_000 * heavy_authors**2)) + 1)
    dealt = keys.where("articles > 1").select("author_id", F.pmod(F.xxhash64("home"), F.lit(groups)).cast("int").alias("part"))
    members = slim.join(dealt, "author_id").groupBy("article_id", "part").agg(F.collect_list("author_id").alias("members"))
    wanted = members.join(lists, "article_id").select("part", F.col("members.h1").alias("h1"), F.col("members.h2").alias("h2"), "authors")
    counted = wanted.groupBy("part").applyInPandas(_count_coauthors, "h1 bigint, h2 bigint, coauthors bigint")
    several = keys.join(counted.select(F.struct("h1", "h2").alias("author_id"), "coauthors"), "author_id")
    columns = [*AUTHOR_KEY, "articles", "coauthors"]
    return once.select(columns).unionByName(several.select(columns))


def _count_coauthors(rows: pd.DataFrame) -> pd.DataFrame:
    """h1, h2, coauthors of every member, from rows that hold members and the author list of their article."""
    lists = rows["authors"].to_numpy()
    h1, h2 = np.concatenate(rows["h1"].to_numpy()), np.concatenate(rows["h2"].to_numpy())
    place = np.repeat(np.arange(len(rows)), rows["h1"].map(len))
    order = np.lexsort((h2, h1))
    h1, h2, place = h1[order], h2[order], place[order]
    starts = np.flatnonzero(np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
    ends = np.r_[starts[1:], len(h1)]
    found = [len(np.unique(np.concatenate(lists[place[i:j]]))) - 1 for i, j in zip(starts, ends)]
    return pd.DataFrame({"h1": h1[starts], "h2": h2[starts], "coauthors": found})


def approx_distinct_authors(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct author keys per journal from mergeable HyperLogLog sketches.

    Sketches are built map-side and merged per journal, so a journal's
    authors never travel as individual rows to one task. With ``lg_config_k``
    14 the relative standard error is about 0.8 percent; small sets are held
    exactly by the sketch.
    """
    cur = current_with(records, "authors", extra={"journal_key": journal_columns()[0]})
    authors = unnest_authors(cur, carry=("journal_key",))
    keyed = authors.select("journal_key", surrogate_id(*AUTHOR_KEY).alias("author_id"))
    return keyed.groupBy("journal_key").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k))).cast("bigint").alias("authors")
    )


def heavy_keywords(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Keyword names (trimmed, lower-cased) used by at least ``share`` of all keyword occurrences.

    The per-name counts are exact (combined map-side), which meets any
    allowed over-estimate; the table of counts is materialized once so the
    total and the filter read it instead of re-parsing the feed.
    """
    kw = unnest_keywords(current_with(records, "keywords"))
    counts = kw.groupBy(F.lower(F.trim(F.col("name"))).alias("name")).agg(F.count(F.lit(1)).alias("uses"))
    counts = cut_lineage(counts)
    total = counts.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    return counts.where(F.col("uses") >= F.lit(share * total))


def hot_requests(requests: DataFrame, store: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested PMIDs with first and last request time and whether they are stored."""
    per = (
        requests.where(F.col("pmid").isNotNull())
        .groupBy("pmid")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )
    # Materialized once: the request log is scanned a single time.
    top = cut_lineage(per.orderBy(F.desc("requests"), F.asc("pmid")).limit(k))
    # The top list has at most k rows, so broadcasting it is safe; the store
    # is only probed for those keys.
    stored = store.select(F.col("id").alias("pmid")).join(F.broadcast(top.select("pmid")), "pmid", "left_semi").distinct()
    w = Window.orderBy(F.desc("requests"), F.asc("pmid"))
    return (
        top.join(stored.withColumn("stored", F.lit(True)), "pmid", "left")
        .select(
            F.row_number().over(w).cast("int").alias("rnk"),
            "pmid",
            "requests",
            "first_at",
            "last_at",
            F.coalesce("stored", F.lit(False)).alias("stored"),
        )
    )


def load_vocabulary(vocab: DataFrame) -> DataFrame:
    """One descriptor UI per exact name: the greatest non-null UI among that name's rows."""
    return (
        vocab.where(F.col("descriptor_ui").isNotNull())
        .groupBy("descriptor_name")
        .agg(F.max("descriptor_ui").alias("descriptor_ui"))
    )


def match_vocabulary(records: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each distinct heading name with its vocabulary UI, occurrence count and whether the UIs agree."""
    heads = unnest_mesh_descriptors(current_with(records, "headings"))
    per_ui = heads.groupBy("name", "ui").agg(F.count(F.lit(1)).alias("n"))
    known = load_vocabulary(vocab).select(F.col("descriptor_name").alias("name"), F.col("descriptor_ui").alias("vocab_ui"))
    joined = per_ui.join(known, "name", "left")
    agg = joined.groupBy("name").agg(
        F.max("vocab_ui").alias("vocab_ui"),
        F.sum("n").cast("bigint").alias("headings"),
        F.bool_and(F.coalesce(F.col("ui") == F.col("vocab_ui"), F.lit(False))).alias("all_agree"),
    )
    return agg.select(
        "name",
        "vocab_ui",
        F.col("vocab_ui").isNotNull().alias("known"),
        "headings",
        F.when(F.col("vocab_ui").isNotNull(), F.col("all_agree")).alias("ui_agrees"),
    )


# Reference SQL (DuckDB dialect, tables as views under their own names).

HOT_REQUESTS_SQL = """
WITH per AS (
  SELECT pmid, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at
  FROM key_requests WHERE pmid IS NOT NULL GROUP BY pmid
), top AS (
  SELECT * FROM per ORDER BY requests DESC, pmid ASC LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, pmid ASC) AS INTEGER) AS rnk, pmid, requests, first_at, last_at,
  pmid IN (SELECT id FROM article_store) AS stored
FROM top
"""

LOAD_VOCABULARY_SQL = """
SELECT descriptor_name, max(descriptor_ui) AS descriptor_ui
FROM mesh_vocab WHERE descriptor_ui IS NOT NULL GROUP BY descriptor_name
"""
