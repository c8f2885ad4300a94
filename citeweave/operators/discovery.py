"""Reports that look for what the feed doesn't say outright: missing links between subjects, fitting headings, journal impact."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.dates import publication_year
from citeweave.operators.analytics import sorted_pairs
from citeweave.operators.children import CHILD_LISTS, citation_edges, current_with
from citeweave.operators.entities import journal_columns
from citeweave.operators.search import article_terms
from citeweave.session import cut_lineage, store_rows


def heading_uis() -> Column:
    """The distinct descriptor UIs of a citation's headings, in byte order."""
    uis = F.transform(F.col(CHILD_LISTS["headings"]), lambda h: h["DescriptorName"]["_UI"])
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(uis, lambda u: u.isNotNull()))), F.array().cast("array<string>"))


def journal_impact(records: DataFrame) -> DataFrame:
    """journal_key, year, items, citations, impact: citations in a year to a journal's articles of the two years before."""
    date = F.col("mc.Article.Journal.JournalIssue.PubDate")
    extra = {"journal_key": journal_columns()[0], "pub_year": publication_year(date["Year"], date["MedlineDate"])}
    cur = cut_lineage(current_with(records, "comments", extra=extra).where("pub_year IS NOT NULL"))
    last = cur.agg(F.max("pub_year")).first()[0]
    counted = cur.select("id", "journal_key", "pub_year", F.explode(F.array(F.col("pub_year") + 1, F.col("pub_year") + 2)).alias("year")).where(F.col("year") <= F.lit(last))
    cites = citation_edges(cur).select("article_id", F.col("cited_pmid").alias("id")).distinct()
    dated = cites.join(cur.select(F.col("id").alias("article_id"), F.col("pub_year").alias("year")), "article_id")
    cited = dated.join(counted, ["id", "year"]).select("journal_key", "year", F.lit(0).alias("item"), F.lit(1).alias("citation"))
    both = counted.select("journal_key", "year", F.lit(1).alias("item"), F.lit(0).alias("citation")).unionByName(cited)
    sums = both.groupBy("journal_key", "year").agg(F.sum("item").alias("items"), F.sum("citation").alias("citations"))
    return sums.withColumn("impact", F.col("citations") / F.col("items"))


def hidden_links(records: DataFrame, min_articles: int = 5, top: int = 100, block: int = 1_024) -> DataFrame:
    """Pairs of subjects that no article has both of, by how many others are linked to each: rnk, ui_a, ui_b, bridges, via.

    Two subjects are linked if at least ``min_articles`` current articles have
    both. The subjects are numbered, and bridges are counted for two blocks of
    them at a time by multiplying their rows of links. Work and memory depend
    on the size of the vocabulary, not on the number of articles.
    """
    heads = current_with(records, extra={"uis": heading_uis()}).where("size(uis) > 1")
    pairs = cut_lineage(sorted_pairs(heads, "id", "uis", 64).groupBy("ui_a", "ui_b").agg(F.count(F.lit(1)).alias("articles")))
    both = pairs.unionByName(pairs.select(F.col("ui_b").alias("ui_a"), F.col("ui_a").alias("ui_b"), "articles"))
    # One row per subject of the vocabulary. Numbers follow the byte order of the UIs.
    numbers = cut_lineage(both.select("ui_a").distinct().select("ui_a", (F.row_number().over(Window.orderBy("ui_a")) - 1).alias("a")))
    size = numbers.count()
    numbered = both.join(numbers, "ui_a").join(numbers.select(F.col("ui_a").alias("ui_b"), F.col("a").alias("b")), "ui_b")
    met = numbered.groupBy("a").agg(F.collect_list("b").alias("met"), F.collect_list(F.when(F.col("articles") >= min_articles, F.col("b"))).alias("linked"))
    rows = cut_lineage(met.withColumn("block", F.floor(F.col("a") / block).cast("int")))
    blocks = max(1, -(-size // block))

    def matrix(rows: pd.DataFrame, column: str) -> np.ndarray:
        out = np.zeros((len(rows), size), dtype=np.float32)
        for k, others in enumerate(rows[column]):
            out[k, others] = 1
        return out

    def count(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        if not len(one) or not len(two):
            return pd.DataFrame({"a": [], "b": [], "bridges": []})
        a, b = one["a"].to_numpy(), two["a"].to_numpy()
        bridges = matrix(one, "linked") @ matrix(two, "linked").T
        bridges[(matrix(one, "met")[:, b] > 0) | (a[:, None] >= b)] = 0
        flat = bridges.ravel()
        if len(flat) > top:  # ties with the last one that counts are kept, and sorted out below
            flat = np.where(flat >= np.partition(flat, -top)[-top], flat, 0)
        i, j = np.unravel_index(np.flatnonzero(flat), bridges.shape)
        found = pd.DataFrame({"a": a[i], "b": b[j], "bridges": bridges[i, j].astype(np.int64)})
        return found.sort_values(["bridges", "a", "b"], ascending=[False, True, True]).head(top)

    ones = rows.withColumn("other", F.explode(F.sequence(F.col("block"), F.lit(blocks - 1))))
    twos = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("block"))))
    found = ones.groupBy("block", "other").cogroup(twos.groupBy("other", "block")).applyInPandas(count, "a int, b int, bridges bigint")
    best = found.orderBy(F.desc("bridges"), "a", "b").limit(top)
    best = best.withColumn("rnk", F.row_number().over(Window.orderBy(F.desc("bridges"), "a", "b")))  # at most ``top`` rows
    for side in ("a", "b"):
        best = best.join(rows.select(F.col("a").alias(side), F.col("linked").alias(f"via_{side}")), side)
        best = best.join(numbers.select(F.col("a").alias(side), F.col("ui_a").alias(f"name_{side}")), side)
    through = best.select("rnk", F.explode(F.array_intersect("via_a", "via_b")).alias("a")).join(numbers, "a").groupBy("rnk").agg(F.array_sort(F.collect_list("ui_a")).alias("via"))
    return best.join(through, "rnk").select("rnk", F.col("name_a").alias("ui_a"), F.col("name_b").alias("ui_b"), "bridges", "via")


class PairCounter:
    """Counts the articles that have both a term and a heading, as numbered pairs: term * headings + heading.

    ``least`` has, for each term, how many articles a heading must have to be counted with it.
    """

    # Pairs held at a time, at eight bytes each.
    HELD = 8_000_000

    def __init__(self, terms: pa.Array, uis: pa.Array, articles: np.ndarray, least: np.ndarray) -> None:
        self.terms, self.uis, self.articles, self.least = terms, uis, articles, least

    def pairs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        def numbered(column: str, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            number = pc.fill_null(pc.index_in(batch[column].flatten(), value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            return number, pc.list_value_length(batch[column]).to_numpy(zero_copy_only=False)

        (term, terms), (ui, uis) = numbered("terms", self.terms), numbered("uis", self.uis)
        first, article = np.cumsum(uis) - uis, np.repeat(np.arange(len(batch)), terms)[term >= 0]
        term = term[term >= 0]
        for part in range(0, len(term), 100_000):
            of = article[part : part + 100_000]
            n = uis[of]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            one, two = np.repeat(term[part : part + 100_000], n), ui[np.repeat(first[of], n) + nth]
            yield (one * len(self.uis) + two)[self.articles[two] >= self.least[one]]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """pair and k from batches of terms and uis. A pair comes again with later articles."""
        held, size = [np.zeros(0, dtype=np.int64)], 0
        for pairs in chain.from_iterable(map(self.pairs, batches)):
            held.append(pairs)
            size += len(pairs)
            if size >= self.HELD:
                yield self.tally(held)
                held, size = held[:1], 0
        yield self.tally(held)

    @staticmethod
    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["pair", "k"])


def suggest_headings(records: DataFrame, top: int = 10, min_articles: int = 20, doubt: float = 4.0) -> DataFrame:
    """Subject headings that fit a text: article_id, rnk, descriptor_ui, score, test.

    A heading's score is the share of articles that have it, or the share among
    articles with one of the text's terms if that is surely higher: the lower
    end of its confidence interval, ``doubt`` standard errors down, counts. So
    a term speaks for a heading only with enough articles behind it, and texts
    without a telling term get the most frequent headings.

    Articles with headings teach, except those whose id ends in 0. These test
    the suggestions, and get some like the articles without headings.

    Every task gets the headings and the terms of at least ``min_articles``
    articles, and counts their pairs as numbers.
    """
    spark = records.sparkSession
    texts = article_terms(records, {"uis": heading_uis()})
    terms = F.array_distinct(F.concat("title", F.flatten("sections")))
    has = F.size("uis") > 0
    articles = store_rows(texts.select("id", terms.alias("terms"), "uis", has.alias("has"), (has & (F.col("id") % 10 == 0)).alias("test")), "heading_texts")
    learned, asked = articles.where("has AND NOT test"), articles.where("test OR NOT has")
    n = max(1, learned.count())
    headings = learned.select(F.explode("uis").alias("ui")).groupBy("ui").agg(F.count(F.lit(1)).alias("articles")).toArrow()
    frequent = learned.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_articles).toArrow()
    headings, frequent = (t.append_column("number", pa.array(np.arange(len(t)))) for t in (headings, frequent))
    prior = spark.createDataFrame(headings).select(F.col("number").alias("u"), "ui", (F.col("articles") / F.lit(n)).alias("prior"))

    # Everyone gets the most frequent headings at least. What scores less than all of them is never suggested.
    having, found = headings["articles"].to_numpy(), frequent["n"].to_numpy()
    floor = np.sort(having)[-top] / n if len(having) >= top else 0.0
    least = np.floor(found * floor + doubt * np.sqrt(found * floor * (1 - floor)))
    counter = PairCounter(frequent["term"].combine_chunks(), headings["ui"].combine_chunks(), having, least)
    pairs = learned.select("terms", "uis").mapInArrow(counter.count, "pair bigint, k bigint").groupBy("pair").agg(F.sum("k").alias("k"))
    numbered = pairs.select(F.expr(f"pair DIV {max(1, len(headings))}").alias("t"), (F.col("pair") % max(1, len(headings))).alias("u"), "k")
    counted = numbered.join(spark.createDataFrame(frequent).withColumnRenamed("number", "t"), "t").join(prior, "u")
    z, p = F.lit(doubt * doubt), F.col("k") / F.col("n")
    surely = (p + z / (2 * F.col("n")) - F.sqrt(z * (p * (1 - p) + z / (4 * F.col("n"))) / F.col("n"))) / (1 + z / F.col("n"))
    telling = counted.withColumn("score", surely).where((F.col("score") > F.col("prior")) & (F.col("score") >= F.lit(float(floor))))
    # No text needs more than the best few headings of a term.
    best = Window.partitionBy("term").orderBy(F.desc("score"), "ui")
    telling = telling.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top).select("term", "ui", "score")

    usual = prior.orderBy(F.desc("prior"), "ui").limit(top).select("ui", F.col("prior").alias("score"))
    everyone = asked.select("id").crossJoin(F.broadcast(usual))  # at most ``top`` rows on the right
    scored = asked.select("id", F.explode("terms").alias("term")).join(telling, "term").select("id", "ui", "score").unionByName(everyone)
    scored = scored.groupBy("id", "ui").agg(F.max("score").alias("score"))
    ranked = scored.withColumn("rnk", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "ui"))).where(F.col("rnk") <= top)
    return ranked.join(asked.select("id", "test"), "id").select(F.col("id").alias("article_id"), "rnk", F.col("ui").alias("descriptor_ui"), "score", "test")
