"""Searching titles and abstracts: an index of terms, and vocabulary phrases in running text.

A term is a run of ASCII letters and digits and of all characters beyond
ASCII, in lower case. Inline tags vanish without a trace, so ``H<sub>2</sub>O``
is one term; escapes and CDATA stand for the text that they spell.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.children import CHILD_LISTS
from citeweave.operators.citations import current_articles

_TERM = r"[0-9a-z[^\x00-\x7F]]+"
# In well-formed text, every '<' opens a tag, a comment or an instruction.
_MARKUP = r"""(?s)<!--.*?-->|<\?.*?\?>|<(?:[^<>"']|"[^"]*"|'[^']*')*+>"""
_NAMED = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

# Vocabularies of up to so many phrases are sent to every task; larger ones are joined.
BROADCAST_PHRASES = 2_000_000


def escape_cdata(xml: Column) -> Column:
    """The same XML with every CDATA section written as escaped text."""

    def escaped(piece: Column) -> Column:
        text = F.substring(piece, len("<![CDATA[") + 1, F.length(piece) - len("<![CDATA[]]>"))
        for raw, escape in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(raw), F.lit(escape))
        return F.when(piece.startswith("<![CDATA["), text).otherwise(piece)

    pieces = F.split(xml, r"(?=<!\[CDATA\[)|(?<=\]\]>)")
    return F.when(F.contains(xml, F.lit("<![CDATA[")), F.array_join(F.transform(pieces, escaped), "")).otherwise(xml)


def decode_escapes(text: Column) -> Column:
    """Replace each named or numbered escape by its character, once."""

    def decoded(piece: Column) -> Column:
        hexadecimal = piece.startswith("&#x")
        digits = F.regexp_extract(piece, "^&#x?([0-9A-Fa-f]+);$", 1)
        code = F.when(hexadecimal, digits).otherwise(F.conv(digits, 10, 16))
        character = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        out = F.when(digits != "", character)
        for escape, plain in _NAMED.items():
            out = out.when(piece == escape, plain)
        return out.otherwise(piece)

    pieces = F.split(text, "(?=&)|(?<=;)")
    return F.when(F.contains(text, F.lit("&")), F.array_join(F.transform(pieces, decoded), "")).otherwise(text)


def terms(text: Column) -> Column:
    """The terms of a plain text, in order."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(_TERM), F.lit(0)), F.array().cast("array<string>"))


def markup_terms(xml: Column) -> Column:
    """The terms of an element's content as written."""
    return terms(decode_escapes(F.regexp_replace(xml, _MARKUP, "")))


def article_terms(records: DataFrame, extra: dict | None = None) -> DataFrame:
    """Current articles with the terms of their title and of each abstract section: id, title, sections."""
    texts = {"title": F.col("mc.Article.ArticleTitle"), "sections": F.col("mc.Article.Abstract.AbstractText._VALUE")}
    current = current_articles(records.withColumn("record_xml", escape_cdata(F.col("record_xml"))), texts | (extra or {}))
    sections = F.transform(F.coalesce("sections", F.array().cast("array<string>")), markup_terms)
    return current.select("id", markup_terms(F.col("title")).alias("title"), sections.alias("sections"), *(extra or {}))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the terms of a few articles at a time: memory doesn't grow with the articles of a task."""
    for batch in batches:
        places = []
        for text in ("title", "abstract"):
            found = batch[text].flatten()
            hits = {f"{t}_hits": pa.array(np.full(len(found), t == text, dtype=np.int64)) for t in ("title", "abstract")}
            places.append(pa.table({"term": found, "article_id": batch["id"].take(pc.list_parent_indices(batch[text])), **hits}))
        counted = pa.concat_tables(places).group_by(["term", "article_id"]).aggregate([("title_hits", "sum"), ("abstract_hits", "sum")])
        yield from counted.rename_columns(["term", "article_id", "title_hits", "abstract_hits"]).to_batches()


def search_index(records: DataFrame) -> DataFrame:
    """term, article_id, title_hits, abstract_hits: how often each term occurs in each current article."""
    texts = article_terms(records).select("id", "title", F.flatten("sections").alias("abstract"))
    return texts.mapInArrow(_count_terms, "term string, article_id bigint, title_hits bigint, abstract_hits bigint")


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Store an index in order of its terms, so that files and row groups hold a narrow range of them each.

    Frequent terms run over several files, in order of their articles.
    """
    ordered = index.repartitionByRange("term", "article_id").sortWithinPartitions("term", "article_id")
    ordered.write.option("parquet.bloom.filter.enabled#term", "true").option("parquet.block.size", str(16 << 20)).parquet(path)
    return index.sparkSession.read.parquet(path)


def articles_with(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Articles that hold every term of ``query``, the best matches first. Reads the parts of a stored index that have them."""
    wanted = sorted(set(spark.range(1).select(F.explode(terms(F.lit(query)))).toPandas().iloc[:, 0]))
    found = spark.read.parquet(path).where(F.col("term").isin(wanted)).groupBy("article_id").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("title_hits").alias("title_hits"), F.sum("abstract_hits").alias("abstract_hits")
    )
    return found.where(F.col("terms") == len(wanted)).drop("terms").orderBy(F.desc("title_hits"), F.desc("abstract_hits"), "article_id")


def vocabulary_phrases(vocabulary: DataFrame) -> DataFrame:
    """descriptor_ui and phrase (terms joined by spaces), for each name and synonym that has terms."""
    names = F.concat(F.array("descriptor_name"), F.coalesce("entry_terms", F.array().cast("array<string>")))
    named = vocabulary.where("descriptor_ui IS NOT NULL").select("descriptor_ui", F.explode(names).alias("name"))
    return named.select("descriptor_ui", F.array_join(terms(F.col("name")), " ").alias("phrase")).where("phrase != ''").distinct()


class PhraseFinder:
    """Finds the places where phrases begin in the texts of a few articles at a time.

    The phrases form a tree of words. All places of all texts go down the tree
    together, one word per step, and only those that still match go on.
    """

    def __init__(self, phrases: pa.Table) -> None:
        """``phrases`` has the columns descriptor_ui and phrase (terms joined by spaces)."""
        phrases = phrases.combine_chunks()
        uis = phrases["descriptor_ui"].combine_chunks().dictionary_encode()
        split = pc.split_pattern(phrases["phrase"].combine_chunks(), " ")
        words = split.flatten().dictionary_encode()
        self.uis, self.words = uis.dictionary, words.dictionary
        ui, word = uis.indices.to_numpy(), words.indices.to_numpy().astype(np.int64)
        length = pc.list_value_length(split).to_numpy()
        start, node = np.cumsum(length) - length, np.zeros(len(length), dtype=np.int64)
        # For each step: the branches (node and next word), and the descriptors of the phrases that end there.
        self.steps = []
        left = np.arange(len(length))
        while len(left):
            depth = len(self.steps)
            branches, node = np.unique(node * len(self.words) + word[start[left] + depth], return_inverse=True)
            ends = length[left] == depth + 1
            order = np.argsort(node[ends], kind="stable")
            count = np.bincount(node[ends], minlength=len(branches))
            self.steps.append((branches, np.cumsum(count) - count, count, ui[left[ends]][order]))
            left, node = left[~ends], node[~ends]

    def places(self, words: pa.Array, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place and descriptor found, once. ``end`` is where the text of each word ends."""
        word = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        place = np.flatnonzero(word >= 0)
        node, found = np.zeros(len(place), dtype=np.int64), [np.zeros(0, dtype=np.int64)]
        for depth, (branches, first, count, uis) in enumerate(self.steps):
            inside = place + depth < end[place]
            place, node = place[inside], node[inside]
            following = word[place + depth]
            key = node * len(self.words) + following
            node = np.minimum(np.searchsorted(branches, key), len(branches) - 1)
            fits = (branches[node] == key) & (following >= 0)
            place, node = place[fits], node[fits]
            n = count[node]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append(np.repeat(place, n) * len(self.uis) + uis[np.repeat(first[node], n) + nth])
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.uis)))

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """article_id, descriptor_ui, mentions, in_headings from batches of id, headings, texts."""
        for batch in batches:
            texts = batch["texts"].flatten()
            length = pc.list_value_length(texts).to_numpy(zero_copy_only=False)
            of_text = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["texts"]).to_numpy(zero_copy_only=False))
            place, ui = self.places(texts.flatten(), np.repeat(np.cumsum(length), length))
            pair, mentions = np.unique(np.repeat(of_text, length)[place] * len(self.uis) + ui, return_counts=True)
            known = pc.fill_null(pc.index_in(batch["headings"].flatten(), value_set=self.uis), -1).to_numpy(zero_copy_only=False)
            of_heading = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["headings"]).to_numpy(zero_copy_only=False))
            headings = (of_heading * len(self.uis) + known)[known >= 0]
            article, ui = np.divmod(pair, max(1, len(self.uis)))
            columns = [batch["id"].take(pa.array(article)), self.uis.take(pa.array(ui)), pa.array(mentions), pa.array(np.isin(pair, headings))]
            yield pa.RecordBatch.from_arrays(columns, ["article_id", "descriptor_ui", "mentions", "in_headings"])


def descriptor_mentions(records: DataFrame, vocabulary: DataFrame, broadcast_phrases: int = BROADCAST_PHRASES) -> DataFrame:
    """article_id, descriptor_ui, mentions, in_headings: the vocabulary's descriptors in titles and abstracts.

    Every task gets the phrases and counts a few articles at a time, so memory
    doesn't grow with the articles of a task. More than ``broadcast_phrases``
    phrases are joined with the texts instead.
    """
    phrases = vocabulary_phrases(vocabulary)
    longest, n = phrases.agg(F.max(F.size(F.split("phrase", " "))), F.count(F.lit(1))).first()
    headings = F.transform(F.col(CHILD_LISTS["headings"]), lambda h: h["DescriptorName"]["_UI"])
    texts = article_terms(records, {"headings": F.coalesce(headings, F.array().cast("array<string>"))})
    texts = texts.select("id", "headings", F.concat(F.array("title"), F.col("sections")).alias("texts"))
    if n <= broadcast_phrases:
        return texts.mapInArrow(PhraseFinder(phrases.toArrow()).count, "article_id bigint, descriptor_ui string, mentions bigint, in_headings boolean")
    return _joined_mentions(texts, phrases, longest)


def _joined_mentions(texts: DataFrame, phrases: DataFrame, longest: int) -> DataFrame:
    """The same for a vocabulary too large for one task.

    A place in a text is looked up by its first term, and by its first two.
    That leaves few phrases, and each is compared with the text that follows.
    """
    phrases = phrases.withColumn("start", F.substring_index("phrase", " ", 2))
    texts = texts.select("id", "headings", F.posexplode("texts").alias("section", "terms"))
    following = F.transform("terms", lambda t, i: F.array_join(F.slice("terms", i + 1, longest), " "))
    places = texts.select("id", "headings", "section", F.posexplode(following).alias("place", "text"))
    starts = F.array_distinct(F.array(F.substring_index("text", " ", 1), F.substring_index("text", " ", 2)))
    found = places.select("*", F.explode(starts).alias("start")).join(phrases, "start")
    found = found.where(F.startswith(F.concat("text", F.lit(" ")), F.concat("phrase", F.lit(" "))))
    known = F.coalesce(F.array_contains("headings", F.col("descriptor_ui")), F.lit(False))
    once = found.groupBy("id", "descriptor_ui", "section", "place").agg(F.max(known).alias("in_headings"))
    return once.groupBy("id", "descriptor_ui").agg(F.count(F.lit(1)).alias("mentions"), F.max("in_headings").alias("in_headings")).withColumnRenamed("id", "article_id")
