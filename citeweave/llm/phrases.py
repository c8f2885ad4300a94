"""Phrases that stick together more than their parts, mined with next-word stripes.

Every phrase prefix keys a stripe: a counter of the words that follow it. Each
task counts a few million words at a time and sends one stripe per prefix. The
stripes of a prefix meet in one partition, where they are added up word by
word; Spark's aggregation does that, so no stripe has to fit in memory.

The merged stripes hold all that scoring needs. An entry is the frequency of
the prefix with one more word. The entry of the empty word is the prefix total.
The largest entries above a phrase tell whether a longer phrase covers it. A
part of a phrase is at least as frequent as the phrase, so entries below the
wanted frequency can go as soon as the stripes are merged.

Longer phrases are counted after shorter ones, and only where both of their
shorter halves are frequent. Tasks know those from a bitmap of fixed size, in
which a rare phrase may pass for a frequent one but never the other way round.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.session import cut_lineage, table_path

_BREAK = b"\xff"  # never part of UTF-8 text
_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Capitals become small, and whatever ends a piece becomes the same byte.
_PLAIN = bytes(_BREAK[0] if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Room for frequent phrases in the bitmap that all tasks hold, 8 MB.
KNOWN_BITS = 1 << 26
_STRIPE = "lang string, prefix string, next string, counts array<long>"


def word_codes(text: bytes, codes: dict[bytes, int]) -> np.ndarray:
    """The text's words as numbers of ``codes``, with 0 between pieces."""
    words = text.translate(_PLAIN).replace(_BREAK, b" \xff ").split()
    return np.fromiter(map(codes.__getitem__, words), dtype=np.int64, count=len(words))


def _runs(values: np.ndarray, length: int) -> list[np.ndarray]:
    """The values at each place, at the next one and so on, ``length`` times."""
    return [values[k : max(0, len(values) - length + 1) + k] for k in range(length)]


def count_stripes(lang: str, words: np.ndarray, vocabulary: pa.Array, length: int, known: np.ndarray | None, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One stripe per prefix, for phrases of ``length`` words whose shorter halves are ``known``.

    Pairs come with the total of every word, as the entry of the empty word.
    """

    def batch(prefixes: pa.Array, following: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        names = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(prefixes), dtype=np.int64)))
        return pa.RecordBatch.from_arrays([names, prefixes, following, counts], ["lang", "prefix", "next", "counts"])

    size = len(vocabulary)
    if length == 2:
        total = np.bincount(words, minlength=size)
        used = np.flatnonzero(total[1:]) + 1
        ones = pa.array(np.arange(len(used) + 1, dtype=np.int32))
        yield batch(vocabulary.take(pa.array(used)), pa.array([""] * len(used), pa.string()), pa.ListArray.from_arrays(ones, pa.array(total[used])))

    places = np.flatnonzero(np.logical_and.reduce([w > 0 for w in _runs(words, length)]))
    if known is not None:
        bits = np.bitwise_xor.reduce([_bit(hashes[w], k) for k, w in enumerate(_runs(words, length - 1))])
        frequent = (known[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1
        places = places[frequent[places] & frequent[places + 1]]
    if not len(places):
        return
    prefix, phrases = words[places], vocabulary
    for k in range(1, length):
        pairs, place, counts = np.unique(prefix * size + words[places + k], return_inverse=True, return_counts=True)
        if k < length - 1:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(pairs // size)), vocabulary.take(pa.array(pairs % size)), " ")
            prefix = place.ravel()
    prefix, word = pairs // size, pairs % size
    first = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    bounds = pa.array(np.append(first, len(pairs)).astype(np.int32))
    following = pc.binary_join(pa.ListArray.from_arrays(bounds, vocabulary.take(pa.array(word))), " ")
    yield batch(phrases.take(pa.array(prefix[first])), following, pa.ListArray.from_arrays(bounds, pa.array(counts)))


def stripes(docs: DataFrame, length: int, known: Broadcast | None = None, buffer_words: int = 2_000_000) -> DataFrame:
    """lang, prefix, next (the following words, joined by spaces) and their counts, many rows per prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = None if known is None else np.frombuffer(known.value, dtype=np.uint8)

        def fresh() -> tuple[dict[bytes, int], dict[str, list[np.ndarray]], int]:
            codes: dict[bytes, int] = defaultdict(count().__next__)
            codes[_BREAK]  # takes number 0
            return codes, defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            vocabulary = pa.array([b"", *list(codes)[1:]], pa.binary()).cast(pa.string())
            hashes = np.array([] if known is None else [xxhash.xxh64_intdigest(w, 42) for w in codes], dtype=np.uint64)
            for lang, parts in held.items():
                for made in count_stripes(lang, np.concatenate(parts), vocabulary, length, frequent, hashes):
                    for start in range(0, len(made), 20_000):
                        yield made.slice(start, 20_000)

        codes, held, words = fresh()
        for rows in batches:
            for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).cast(pa.binary())):
                found = word_codes(text.as_py(), codes)
                held[lang] += [found, np.zeros(1, dtype=np.int64)]
                words += len(found)
                if words >= buffer_words:
                    yield from flush()
                    codes, held, words = fresh()
        if words:
            yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, _STRIPE)


def _merged(parts: DataFrame, min_count: int) -> DataFrame:
    """lang, phrase, words and ``a``, from the stripes of all tasks; of longer phrases the frequent ones."""
    entries = parts.repartition("lang", "prefix").select(
        "lang", "prefix", F.explode(F.arrays_zip(F.split("next", " ").alias("next"), F.col("counts").alias("count"))).alias("e")
    ).select("lang", "prefix", "e.next", "e.count")
    # The rows of a prefix lie together already, so this adds up the stripes without another shuffle.
    merged = entries.groupBy("lang", "prefix", "next").agg(F.sum("count").alias("a")).where((F.col("next") == "") | (F.col("a") >= min_count))
    phrase = F.when(F.col("next") == "", F.col("prefix")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return merged.select("lang", phrase.alias("phrase"), "a").withColumn("words", F.size(F.split("phrase", " ")))


def _bit(hashes: np.ndarray, place: int) -> np.ndarray:
    """What the word at a place of a phrase adds to the phrase's number in the bitmap."""
    return ((hashes >> np.uint64(7 * place)) & np.uint64(KNOWN_BITS - 1)).astype(np.int64)


def _known(phrases: DataFrame, length: int) -> Broadcast:
    """The bitmap of phrases with ``length`` words, KNOWN_BITS / 8 bytes whatever their number."""
    words = F.split("phrase", " ")
    number = reduce(Column.bitwiseXOR, [F.shiftrightunsigned(F.xxhash64(F.get(words, F.lit(k))), 7 * k).bitwiseAND(F.lit(KNOWN_BITS - 1)) for k in range(length)])
    bits = phrases.where(F.col("words") == length).select((number + 1).alias("n"))  # the bitmap functions count from 1
    parts = bits.groupBy(F.bitmap_bucket_number("n").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")).collect()
    size = 4_096  # bytes in a part
    known = bytearray(KNOWN_BITS // 8)
    for r in parts:
        known[(r.part - 1) * size : r.part * size] = r.bits
    return phrases.sparkSession.sparkContext.broadcast(bytes(known))


def phrase_counts(docs: DataFrame, min_count: int = 10, longest: int = 3) -> DataFrame:
    """lang, phrase, words (their number) and ``a`` (occurrences): every word, and each longer phrase with at least ``min_count``."""
    counts = cut_lineage(_merged(stripes(docs, 2), min_count))
    for length in range(3, longest + 1):
        counts = counts.unionByName(cut_lineage(_merged(stripes(docs, length, _known(counts, length - 1)), min_count)))
    return counts


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact beyond 64 bits."""
    return F.expr(f"(1000000BD * cast({a} as decimal(15, 0)) * cast({a} as decimal(15, 0))) div (cast({left} as decimal(15, 0)) * cast({right} as decimal(15, 0)))")


def _part(start: Column, words: Column) -> Column:
    """``words`` words of the phrase from word ``start`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, words), " ")


def collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, covered_percent: int = 50, top: int = 2_000, spread: int = 64) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of the language, ``l`` and ``r``
    the two parts at the phrase's weakest cut. A phrase goes if a longer one
    that holds it is at least ``covered_percent`` percent as frequent. Texts
    without a language count as ``und``; null texts are empty, repeated rows
    count each time, and other columns are ignored. Ties are broken by
    frequency, then by the phrase's bytes.
    """
    counts = phrase_counts(docs, min_count, longest)
    frequent = counts.where(F.col("a") >= min_count)
    phrases = frequent.where("words > 1")

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), s -> struct(s, n))))"))
    above = phrases.where("words > 2").select("lang", "phrase", F.col("a").alias("above"), inner.alias("part"))
    cover = above.select("lang", _part(F.col("part.s"), F.col("part.n")).alias("phrase"), "above").groupBy("lang", "phrase").agg(F.max("above").alias("above"))
    free = phrases.join(cover, ["lang", "phrase"], "left").where(F.col("above").isNull() | (100 * F.col("above") < covered_percent * F.col("a")))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({"first": _part(F.lit(1), F.col("k")), "rest": _part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for part, size in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("a").alias(size)), ["lang", part])
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k"))
    scored = cuts.withColumn("score", _score("a", "l", "r")).groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.*")

    # A language may hold most phrases, so each of its shares is cut down before they meet.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(spread)))
    best = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
