"""Document fingerprints by one-permutation MinHash, in Spark's own functions.

Every run of five words is hashed once. The top bits of a hash pick its bin,
and each bin keeps its smallest hash. A short text leaves bins empty. Each of
them takes over the value of a filled bin, found by trying bins in an order
that depends only on the empty bin. Two texts therefore fill it from the same
bin whenever they can, and every bin stays an unbiased sample of their overlap
(optimal densification).

Only the low four bits of each value are stored. Unlike values agree in them
once in sixteen times, which the likeness corrects for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.session import cut_lineage, table_path

BIN_BITS = 8
BINS = 1 << BIN_BITS
CODE_BITS = 4
PER_LONG = 64 // CODE_BITS
TRIES = 8
# The largest hash of a bin marks it as empty.
_REST = (1 << (64 - BIN_BITS)) - 1
_EACH_CODE = 0x1111111111111111


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def _empty(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_REST)) == _REST


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin, in order of the bins; an empty bin has its mark."""
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda j: F.shiftleft(j.cast("long"), 64 - BIN_BITS).bitwiseOR(F.lit(_REST)))
    return _let(F.sort_array(F.concat(hashes, marks)), lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))


def _densified(bins: Column) -> Column:
    """Every empty bin with the value of a filled one: the first of a few random bins, else the first in a random order of all."""

    def borrowed(bins: Column, filled: Column, j: Column) -> Column:
        tries = [F.get(bins, F.pmod(F.xxhash64(j, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
        in_order = F.array_min(F.transform(filled, lambda x: F.struct(F.xxhash64(j, _bin(x)).alias("order"), x.alias("value"))))
        return F.coalesce(*[F.when(~_empty(x), x) for x in tries], in_order["value"])

    def fill(bins: Column) -> Column:
        return _let(F.filter(bins, lambda x: ~_empty(x)), lambda filled: F.transform(bins, lambda x, j: F.when(_empty(x), borrowed(bins, filled, j)).otherwise(x)))

    return _let(bins, lambda b: F.when(F.exists(b, _empty), fill(b)).otherwise(b))


def _packed(values: Column) -> Column:
    """The low bits of all values, sixteen to a number."""

    def number(values: Column, k: Column) -> Column:
        own = F.slice(values, k * PER_LONG + 1, PER_LONG)
        return F.aggregate(own, F.lit(0).cast("long"), lambda sum_, x: F.shiftleft(sum_, CODE_BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << CODE_BITS) - 1))))

    return _let(values, lambda v: F.transform(F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)), lambda k: number(v, k)))


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """Packed fingerprint of a text: sixteen long numbers, or none if the text has no word or is null.

    Case and white space make no difference. A text of fewer than ``shingle``
    words counts as a single run.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    runs = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - (shingle - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(h, i, shingle))),
    )
    some = F.coalesce(text, F.lit("")).rlike(r"\S")
    return F.when(some, _packed(_densified(_smallest(runs)))).otherwise(F.array().cast("array<long>"))


def likeness(one: Column, two: Column) -> Column:
    """Estimated share of word runs that two fingerprinted texts have in common, 0 to 1.

    Two texts without words are alike, and nothing else is like them.
    """

    def differing(x: Column) -> Column:
        folded = x
        for k in range(1, CODE_BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(folded.bitwiseAND(F.lit(_EACH_CODE)))

    unlike = F.aggregate(F.zip_with(one, two, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda sum_, x: sum_ + x)
    chance = 1 / (1 << CODE_BITS)
    alike = F.greatest(F.lit(0.0), ((1 - unlike / BINS) - chance) / (1 - chance))
    return F.when((F.size(one) == 0) | (F.size(two) == 0), (F.size(one) == F.size(two)).cast("double")).otherwise(alike)


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, one per bin; "" if it is empty."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def next_ids(docs: DataFrame) -> DataFrame:
    """doc_id, next_id: the documents in a ring, by descending id. Null ids take no part, and repeated ones count once.

    Each range of ids is ordered by itself, and a single task sees one row per
    range only.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    # Another run could draw the ranges differently, so the result of one is kept.
    placed = cut_lineage(ids.repartitionByRange(F.desc("doc_id")).select("doc_id", F.spark_partition_id().alias("range")))
    inside = placed.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("range").orderBy(F.desc("doc_id"))))
    tops = placed.groupBy("range").agg(F.max("doc_id").alias("top"))
    ring = tops.select("range", F.coalesce(F.lead("top").over(Window.orderBy("range")), F.max("top").over(Window.partitionBy())).alias("below"))
    return inside.join(ring, "range").select("doc_id", F.coalesce("next_id", "below").alias("next_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with how alike they are.

    In the edited version, the second half gives way to the beginning of the
    next document, so a known part of the text differs. ``near_edited`` tells
    how like the original it still is, and ``near_next`` compares the document
    with the next one. Null texts count as empty.
    """
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("packed", fingerprint(F.col("text")))
    sizes = docs.select("doc_id", F.floor(F.length("text") / 2).cast("int").alias("half"))
    wanted = next_ids(docs).join(sizes, "doc_id").select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), "half")
    heads = docs.join(wanted, "doc_id").select(F.col("for_id").alias("doc_id"), F.left("text", F.col("half")).alias("head"), F.col("packed").alias("next_packed"))
    size = F.length("text")
    edited = F.concat(F.left("text", size - F.floor(size / 2).cast("int")), F.col("head"))
    both = docs.join(heads, "doc_id").select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "packed", "next_packed")
    both = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "packed", "next_packed", fingerprint(F.col("edited")).alias("edited_packed"))
    return both.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("packed")).alias("fingerprint"),
        as_text(F.col("edited_packed")).alias("edited_fingerprint"),
        likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
        likeness(F.col("packed"), F.col("next_packed")).alias("near_next"),
    )
