"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint holds, per bit, the majority over the hashes of all word
shingles. Documents with the same fingerprint form a class, and only classes
are compared.

Candidates come from a pigeonring filter. The bits are cut into ``2 * d + 1``
segments laid out on a ring, ``d`` being the largest distance. If two
fingerprints differ in at most ``d`` bits, some segment starts a chain whose
first ``l`` segments differ in at most ``l * d / (2 * d + 1)`` bits together,
for every ``l``. So two neighbouring segments are equal, which gives the join
key, and the longer chains prune candidates before the full comparison.

Many fingerprints can share a key when thousands of texts are almost alike.
Keys with more than ``crowd`` fingerprints are not paired up: each of their
fingerprints is written with every half-distance change of its bits, and
those that meet at the same value are linked. That is exact too, and grows
with the number of fingerprints, not with its square.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.columns import text_function
from citeweave.operators.graph import components
from citeweave.session import cut_lineage, table_path

BITS = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNK = 1 << 16


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash over all runs of ``shingle`` words, repeats included; shorter texts hash whole, and no words give 0."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width] + 1]).tolist()
    stops = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[k : k + _CHUNK], stops[k : k + _CHUNK])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed 64-bit integer; null texts count as empty."""
    made = text_function(
        lambda texts: pd.DataFrame({"bits": np.array([fingerprint(t, shingle, seed) for t in texts], dtype=np.uint64).view(np.int64)}), "bits long"
    )
    return docs.select("doc_id", made("text")["bits"].alias("bits"))


def _segments(distance: int) -> list[int]:
    """Masks that cut the bits into ``2 * distance + 1`` runs of almost equal length, as signed integers."""
    n = 2 * distance + 1
    cuts = [round(k * BITS / n) for k in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _flipped(rows: DataFrame, times: int) -> DataFrame:
    """``rows`` (rep, bits) with ``at``: every value that differs from ``bits`` in at most ``times`` places."""
    out = rows.withColumn("at", F.col("bits"))
    for _ in range(times):
        flips = F.expr(f"concat(array(at), transform(sequence(0, {BITS - 1}), b -> at ^ shiftleft(1L, b)))")
        out = out.withColumn("at", F.explode(flips)).distinct()
    return out


def close_pairs(classes: DataFrame, distance: int = 2, crowd: int = 64) -> DataFrame:
    """Links (src, dst) that connect every two fingerprints within ``distance`` bits, directly or over others as close.

    ``classes``: rep (an id) and bits, each once.
    """
    masks = _segments(distance)
    n = len(masks)
    keys = F.array(*[F.struct(F.lit(k).alias("chain"), F.col("bits").bitwiseAND(masks[k] | masks[(k + 1) % n]).alias("key")) for k in range(n)])
    keyed = classes.select("rep", "bits", F.explode(keys).alias("k")).select("rep", "bits", "k.*")
    crowds = keyed.groupBy("chain", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keyed = cut_lineage(keyed.join(crowds, ["chain", "key"]))

    few = keyed.where(F.col("members") <= crowd)
    other = few.select("chain", "key", F.col("rep").alias("dst"), F.col("bits").alias("other"))
    differ = F.col("bits").bitwiseXOR(F.col("other"))
    pairs = few.join(other, ["chain", "key"]).where(F.col("bits") < F.col("other")).select("chain", F.col("rep").alias("src"), "dst", differ.alias("differ"))
    within = F.lit(False)
    for start in range(n):
        chain, so_far = F.col("chain") == start, 0
        for length in range(1, n + 1):
            so_far |= masks[(start + length - 1) % n]
            if length > 2:
                chain &= F.bit_count(F.col("differ").bitwiseAND(so_far)) <= length * distance // n
        within |= chain
    direct = pairs.where(within & (F.bit_count("differ") <= distance)).select("src", "dst")

    crowded = keyed.where(F.col("members") > crowd).select("rep", "bits").distinct()
    near, far = _flipped(crowded, distance // 2), _flipped(crowded, distance - distance // 2)
    hubs = near.groupBy("at").agg(F.min("rep").alias("dst"))
    over_hubs = far.join(hubs, "at").where(F.col("rep") != F.col("dst")).select(F.col("rep").alias("src"), "dst")
    return direct.unionByName(over_hubs).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links lead to.

    Texts without words share fingerprint 0 and are linked like any others.
    Rows without a doc_id belong to the component of their fingerprint.
    """
    marks = cut_lineage(fingerprints(docs, shingle, seed))
    classes = marks.groupBy("bits").agg(F.min("doc_id").alias("rep")).where("rep IS NOT NULL")
    links = cut_lineage(close_pairs(classes, distance))
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    found = components(ends, links).select(F.col("id").alias("rep"), "component")
    grouped = classes.join(found, "rep", "left").select("bits", F.coalesce("component", "rep").alias("component_id"))
    return marks.join(grouped, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest doc_id; rows without a doc_id stay."""
    copies = near_duplicates(docs, shingle, distance, seed).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, at most two different bits."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
