"""Benchmark decontamination: find test items that training texts contain.

The test items form a BM25 inverted index whose terms are pairs of neighbouring
words, since single words of an item turn up in almost any text. Every training text is cut into
overlapping passages, longer than any item, and each passage is a query that
retrieves all items scoring at least ``threshold`` of what the item's own text
would score. Retrieval is block-max WAND: postings are cut into blocks with
their largest weight, and items that cannot reach the threshold by those
weights are skipped. A retrieved item counts as leaked once enough of it,
question and answer together, stands in the passage: either word for word,
measured on runs of up to five words, or in one place and in order, with few
words changed, added or left out. Where answers are known as such, the passage must
also hold the answer, but for a word.

The index travels to the tasks. Its size is bounded: items are taken in groups
of about ``group_items``, with one pass over the texts per group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.columns import text_function
from citeweave.session import new_output_dir, table_path

SHINGLE = 5
SHORT = 11  # items of fewer words must be there word for word
_SEPARATE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words, split at white space and ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SEPARATE).split()


def run_length(words: int) -> int:
    """Length of the runs on which an item of so many words is compared.

    One changed word breaks as many runs as they are long, so shorter items get
    shorter runs, which keeps that below a fifth of them. In a short item, a
    changed word makes another question, and runs stay long.
    """
    return min(SHINGLE, (words + 1) // 6) if words >= SHORT else SHINGLE


def shingles(words: list[bytes], size: int = SHINGLE) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; all words as one run if there are fewer."""
    return set(zip(*(words[k:] for k in range(size)))) if len(words) >= size else {tuple(words)} if words else set()


def aligned_share(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of an item's words left after the fewest changes, each of one word, that turn it into some part of the passage."""
    place = np.arange(len(passage) + 1)
    changes = np.zeros(len(passage) + 1, dtype=np.int64)
    for k, word in enumerate(item):
        step = np.minimum(changes + 1, np.concatenate([[k + 1], changes[:-1] + (passage != word)]))
        changes = np.minimum.accumulate(step - place) + place
    return 1 - int(changes.min()) / max(1, len(item))


@dataclass
class Postings:
    """Items that hold a term, in order, with their weights; ``last`` and ``most`` describe blocks of them."""

    items: list[int]
    weights: list[float]
    last: list[int]
    most: list[float]
    peak: float


class ItemIndex:
    """BM25 index over test items, each given as (id, question, answer). Weights are shares of the item's own score."""

    def __init__(
        self, items: list[tuple], threshold: float = 0.5, overlap: float = 0.8, need_answer: bool = True, block: int = 32, k1: float = 1.2, b: float = 0.75
    ) -> None:
        self.threshold, self.overlap, self.need_answer, self.block = threshold, overlap, need_answer, block
        texts = [(key, words_of(q), words_of(a)) for key, q, a in items]
        texts = [t for t in texts if len(t[1]) + len(t[2]) > 1]
        self.ids = [t[0] for t in texts]
        # The whole item, its question and its answer; short answers are compared by single words.
        self.parts = [
            (shingles(q + a, run_length(len(q + a))), shingles(q, run_length(len(q + a))), shingles(a, run_length(len(a)) if len(a) >= SHORT else 1))
            for _, q, a in texts
        ]
        vocabulary = dict.fromkeys(w for _, q, a in texts for w in q + a)
        self.number = {w: k for k, w in enumerate(vocabulary)}
        self.words = [self.numbers(q + a) for _, q, a in texts]
        counts = [Counter(self.pair_codes(numbers).tolist()) for numbers in self.words]
        sizes = [sum(c.values()) for c in counts]
        self.longest = max(sizes, default=1) + 1
        mean = sum(sizes) / max(1, len(sizes))
        within = Counter(t for c in counts for t in c)
        idf = {t: float(np.log1p((len(texts) - n + 0.5) / (n + 0.5))) for t, n in within.items()}
        lists: dict[int, list[tuple[int, float]]] = {}
        for k, c in enumerate(counts):
            weights = {t: idf[t] * n * (k1 + 1) / (n + k1 * (1 - b + b * sizes[k] / mean)) for t, n in c.items()}
            own = sum(weights.values())
            for t, w in weights.items():
                lists.setdefault(t, []).append((k, w / own))
        self.codes = np.array([*sorted(lists), np.iinfo(np.int64).max])
        self.terms = []
        for _, found in sorted(lists.items()):
            ids, weights = [k for k, _ in found], [w for _, w in found]
            starts = range(0, len(ids), block)
            most = [max(weights[s : s + block]) for s in starts]
            self.terms.append(Postings(ids, weights, [ids[min(s + block, len(ids)) - 1] for s in starts], most, max(most)))
        self.peaks = np.array([*(p.peak for p in self.terms), 0.0])  # the last stands for unknown pairs

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; -1 if the items lack it."""
        return np.fromiter(map(self.number.get, words, repeat(-1)), dtype=np.int64, count=len(words))

    def pair_codes(self, known: np.ndarray) -> np.ndarray:
        """A number for each pair of neighbouring words, given by number; -1 if the items lack one of them."""
        first, second = known[:-1], known[1:]
        return np.where((first < 0) | (second < 0), -1, first * len(self.number) + second)

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score at least the threshold for a passage with these distinct terms."""
        need = self.threshold - 1e-9
        cursors = [[p.items[0], 0, 0, p] for p in (self.terms[t] for t in terms)]  # item, place, block
        found = []

        def move(cursor: list, item: int) -> None:
            """Go to the first posting at or after ``item``, skipping whole blocks."""
            _, at, block, p = cursor
            while block < len(p.last) and p.last[block] < item:
                block += 1
            if block == len(p.last):
                cursor[0] = -1
                return
            at = max(at, block * self.block)
            while p.items[at] < item:
                at += 1
            cursor[:3] = p.items[at], at, block

        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for k, c in enumerate(cursors):
                bound += c[3].peak
                if bound >= need:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # The blocks that could hold the pivot item give a tighter bound, valid up to the nearest block end.
            tight, until = 0.0, None
            for c in cursors[: pivot + 1]:
                p, block = c[3], c[2]
                while block < len(p.last) and p.last[block] < item:
                    block += 1
                if block < len(p.last):
                    tight += p.most[block]
                    until = p.last[block] if until is None else min(until, p.last[block])
            if tight >= need:
                score = 0.0
                for c in cursors[: pivot + 1]:
                    if c[0] < item:
                        move(c, item)
                    if c[0] == item:
                        score += c[3].weights[c[1]]
                if score >= need:
                    found.append((item, score))
                target = item + 1
            else:
                target = max(item, until if until is not None else item) + 1
                if pivot + 1 < len(cursors):
                    target = min(target, max(item + 1, cursors[pivot + 1][0]))
            for c in cursors[: pivot + 1]:
                if 0 <= c[0] < target:
                    move(c, target)
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def leaks(self, text: str) -> list[tuple]:
        """(item id, score, question overlap, answer overlap) of every item that the text contains, each once."""
        words = words_of(text)
        if not words or not self.ids:
            return []
        numbers = self.numbers(words)
        codes = self.pair_codes(numbers)
        terms = np.full(len(codes), -1)
        likely = np.flatnonzero(codes >= 0)
        place = np.searchsorted(self.codes, codes[likely])
        known = self.codes[place] == codes[likely]
        terms[likely[known]] = place[known]
        # Passages overlap by more than the longest item, so each item lies whole in one of them, also with some words added.
        step, size = self.longest, 2 * self.longest + self.longest // 4
        starts = np.arange(0, max(1, len(words) - step), step)
        total = np.concatenate([[0.0], np.cumsum(self.peaks[terms])])
        bound = total[np.minimum(starts + size, len(terms))] - total[np.minimum(starts, len(terms))]
        best: dict[int, tuple] = {}
        for start in starts[bound >= self.threshold - 1e-6].tolist():
            distinct = np.unique(terms[start : start + size - 1])
            distinct = distinct[distinct >= 0]
            if self.peaks[distinct].sum() < self.threshold - 1e-6:
                continue
            there = None
            for item, score in self.retrieve(distinct.tolist()):
                there = there or shingles_and_ends(words[start : start + size])
                whole, question, answer = (len(p & there) / len(p) if p else 1.0 for p in self.parts[item])
                answered = not self.need_answer or answer >= self.overlap or len(self.parts[item][2] - there) <= 1
                if answered and whole < self.overlap and len(self.words[item]) >= SHORT:
                    whole = aligned_share(self.words[item], numbers[start : start + size])
                if whole >= self.overlap and answered and score > best.get(item, (0, 0.0))[1]:
                    best[item] = self.ids[item], score, question, answer
        return [best[k] for k in sorted(best)]


def shingles_and_ends(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Runs of one to five words of a passage, so that parts shorter than five words can be found as well."""
    return {run for n in range(1, SHINGLE + 1) for run in zip(*(words[k:] for k in range(n)))}


def item_groups(items: DataFrame, group_items: int) -> tuple[int, Iterator[list[tuple]]]:
    """Number of groups of about ``group_items`` test items (item_id, question, answer), and the groups, each fetched when its turn comes."""
    rows = items.select("item_id", "question", "answer").where("item_id IS NOT NULL").distinct()
    groups = -(-rows.count() // group_items) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    return groups, (sorted((tuple(r) for r in rows.where(part == k).toLocalIterator()), key=repr) for k in range(groups))


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """The items of ``index`` that each text contains, as an array of (item_id, score, question_overlap, answer_overlap)."""
    fields = ["item_id", "score", "question_overlap", "answer_overlap"]
    made = text_function(
        lambda texts: pd.DataFrame({"leaks": [[dict(zip(fields, leak)) for leak in index.leaks(t)] for t in texts]}),
        "leaks array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>",
    )
    return made(text)["leaks"]


def _group_by_group(docs: DataFrame, items: DataFrame, group_items: int, find: Callable[[Column], DataFrame], options: dict) -> DataFrame:
    """Rows that ``find`` makes of the leaks of each group. Those of several groups are written before the next group is loaded."""
    groups, parts = item_groups(items, group_items)
    if groups == 1:
        return find(leaked_items(F.col("text"), ItemIndex(next(parts), **options)))
    path = new_output_dir(docs.sparkSession, "leaks")
    for part in parts:
        find(leaked_items(F.col("text"), ItemIndex(part, **options))).write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items of a ``benchmark`` table (item_id, text) as question and answer: the last sentence is the answer."""
    text = F.trim(F.coalesce("text", F.lit("")))
    answer = F.regexp_extract(text, r"(?s)(?:^|[.?!]\s+)([^.?!]*[^\s.?!][^.?!]*[.?!]*)$", 1)
    return benchmark.select("item_id", text.alias("text"), answer.alias("answer")).select(
        "item_id", F.col("text").substr(F.lit(1), F.length("text") - F.length("answer")).alias("question"), "answer"
    )


def leaks(docs: DataFrame, items: DataFrame, group_items: int = 20_000, **options) -> DataFrame:
    """One row per document and leaked item: doc_id, item_id, score, question_overlap, answer_overlap.

    Null and empty texts contain none; items of fewer than two words are never
    found, and a missing answer needs no overlap. With ``need_answer=False``, a
    text leaks an item by the share of the whole item alone, as suits answers
    that are only guessed (see ``split_items``). Other options are those of
    ``ItemIndex``.
    """
    return _group_by_group(docs, items, group_items, lambda found: docs.select("doc_id", found.alias("leaks")).selectExpr("doc_id", "inline(leaks)"), options)


def drop_leaks(docs: DataFrame, items: DataFrame, group_items: int = 20_000, **options) -> DataFrame:
    """``docs`` without the documents that contain a test item; options as for ``leaks``."""
    groups, parts = item_groups(items, group_items)
    if groups == 1:
        return docs.where(F.size(leaked_items(F.col("text"), ItemIndex(next(parts), **options))) == 0)
    # Equal texts leak the same items, so a digest of the text tells which rows to drop.
    digest = F.sha2("text", 256)
    leaked = _group_by_group(docs, items, group_items, lambda found: docs.where(F.size(found) > 0).select(digest.alias("leaked_text")), options)
    leaked = leaked.distinct()
    return docs.join(leaked, digest == leaked["leaked_text"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    items = split_items(spark.read.parquet(table_path(folder, "benchmark")))
    return leaks(spark.read.parquet(table_path(folder, "documents")), items, need_answer=False)
