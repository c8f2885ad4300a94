"""Document quality from a generalised additive model with pairwise interactions.

Thirteen shape measures of a text (repetition, symbols, capitals, line and
word lengths) are cut into quantile bins. Boosting visits the measures in
turn and adds one shallow tree on a single measure to that measure's lookup
table; the strongest pairs then get two-way tables in the same way. A text's
score is therefore a sum of table entries, one per measure and pair, passed
through the logistic function, and every table can be read and plotted.

Only the training sample's measures (at most ``max_rows`` rows of numbers)
reach the process that fits the model. Scoring is one pass over the texts.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.columns import bounded_sample, fold, text_function
from citeweave.session import table_path

MEASURES = [
    "log_words",
    "word_bytes",
    "capital_share",
    "symbol_share",
    "digit_share",
    "distinct_words",
    "distinct_pairs",
    "doubled_words",
    "top_word_share",
    "log_line_bytes",
    "repeated_lines",
    "wordless_tokens",
    "symbol_endings",
]

_UPPER = bytes(range(65, 91))
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
_SENTENCE = b".,;:'\"-?()"
_PLAIN_ENDINGS = _LETTERS + _DIGITS + _SENTENCE


def _without(data: bytes, drop: bytes) -> int:
    return len(data.translate(None, drop))


def measure(text: str) -> list[float]:
    """The shape measures of one text, in the order of ``MEASURES``; all zero for a text without words."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return [0.0] * len(MEASURES)
    size = len(data)
    letters = size - _without(data, _LETTERS)
    following = words[1:]
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = [x for x in data.split(b"\n") if x.strip()]
    odd_end = sum(1 for w in counts if w[-1] < 128 and w[-1] not in _PLAIN_ENDINGS)
    return [
        np.log1p(n),
        sum(map(len, words)) / n,
        (size - _without(data, _UPPER)) / max(1, letters),
        _without(data, _LETTERS + _DIGITS + _SPACE + _SENTENCE) / size,
        (size - _without(data, _DIGITS)) / size,
        len(counts) / n,
        len(set(zip(words, following))) / max(1, n - 1),
        sum(map(operator.eq, words, following)) / max(1, n - 1),
        max(counts.values()) / n,
        np.log1p(size / max(1, len(lines))),
        1 - len(set(lines)) / max(1, len(lines)),
        sum(c for w, c in counts.items() if not _has_letter(w)) / n,
        odd_end / len(counts),
    ]


def _has_letter(word: bytes) -> bool:
    return len(word.translate(None, _LETTERS)) < len(word)


@dataclass
class AdditiveModel:
    """Bin edges per measure, a table per measure and a two-way table per pair, all in log-odds."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def _best_cut(grad: np.ndarray, hess: np.ndarray, reg: float = 1.0) -> tuple[float, int]:
    """Gain and position of the best split of a run of bins."""
    if len(grad) < 2:
        return 0.0, 0
    g, h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    all_g, all_h = grad.sum(), hess.sum()
    gain = g**2 / (h + reg) + (all_g - g) ** 2 / (all_h - h + reg) - all_g**2 / (all_h + reg)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _shallow_tree(grad: np.ndarray, hess: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf value of every bin after ``leaves - 1`` best-first splits on one measure."""
    parts = [(0, len(grad))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(grad[a:b], hess[a:b]), a, b) for a, b in parts]
        gain, at, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(grad))
    for a, b in parts:
        out[a:b] = grad[a:b].sum() / (hess[a:b].sum() + 1.0)
    return out


def _crossed_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """A two-level tree on a pair: split on one measure, then each side on the other."""
    best, found = -1.0, np.zeros_like(grad)
    for turned in (False, True):
        g, h = (grad.T, hess.T) if turned else (grad, hess)
        _, at = _best_cut(g.sum(axis=1), h.sum(axis=1))
        out, gain = np.zeros_like(g), 0.0
        for rows in (slice(0, at), slice(at, len(g))):
            if rows.start == rows.stop:
                continue
            gs, hs = g[rows].sum(axis=0), h[rows].sum(axis=0)
            out[rows] = _shallow_tree(gs, hs, 2)
            gain += float((out[rows][0] * gs).sum())
        if gain > best:
            best, found = gain, (out.T if turned else out)
    return best, found


def fit(x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 150, rate: float = 0.15, leaves: int = 3, n_pairs: int = 6) -> AdditiveModel:
    """Fit the tables by cyclic boosting on the logistic loss.

    With no rows, or labels of one kind only, the tables stay zero and the
    score is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    shape = x.shape[1] if x.ndim == 2 else len(MEASURES)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)[1:-1])) if len(x) else np.empty(0) for j in range(shape)]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not len(y) or y.min() == y.max():
        return model
    b = model.bins(x)
    total = np.full(len(y), model.intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = residual()
            step = rate * _shallow_tree(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], h, len(table)), leaves)
            table += step
            total += step[b[:, j]]
    cells = {}
    g, h = residual()
    gains = []
    for i, j in combinations(range(shape), 2):
        size = (len(model.tables[i]), len(model.tables[j]))
        cells[i, j] = b[:, i] * size[1] + b[:, j], size
        at, size = cells[i, j]
        gains.append((_crossed_tree(*(np.bincount(at, v, size[0] * size[1]).reshape(size) for v in (g, h)))[0], (i, j)))
    chosen = [pair for _, pair in sorted(gains, reverse=True)[:n_pairs]]
    model.pairs = {pair: np.zeros(cells[pair][1]) for pair in chosen}
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            g, h = residual()
            at, size = cells[pair]
            step = rate * _crossed_tree(*(np.bincount(at, v, size[0] * size[1]).reshape(size) for v in (g, h)))[1]
            table += step
            total += step.ravel()[at]
    return model


def measure_texts(texts: list[str]) -> np.ndarray:
    return np.array([measure(t) for t in texts], dtype=float).reshape(-1, len(MEASURES))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most about ``max_rows`` of the labelled documents (``labels``: doc_id, quality; null labels are skipped)."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = F.broadcast(bounded_sample(known, "doc_id", max_rows))  # bounded by max_rows
    numbers = text_function(lambda texts: pd.DataFrame({"x": list(measure_texts(texts))}), "x array<double>")
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", numbers("text").alias("m")).select("doc_id", "quality", "m.x").toPandas()
    rows = rows.sort_values("doc_id")  # task order must not change the sums
    return fit(np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(MEASURES)), rows["quality"].to_numpy(dtype=float))


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """Quality from 0 to 1; null and empty texts are scored as empty."""
    return text_function(lambda texts: pd.DataFrame({"score": model.score(measure_texts(texts))}), "score double")(text)["score"]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out fold (a third of the documents)."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = train(docs, labels.where(fold("doc_id", 3) != 1))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
