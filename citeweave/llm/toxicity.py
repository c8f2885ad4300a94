"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

A clean label is never trusted: only texts confirmed as toxic are positives,
everything else is unlabelled and may hold toxic texts too. The classifier, a
linear model over the words that set the positives apart, minimises the
non-negative positive-unlabelled risk

    prior * R_pos(+) + max(0, R_unl(-) - prior * R_pos(-))

where ``prior`` is the share of toxic texts among all. When the second part
goes below zero, the model is fitting noise in the sample, and the step goes
the other way. Training sees two bounded samples; scoring is one pass over
the texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.columns import bounded_sample, fold, text_function
from citeweave.session import table_path

# Bytes that separate words: everything below 128 that is no letter or digit.
_SEPARATE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# A beginning or word counts once when present and once more from this share of the text's words.
OFTEN = 0.02


def stems(word: bytes) -> list[bytes]:
    """Beginnings of 4 to 8 bytes and the whole word, which ends in a space."""
    return [word[:k] for k in range(4, min(9, len(word)))] + [word + b" "]


class Vocabulary:
    """Finds the known stems of texts, remembering the words already looked up (at most ``memory`` of them)."""

    def __init__(self, known: set[bytes] | None = None, memory: int = 400_000) -> None:
        self.known, self.memory, self.seen = known, memory, {}

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.known, self.memory)

    def shares(self, text: str) -> dict[bytes, float]:
        """Share of the text's words that have each stem."""
        words = text.lower().encode("utf-8", "replace").translate(_SEPARATE).split()
        if len(self.seen) > self.memory:
            self.seen.clear()
        seen, found = self.seen, {}
        for w in words:
            hits = seen.get(w)
            if hits is None:
                hits = stems(w) if self.known is None else [s for s in stems(w) if s in self.known]
                seen[w] = hits
            for s in hits:
                found[s] = found.get(s, 0) + 1
        return {s: c / len(words) for s, c in found.items()}


@dataclass
class ToxicityModel:
    """Log-odds of a text: the bias, plus a weight per stem that is present and another per stem that is frequent."""

    weights: dict[bytes, tuple[float, float]]
    bias: float

    def __post_init__(self) -> None:
        self.vocabulary = Vocabulary(set(self.weights))

    def score(self, texts: list[str]) -> np.ndarray:
        z = []
        for t in texts:
            total = self.bias
            for s, share in self.vocabulary.shares(t).items():
                present, often = self.weights[s]
                total += present + often * (share > OFTEN)
            z.append(total)
        return 1 / (1 + np.exp(-np.clip(np.array(z, dtype=float), -30, 30)))


def choose_stems(positive: list[dict], unlabelled: list[dict], max_stems: int) -> list[bytes]:
    """Up to ``max_stems`` stems that set the positives apart, strongest first by a signed log-likelihood ratio."""
    n, m = len(positive), len(unlabelled)
    strength: dict[bytes, float] = {}
    for level in (0.0, OFTEN):
        in_pos, in_unl = (Counter(s for t in texts for s, share in t.items() if share > level) for texts in (positive, unlabelled))
        for s, a in in_pos.items():
            b = in_unl[s]
            both = (a + b) / (n + m)
            if a / n > b / max(1, m):
                value = a * np.log(a / n / both) + (b * np.log(b / m / both) if b else 0.0)
                strength[s] = max(strength.get(s, 0.0), value)
    rated = sorted((-v, s) for s, v in strength.items() if v > 3.0)
    return [s for _, s in rated[:max_stems]]


def fit(positive: list[str], unlabelled: list[str], prior: float, max_stems: int = 300, epochs: int = 60, batch: int = 1_000, rate: float = 0.05, penalty: float = 2e-4, seed: int = 7) -> ToxicityModel:
    """Fit by Adam steps on the non-negative risk with the sigmoid loss.

    Without positives there is nothing to learn and every text scores the
    prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    if not positive:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    everything = Vocabulary()
    pos = [everything.shares(t) for t in positive]
    common = Counter(s for t in pos for s in t)
    pos = [{s: v for s, v in t.items() if common[s] >= max(2, 0.01 * len(pos))} for t in pos]
    frequent = Vocabulary({s for t in pos for s in t})
    unl = [frequent.shares(t) for t in unlabelled]
    names = choose_stems(pos, unl, max_stems)
    at, n = {s: k for k, s in enumerate(names)}, len(names)

    def matrix(texts: list[dict]) -> np.ndarray:
        x = np.zeros((len(texts), 2 * n + 1), dtype=np.float32)
        x[:, -1] = 1
        for r, t in enumerate(texts):
            for s in at.keys() & t.keys():
                x[r, at[s]] = 1
                x[r, n + at[s]] = t[s] > OFTEN
        return x

    xp, xu = matrix(pos), matrix(unl)
    w = np.zeros(2 * n + 1)
    w[-1] = -1.0
    first, second, step = np.zeros_like(w), np.zeros_like(w), 0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(max(1, len(xu)))
        for start in range(0, len(order), batch):
            u = xu[order[start : start + batch]] if len(xu) else xu
            p = xp[rng.integers(0, len(xp), min(len(xp), batch))]
            sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
            # The sigmoid loss of a positive is 1 - s, of a negative s; its slope is s * (1 - s).
            up = prior * (p.T @ (sp * (1 - sp))) / len(p)
            negative = (su.mean() if len(u) else 0.0) - prior * sp.mean()
            down = ((u.T @ (su * (1 - su))) / len(u) if len(u) else 0.0) - up
            grad = down - up if negative >= 0 else -down
            grad = grad + penalty * np.append(w[:-1], 0.0)
            step += 1
            first = 0.9 * first + 0.1 * grad
            second = 0.999 * second + 0.001 * grad**2
            w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({s: (float(w[k]), float(w[n + k])) for s, k in at.items()}, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_positive: int = 1_500, max_unlabelled: int = 6_000) -> ToxicityModel:
    """Fit on about ``max_positive`` confirmed toxic texts and ``max_unlabelled`` texts of any kind at most.

    ``labels``: doc_id, toxic. Label 0 is used for nothing but the prior. The
    unlabelled sample comes from all documents, so that toxic ones have the
    share in it that the risk estimate takes away.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg((F.sum("toxic") + 1) / (F.count(F.lit(1)) + 2)).first()[0]
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    toxic = known.where("toxic = 1").select("doc_id")
    chosen = F.broadcast(bounded_sample(toxic, "doc_id", max_positive))  # bounded by max_positive
    positive = sorted(texts.join(chosen, "doc_id").toLocalIterator())
    some = F.broadcast(bounded_sample(docs.select("doc_id"), "doc_id", max_unlabelled))  # bounded by max_unlabelled
    unlabelled = sorted(texts.join(some, "doc_id", "left_semi").toLocalIterator())
    return fit([r["text"] for r in positive], [r["text"] for r in unlabelled], 1 / 3 if prior is None else prior)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1; null and empty texts score as having no words."""
    return text_function(lambda texts: pd.DataFrame({"score": model.score(texts)}), "score double")(text)["score"]


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fold (a fifth of the documents)."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    seen = fold("doc_id", 5) != 0
    model = train(docs.where(seen), labels.where(seen))
    scored = docs.select("doc_id", (~seen).alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
