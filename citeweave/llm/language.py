"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model of the characters in its
words. The models of all languages share one table per n-gram length: sorted
64-bit hashes beside a row of log-probabilities, one column per language, so
one binary search serves every language. A text goes to the language with the
lowest cross-entropy per character. Texts whose cross-entropy lies far above
what the chosen language's own texts show are rejected.

Models are fitted on a bounded sample of texts per language, each language in
one task. Words repeat, so each task remembers the scores of what it has seen
between white space, and a text costs a lookup per word.
"""

from __future__ import annotations

import pickle
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.columns import bounded_sample, fold, text_function
from citeweave.session import cut_lineage, table_path

UNKNOWN = "und"
_WORD = regex.compile(r"\p{L}+")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_START, _END = 2, 3  # code points that no word holds
# Characters scored at a time. Longer words run on from one batch to the next.
_WINDOW = 1_000_000
# Characters of text whose new words are scored together.
_BATCH = 1_000_000


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters."""
    return _WORD.findall(text.lower())


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``<start>word<end>`` one after another, and each character's distance from its word's start."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return codes.astype(np.uint64), np.arange(len(codes)) - starts


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters that end at each position; the first ``length - 1`` are meaningless."""
    out = np.zeros(len(codes), dtype=np.uint64)
    for back in range(length - 1, -1, -1):
        out = (out ^ np.concatenate([np.zeros(back, dtype=np.uint64), codes[: len(codes) - back]])) * _STEP
        out ^= out >> np.uint64(29)
    return out


def fit_language(counts: Counter, order: int) -> list[dict]:
    """Interpolated Kneser-Ney tables of one language from its word counts, shortest n-grams first.

    For each length: ``grams`` (hash -> log-probability of the last character
    after the others) and ``rest`` (hash of a context -> log of the weight
    left to the shorter context).
    """
    words = list(counts)
    codes, at = _characters(words)
    weight = np.repeat(np.fromiter(counts.values(), dtype=np.float64, count=len(words)), [len(w) + 2 for w in words])
    tables: list[dict] = []
    shorter: np.ndarray | None = None
    for n in range(1, order + 1):
        here = at >= max(1, n - 1)  # the start sign is context only
        gram = _hashes(codes, n)[here]
        context = np.roll(_hashes(codes, n - 1), 1)[here] if n > 1 else np.zeros(here.sum(), dtype=np.uint64)
        tail = _hashes(codes, n - 1)[here] if n > 1 else context
        keys, first, inverse = np.unique(gram, return_index=True, return_inverse=True)
        if n == order:
            seen = np.bincount(inverse, weight[here])
        else:  # below the top, a character counts once per character that comes before it
            longer = _hashes(codes, n + 1)
            before = at >= n
            kinds = np.unique(np.stack([_hashes(codes, n)[before], longer[before]]), axis=1)[0]
            kinds, times = np.unique(kinds, return_counts=True)
            spot = np.minimum(np.searchsorted(kinds, keys), max(0, len(kinds) - 1))
            seen = np.where(kinds[spot] == keys, times[spot], 1.0) if len(kinds) else np.ones(len(keys))
        once, twice = (seen == 1).sum(), (seen == 2).sum()
        discount = min(0.95, max(0.1, once / max(1.0, once + 2 * twice)))
        contexts, group = np.unique(context[first], return_inverse=True)
        total = np.bincount(group, seen)
        left = discount * np.bincount(group) / total
        if shorter is None:
            below = np.full(len(keys), 1 / (len(keys) + 1.0))
        else:
            below = shorter[np.searchsorted(tables[-1]["grams"], tail[first])]
        p = np.maximum(seen - discount, 0) / total[group] + left[group] * below
        tables.append({"grams": keys, "p": np.log(p), "contexts": contexts, "rest": np.log(left), "none": float(np.log(left[0] / (len(keys) + 1.0))) if n == 1 else 0.0})
        shorter = p
    return tables


@dataclass
class LanguageModel:
    """Tables of all languages, and what cross-entropy each language's own texts have."""

    names: list[str]
    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    unseen: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    tolerance: float = 8.0
    memory: int = 4_000_000  # characters

    def __post_init__(self) -> None:
        self._forget()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._held = 0
        self._scores = np.zeros((0, len(self.names) + 1))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        codes, at = _characters(words)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
        word = np.repeat(np.arange(len(words)), sizes)
        out = np.zeros((len(words), len(self.names)))
        for start in range(0, len(codes), _WINDOW):
            before = min(start, len(self.orders))  # what a character's context may reach back to
            window = slice(start - before, start + _WINDOW)
            scores = self._character_scores(codes[window], at[window])[before:]
            own = word[start : start + _WINDOW]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            out[own[first]] += np.add.reduceat(scores, first, axis=0)
        return out

    def _character_scores(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of each character after those before it in its word; 0 for the start sign."""
        todo = np.flatnonzero(at >= 1)
        total = np.zeros((len(codes), len(self.names)))
        longest = len(self.orders)
        shorter = _hashes(codes, longest)
        for n in range(longest, 0, -1):
            grams, p, contexts, rest = self.orders[n - 1]
            hashes, shorter = shorter, _hashes(codes, n - 1)
            able = at[todo] >= n - 1
            here = todo[able]
            key = hashes[here]
            spot = np.minimum(np.searchsorted(grams, key), len(grams) - 1)
            hit = grams[spot] == key
            total[here[hit]] += p[spot[hit]]
            missed = here[~hit]
            if n == 1:
                total[missed] += self.unseen
                break
            context = shorter[missed - 1]
            spot = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            total[missed] += np.where((contexts[spot] == context)[:, None], rest[spot], 0.0)
            todo = np.concatenate([todo[~able], missed])
        return total

    def _learn(self, chunks: list[str]) -> None:
        """Remember the log-probability of each chunk's words in each language and, in the last column, their size."""
        words = [words_of(c) for c in chunks]
        every = dict.fromkeys(w for found in words for w in found)
        scores = np.zeros((len(chunks), len(self.names) + 1))
        if every:
            sizes = np.fromiter(map(len, every), dtype=np.int64, count=len(every)) + 1
            table = np.column_stack([self.word_scores(list(every)), sizes])
            place = dict(zip(every, range(len(every))))
            np.add.at(scores, np.repeat(np.arange(len(chunks)), list(map(len, words))), table[[place[w] for found in words for w in found]])
        first = len(self._known)
        if first + len(chunks) > len(self._scores):
            self._scores = np.concatenate([self._scores, np.zeros((len(self._scores) + len(chunks), len(self.names) + 1))])
        self._scores[first : first + len(chunks)] = scores
        self._known.update(zip(chunks, range(first, first + len(chunks))))
        self._held += sum(map(len, chunks))

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of every text in every language, and the number of characters (0: no letter)."""
        totals = np.zeros((len(texts), len(self.names) + 1))
        start = 0
        while start < len(texts):
            if self._held > self.memory:
                self._forget()
            stop, length, parts = start, 0, []
            while stop < len(texts) and length < _BATCH:
                parts.append(texts[stop].split())  # no word crosses white space
                length += len(texts[stop])
                stop += 1
            new = set().union(*parts).difference(self._known)
            if new:
                self._learn(list(new))
            for k, chunks in enumerate(parts, start):
                rows = np.fromiter(map(self._known.__getitem__, chunks), dtype=np.int64, count=len(chunks))
                totals[k] = self._scores[rows].sum(axis=0)
            start = stop
        sizes = totals[:, -1].astype(np.int64)
        return -totals[:, :-1] / np.maximum(sizes, 1)[:, None], sizes

    def identify(self, texts: list[str]) -> pd.DataFrame:
        """Language, its posterior score and whether the text is accepted as that language. Equal scores go to the first name."""
        if not self.names:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts)))
        h, sizes = self.cross_entropy(texts)
        best = h.argmin(axis=1)
        lowest = h[np.arange(len(h)), best]
        # The margin counts at most 50 characters: characters of one text are far from independent.
        score = 1 / np.exp(-(h - lowest[:, None]) * np.minimum(sizes, 50)[:, None]).sum(axis=1)
        limit = self.mean[best] + self.tolerance * self.spread[best] / np.sqrt(np.clip(sizes, 1, 400))
        some = sizes > 0
        names = np.array(self.names, dtype=object)
        return pd.DataFrame({"lang_pred": np.where(some, names[best], UNKNOWN), "score": np.where(some, score, 0.0), "accepted": some & (lowest <= limit)})


def combine(fitted: dict[str, list[dict]]) -> tuple[list, np.ndarray]:
    """One table per n-gram length over all languages; an n-gram that a language lacks gets its backed-off value."""
    names = sorted(fitted)
    unseen = np.array([fitted[n][0]["none"] for n in names])
    orders = []
    for k in range(len(fitted[names[0]]) if names else 0):
        columns = {}
        for keys, values in (("grams", "p"), ("contexts", "rest")):
            every = np.unique(np.concatenate([fitted[n][k][keys] for n in names]))
            table = np.full((len(every), len(names)), np.nan)
            for j, n in enumerate(names):
                table[np.searchsorted(every, fitted[n][k][keys]), j] = fitted[n][k][values]
            columns[keys] = every, table
        orders.append([*columns["grams"], *columns["contexts"]])
        orders[-1][3] = np.nan_to_num(orders[-1][3], nan=0.0)
    return orders, unseen


def _fill(orders: list, unseen: np.ndarray, parts: list[pd.DataFrame]) -> None:
    """Write the backed-off values that ``combine`` left open, shortest n-grams first.

    ``parts`` names, for each length, every n-gram with the hashes of its
    context and of its tail (the n-gram without its first character).
    """
    for k, (grams, p, _, _) in enumerate(orders):
        if k == 0:
            below = np.broadcast_to(unseen, p.shape)
        else:
            links = parts[k].drop_duplicates("gram").set_index("gram").loc[grams]
            context, tail = links["context"].to_numpy(np.uint64), links["tail"].to_numpy(np.uint64)
            lower, q, _, _ = orders[k - 1]
            contexts, rest = orders[k][2], orders[k][3]
            below = rest[np.searchsorted(contexts, context)] + q[np.searchsorted(lower, tail)]
        orders[k][1] = np.where(np.isnan(p), below, p).astype(np.float32)


def _links(words: list[str], n: int) -> pd.DataFrame:
    codes, at = _characters(words)
    here = at >= max(1, n - 1)
    shorter = _hashes(codes, n - 1) if n > 1 else np.zeros(len(codes), dtype=np.uint64)
    return pd.DataFrame({"gram": _hashes(codes, n)[here], "context": np.roll(shorter, 1)[here], "tail": shorter[here]}).drop_duplicates("gram")


def train(docs: DataFrame, max_texts: int = 1_000, order: int = 5) -> LanguageModel:
    """Fit on about ``max_texts`` texts per language at most (``docs``: doc_id, text, lang; null and letterless texts teach nothing).

    Four fifths of a language's sample fit its tables, the rest calibrate the
    rejection.
    """
    usable = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = bounded_sample(usable.select("doc_id", "lang"), "doc_id", max_texts, by="lang").select("doc_id").distinct()
    # Bounded by max_texts and the number of languages; written once, as both steps below read it.
    sample = cut_lineage(usable.join(F.broadcast(chosen), "doc_id"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        kept = rows["text"][np.arange(len(rows)) % 5 != 4]
        counts = Counter(w for t in kept for w in words_of(t))
        if not counts:
            return pd.DataFrame({"lang": [], "model": []})
        links = [_links(list(counts), n) for n in range(1, order + 1)]
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "model": [pickle.dumps((fit_language(counts, order), links))]})

    fitted = {r["lang"]: pickle.loads(r["model"]) for r in sample.groupBy("lang").applyInPandas(fit, "lang string, model binary").toLocalIterator()}
    names = sorted(fitted)
    orders, unseen = combine({n: fitted[n][0] for n in names})
    _fill(orders, unseen, [pd.concat([fitted[n][1][k] for n in names]) for k in range(order if names else 0)])
    model = LanguageModel(names, [tuple(o) for o in orders], unseen, np.zeros(len(names)), np.zeros(len(names)))
    if not names:
        return model

    def calibrate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        held = rows["text"][(np.arange(len(rows)) % 5 == 4) | (len(rows) < 5)]
        lang = rows["lang"].iloc[0]
        h, sizes = model.cross_entropy(list(held))
        if lang not in names or not sizes.any():
            return pd.DataFrame({"lang": [], "mean": [], "spread": []})
        h, sizes = h[sizes > 0, names.index(lang)], sizes[sizes > 0]
        mean = float(np.average(h, weights=sizes))
        return pd.DataFrame({"lang": [lang], "mean": [mean], "spread": [float(np.sqrt(np.mean((h - mean) ** 2 * np.minimum(sizes, 400)))) + 0.5]})

    for r in sample.groupBy("lang").applyInPandas(calibrate, "lang string, mean double, spread double").toLocalIterator():
        k = names.index(r["lang"])
        model.mean[k], model.spread[k] = r["mean"], r["spread"]
    model.mean[model.spread == 0], model.spread[model.spread == 0] = np.inf, 1.0  # nothing to calibrate on: accept
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred, score (0 to 1) and accepted; null and letterless texts are ``und``, score 0 and not accepted."""
    return text_function(model.identify, "lang_pred string, score double, accepted boolean")(text)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold (a quarter of the documents)."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = train(docs.where(fold("doc_id", 4) != 2))
    named = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language_of(F.col("text"), model).alias("language"))
    return named.select("doc_id", "held_out", "language.*")
