"""Byte-level BPE encoding in linear time, and decoding by an offset table.

Merging a text pair by pair costs more the longer it is. Here an
Aho-Corasick automaton finds the longest vocabulary token at every position,
and the encoder walks from token to token. Two tokens may stand side by side
only if merging their bytes would give the same two tokens again; which pairs
may is worked out once per pair and kept. When no token fits, the walk steps
back and tries a shorter one. The result equals that of the merges exactly.

The vocabulary comes from a tokenizer file in the JSON format of the
``tokenizers`` library. It is read once, where the job starts, and travels
with the tasks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from citeweave.llm.columns import text_function
from citeweave.session import table_path

# How byte-level vocabularies cut text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space that is not followed by a word, and one that is.
_LONG_SPACE = re.compile(r" (?:\s|$)")
_WORD_SPACE = re.compile(r" (?=\S)")
_NEVER = 1 << 60


def _byte_signs() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Tokenizer:
    """Encoder and decoder of one vocabulary; ``special`` texts are single tokens wherever they occur."""

    def __init__(self, tokens: list[bytes], merges: list[tuple[int, int, int]], special: dict[str, int], memory: int = 200_000) -> None:
        """``tokens`` by id; ``merges`` as (left, right, result) in rank order."""
        self.tokens, self.merges, self.special, self.memory = tokens, merges, special, memory
        self.ready = False

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        cut = spec.get("pre_tokenizer") or {}
        plain = all(not t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word"))
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or spec.get("normalizer") or not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        signs, ids = _byte_signs(), model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, k in ids.items():
            tokens[k] = text.encode() if text in special else bytes(signs[c] for c in text)
        for text, k in special.items():
            tokens[k] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        if len({m[2] for m in merges}) < len(merges):
            raise ValueError(f"{path} merges two pairs into one token")
        return cls(tokens, merges, special)

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.tokens, self.merges, self.special, self.memory)

    def _prepare(self) -> None:
        """Build the automaton and tables, once per process."""
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(self.merges)}
        made = {c: (a, b, r) for r, (a, b, c) in enumerate(self.merges)}
        fixed = set(self.special.values())
        usable = {t.decode("latin-1"): k for k, t in enumerate(self.tokens) if t and k not in fixed}
        self.automaton = ahocorasick.Automaton()
        for text, k in usable.items():
            self.automaton.add_word(text, (len(text), k))
        self.automaton.make_automaton()
        # The next shorter token that begins each token; -1 if there is none.
        self.shorter = [-1] * len(self.tokens)
        for text, k in usable.items():
            self.shorter[k] = next((usable[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in usable), -1)

        def edge(k: int, side: int) -> list[tuple[int, int]]:
            """Tokens that stood at one end of ``k`` while it was merged, each with the rank that absorbed it."""
            steps, absorbed = [(k, _NEVER)], k
            while absorbed in made:
                rank = made[absorbed][2]
                absorbed = made[absorbed][side]
                steps.append((absorbed, rank))
            return steps

        self.edge, self.left, self.right = edge, {}, {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.lengths = [len(t) for t in self.tokens]
        self.sizes = np.array(self.lengths, dtype=np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.pieces = regex.compile(PIECES)
        self.stops = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.chunks: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.ready = True

    def _may_touch(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` keeps the border between them.

        It is lost if a token at the end of ``a`` and one at the start of
        ``b`` have a merge that comes before either is absorbed into its own
        side. Of equal merges, the one further left comes first.
        """
        ends = self.right.get(a) or self.right.setdefault(a, self.edge(a, 1))
        starts = self.left.get(b) or self.left.setdefault(b, self.edge(b, 0))
        rank = self.rank
        return not any((r := rank.get((x, y))) is not None and r < x_gone and r <= y_gone for x, x_gone in ends for y, y_gone in starts)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        n = len(piece)
        longest = [0] * n
        sizes = [0] * n
        for end, (size, k) in self.automaton.iter(piece.decode("latin-1")):
            start = end - size + 1
            if size > sizes[start]:
                longest[start], sizes[start] = k, size
        out: list[int] = []
        dead: set[int] = set()  # positions from which no way leads to the end
        at, token = 0, longest[0]
        length, compatible = self.lengths, self.compatible
        while True:
            end = at + length[token]
            fits = end not in dead
            if fits and out:
                pair = (out[-1], token)
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._may_touch(*pair)
            if fits:
                out.append(token)
                at = end
                if at == n:
                    return out
                token = longest[at]
                continue
            token = self.shorter[token]
            while token < 0:
                dead.add(at)
                last = out.pop()
                at -= length[last]
                token = self.shorter[last]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        if not self.ready:
            self._prepare()
        found = []
        for part in self.stops.split(text) if self.stops else [text]:
            if part in self.special:
                found.append(np.array([self.special[part]], dtype=np.uint32).tobytes())
                continue
            first, *words = part.split(" ") if not _LONG_SPACE.search(part) else _WORD_SPACE.split(part)
            found.append(self._encode_chunk(first))
            known = self.chunks
            for w in set(words).difference(known):
                known[w] = self._encode_chunk(" " + w)
            found.extend(map(known.__getitem__, words))
        for memory in (self.chunks, self.known, self.compatible):
            if len(memory) > self.memory:
                memory.clear()
        return np.frombuffer(b"".join(found), dtype=np.uint32)

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of text that no other text joins: a space before a word always begins a piece."""
        known, found = self.known, []
        for p in self.pieces.findall(chunk):
            ids = known.get(p)
            if ids is None:
                ids = known[p] = np.array(self.encode_piece(p.encode("utf-8", "replace")), dtype=np.uint32).tobytes()
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a token sequence, copied from one buffer of all tokens."""
        if not self.ready:
            self._prepare()
        sizes = self.sizes[ids]
        starts = np.cumsum(sizes) - sizes
        return self.bytes[np.repeat(self.offsets[ids] - starts, sizes) + np.arange(int(sizes.sum()))].tobytes()


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """doc_id, n_tokens, ids and ``intact``: whether decoding the ids gives the text back. Null and empty texts have no ids."""

    def run(texts: list[str]) -> pd.DataFrame:
        ids = [tokenizer.encode(t) for t in texts]
        intact = [tokenizer.decode(i) == t.encode("utf-8", "replace") for i, t in zip(ids, texts)]
        return pd.DataFrame({"n_tokens": list(map(len, ids)), "ids": [i.astype(np.int32) for i in ids], "intact": intact})

    made = text_function(run, "n_tokens long, ids array<int>, intact boolean")
    return docs.select("doc_id", made("text").alias("made")).select("doc_id", "made.*")


def token_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the ids (decimal, joined by commas) and of the text decoded from them.

    A text that survives the round trip has the digest of the text itself.
    """
    decimal = np.array([str(k) for k in range(len(tokenizer.tokens))], dtype=object)

    def digest(texts: list[str]) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = tokenizer.encode(text)
            decoded = tokenizer.decode(ids).decode("utf-8", "replace").encode()
            rows.append((len(ids), hashlib.sha256(",".join(decimal[ids]).encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    made = text_function(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", made("text").alias("made")).select("doc_id", "made.*")


def default_tokenizer() -> Tokenizer:
    """The 50,257-token vocabulary in the folder that TOKENIZER_DIR names."""
    return Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: Tokenizer | None = None) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(table_path(folder, "documents")), tokenizer or default_tokenizer())
