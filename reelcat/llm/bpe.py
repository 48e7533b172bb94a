"""Byte-level BPE: encode texts to token ids and decode ids back to text.

The vocabulary is a ``tokenizers`` JSON file.  Its split rule cuts a text into
words; each word is merged over a contiguous array of adjacent pair ranks.
Results equal the ``tokenizers`` library's with ``add_special_tokens=False``.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The Unicode White_Space characters, which is what \s means in the split rule.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the one white-space character before it, or a run of white space
# up to the character that belongs to the next word.  No token crosses these cuts
# and the tokens of a piece do not depend on its neighbours.
PIECE = re.compile(f"[{WHITE_SPACE}]?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])")
# Pieces that the split rule cuts at most once: Latin letters, then ASCII punctuation.
PLAIN = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\[-`{-~]*)")

NO_MERGE = 1 << 30
NOTHING = (1 << 20) - 1  # symbol that fills a row behind the end of its word
WIDTHS = (8, 16, 32, 64)  # bytes; longer words are merged with a heap, to the same result
CACHED_PIECES = 80_000  # per generation and worker, some 20 MB
CHUNK_CHARS = 750_000  # text encoded at once, so that new words are merged together

ENCODED = "n_tokens long, ids array<int>, intact boolean"
ROUND_TRIP = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON text, read through Spark so that any store works."""
    return spark.read.text(path, wholetext=True).first()[0]


def chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of bounded total length; a null text becomes an empty one."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


class PieceCache(dict):
    """Piece -> computed value, in two generations so that frequent pieces stay."""

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        super().__init__()
        self._compute, self._older = compute, {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Compute all unknown pieces together."""
        if len(self) >= CACHED_PIECES:
            self._older = dict(self)
            self.clear()
        new = []
        for piece in set(pieces).difference(self):
            value = self._older.get(piece)
            if value is None:
                new.append(piece)
            else:
                self[piece] = value
        self.update(zip(new, self._compute(new)))


class ByteBpe:
    """Encoder and decoder of one byte-level BPE vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        # Only its split rule is used, so the library need not hold the vocabulary a second time.
        rule = spec | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self._split = Tokenizer.from_str(json.dumps(rule)).pre_tokenizer.pre_tokenize_str
        ids = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        keys = np.array([a << 20 | b for a, b in self._merges], np.int64)
        self._rank_at = np.argsort(keys)
        self._keys = keys[self._rank_at]
        self._merged = np.array([merged for _, merged in self._merges.values()], np.int32)
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")
        byte_of = byte_alphabet()
        self._symbol = np.full(257, NOTHING, np.int32)
        for char, byte in byte_of.items():
            self._symbol[byte] = ids[char]
        size = max([*ids.values(), *self._added.values()]) + 1
        self._bytes = [b""] * size
        for token, i in ids.items():
            self._bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self._added.items():
            self._bytes[i] = token.encode()
        self.decimals = [str(i) for i in range(size)]
        self._known = PieceCache(self.encode_pieces)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text; strings of special tokens inside a text become those tokens."""
        pieces = [self.pieces(t) for t in texts]
        self._known.learn(chain.from_iterable(pieces))
        for own in pieces:
            yield list(chain.from_iterable(map(self._known.__getitem__, own)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def pieces(self, text: str) -> list[str]:
        """The text cut where no token can cross; a special token is a piece of its own."""
        if not any(a in text for a in self._added):
            return PIECE.findall(text)
        return [p for part in self._cut.split(text) for p in ([part] if part in self._added else PIECE.findall(part))]

    def encode_pieces(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each piece; words that several pieces share are merged once."""
        words: dict[str, int] = {}
        found = []
        for piece in pieces:
            if piece in self._added:
                found.append(piece)
            elif plain := PLAIN.fullmatch(piece):
                found.append([words.setdefault(w, len(words)) for w in plain.groups() if w])
            else:
                found.append([words.setdefault(piece[a:b], len(words)) for _, (a, b) in self._split(piece)])
        merged = self._merge([w.encode("utf-8") for w in words])
        return [(self._added[f],) if isinstance(f, str) else merged[f[0]] if len(f) == 1
                else tuple(chain.from_iterable(map(merged.__getitem__, f))) for f in found]

    def _merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        merged: list[tuple[int, ...]] = [()] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for least, width in zip((0, *WIDTHS), WIDTHS):
            of = np.flatnonzero((lengths > least) & (lengths <= width))
            if len(of):
                for i, ids in zip(of.tolist(), self._merge_rows([words[i] for i in of], lengths[of], width)):
                    merged[i] = ids
        for i in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
            merged[i] = self._merge_long(self._symbol[np.frombuffer(words[i], np.uint8)].tolist())
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or NO_MERGE."""
        wanted = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._rank_at[at], NO_MERGE)

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray, width: int) -> list[tuple[int, ...]]:
        """Merge many short words side by side, one row of parts and adjacent ranks for each.

        Each pass finds every row's lowest rank, deletes that boundary and
        refreshes the ranks beside it; a row without a merge left is done.
        """
        parts = self._symbol[np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)].reshape(-1, width)
        columns = np.arange(width)
        parts[columns >= lengths[:, None]] = NOTHING
        ranks = np.full(parts.shape, NO_MERGE, np.int64)  # of parts i and i + 1; the last stays without
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        out, alive = [()] * len(words), np.arange(len(words))
        while len(alive):
            at = ranks.argmin(1)
            rows = np.arange(len(alive))
            best = ranks[rows, at]
            if (done := best == NO_MERGE).any():
                for i, ids in zip(alive[done].tolist(), parts[done].tolist()):
                    out[i] = tuple(ids[:ids.index(NOTHING)] if ids[-1] == NOTHING else ids)
                going = ~done
                alive, parts, ranks, at, best = alive[going], parts[going], ranks[going], at[going], best[going]
                rows = rows[:len(alive)]
                if not len(alive):
                    break
            parts[rows, at] = self._merged[best]
            later = np.minimum(columns + (columns > at[:, None]), width - 1)  # close the gap behind the merged part
            parts = np.take_along_axis(parts, later, 1)
            parts[:, -1] = NOTHING
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), width - 1), 1)
            ranks[:, -1] = NO_MERGE
            ranks[rows, at] = self._ranks(parts[rows, at], parts[rows, np.minimum(at + 1, width - 1)])
            before = np.flatnonzero(at)
            ranks[before, at[before] - 1] = self._ranks(parts[before, at[before] - 1], parts[before, at[before]])
        return out

    def _merge_long(self, parts: list[int]) -> tuple[int, ...]:
        """The same merges in the same order, lowest rank and leftmost first, from a heap."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and (right := after[left]) < n and (merge := self._merges.get((parts[left], parts[right]))):
                heapq.heappush(heap, (merge[0], left, parts[left], parts[right], merge[1]))

        for left in range(n - 1):
            offer(left)
        while heap:
            _, left, a, b, merged = heapq.heappop(heap)
            right = after[left]
            if parts[left] != a or right >= n or parts[right] != b:
                continue  # one of the two parts has changed since
            parts[left], parts[right] = merged, NOTHING
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(left)
            offer(before[left])
        return tuple(p for p in parts if p != NOTHING)


def byte_alphabet() -> dict[str, int]:
    """Character -> byte of byte-level vocabularies: printable bytes stand for themselves, the rest follow from 256."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def encode_column(spark: SparkSession, tokenizer_json: str, text: Column) -> Column:
    """Struct of ``n_tokens``, ``ids`` and ``intact`` (whether they decode to the text) for each text."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf(ENCODED)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(vocabulary.value)
        for texts in batches:
            for some in chunks(texts):
                rows = [(len(ids), np.array(ids, np.int32), bpe.decode(ids) == text) for text, ids in zip(some, bpe.encode(some))]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids", "intact"])

    return encoded(text)


def round_trip_column(spark: SparkSession, tokenizer_json: str, text: Column) -> Column:
    """Struct of token count, digest of the ids and digest of the text decoded from them."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf(ROUND_TRIP)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(vocabulary.value)
        sha = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
        for texts in batches:
            rows = [(len(ids), sha(",".join(map(bpe.decimals.__getitem__, ids))), sha(bpe.decode(ids)))
                    for some in chunks(texts) for ids in bpe.encode(some)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``intact`` (whether the ids decode to the text) of every document.

    A null text counts as empty and has no tokens.  Repeated rows stay; other
    columns of ``docs`` are not read.
    """
    encoded = encode_column(docs.sparkSession, tokenizer_json, F.col("text"))
    return docs.select("doc_id", encoded.alias("_e")).select("doc_id", "_e.*")


def verify_round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document its token count and the digests of its ids and of the text they decode to.

    Rows are treated as in ``encode_documents``.
    """
    digests = round_trip_column(docs.sparkSession, tokenizer_json, F.col("text"))
    return docs.select("doc_id", digests.alias("_d")).select("doc_id", "_d.*")
