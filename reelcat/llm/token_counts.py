"""Token counts without token ids: a table of frequent words first, the worker's own cache next.

Every vocabulary entry that stands for a whole word was put there because it is
frequent, so the vocabulary itself gives the table of frequent words.  Its size
is bounded by the vocabulary; no word is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelcat.llm.bpe import PIECE, ByteBpe, PieceCache, chunks

COUNTED = "n_bytes long, n_tokens long"


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Piece of text -> number of its tokens, for all pieces that the vocabulary spells out."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    spelled = (tokenizer.decode([i]) for i in tokenizer.get_vocab(with_added_tokens=False).values())
    words = sorted({w for w in spelled if "�" not in w and PIECE.fullmatch(w)})
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


class TokenCounter:
    """Counts the tokens of texts from the known lengths of their pieces."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        self._bpe = ByteBpe(tokenizer_json)
        self._frequent = frequent
        self._missed = PieceCache(lambda pieces: map(len, self._bpe.encode_pieces(pieces)))

    def count(self, texts: list[str]) -> list[int]:
        known, missed = [], []
        for text in texts:
            pieces = self._bpe.pieces(text)
            lengths = list(map(self._frequent.get, pieces))
            known.append(sum(filter(None, lengths)))
            missed.append([p for p, n in zip(pieces, lengths) if n is None])
        self._missed.learn(chain.from_iterable(missed))
        return [n + sum(map(self._missed.__getitem__, pieces)) for n, pieces in zip(known, missed)]


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    A null text counts as empty.  Repeated rows stay; other columns of ``docs``
    are not read.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((tokenizer_json, frequent_lengths(tokenizer_json)))

    @F.pandas_udf(COUNTED)
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(*shared.value)
        for texts in batches:
            yield pd.DataFrame([row for some in chunks(texts)
                                for row in zip((len(t.encode("utf-8")) for t in some), counter.count(some))],
                               columns=["n_bytes", "n_tokens"])

    return docs.select("doc_id", counted("text").alias("_c")).select("doc_id", "_c.*")
