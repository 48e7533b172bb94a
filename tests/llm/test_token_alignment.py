"""Token alignment against whole-text encodings and a comparison of all byte ranges."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, takewhile

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelcat.llm import token_alignment
from reelcat.llm.bpe import PieceCache
from reelcat.llm.jobs import piece_vocabulary, tokenizer_text
from tests.llm.test_operators import DOCS, ODD_TEXTS, table, words

TEXTS = [*ODD_TEXTS, "a ", "\ta;\r\n b\r", "x▁y", "<s> <0x41> <|endoftext|>", "naïve  naïve\n\nnaïve", " ".join(words(1, 300))]


def expected_rows(aligner):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_proto=piece_vocabulary())
    found, count = [], Counter()
    for text in TEXTS:
        sides = []
        for ids, spelled in ((tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, aligner._a_bytes),
                             (pieces.encode(text or ""), aligner._b_bytes)):
            ends = [0, *accumulate(len(spelled[i]) for i in ids)]
            sides.append((ids, ends, b"".join(spelled[i] for i in ids)))
        (a, ends_a, bytes_a), (b, ends_b, bytes_b) = sides
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            found.append(None)
            continue
        links, first = [], 0
        for i, start, end in zip(a, ends_a, ends_a[1:]):
            while ends_b[first + 1] <= start:
                first += 1
            links += [(i, b[j]) for j in takewhile(lambda j: ends_b[j] < end, range(first, len(b)))]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = ";".join("|".join(",".join(str(i) for i, end in zip(ids, ends[1:]) if low < end <= high)
                                   for ids, ends in ((a, ends_a), (b, ends_b))) for low, high in zip(cuts, cuts[1:]))
        found.append((len(a), len(b), len(cuts) - 1, links, hashlib.sha256(groups.encode()).hexdigest()))
        count.update(set(links))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(highest.get(a, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(count[link] == highest[link[0]] for link in f[3]), sum(count[link] for link in f[3]), f[4]) for f in found]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20])  # with 20, most pairs are counted through a join
def test_alignment_equals_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rows = token_alignment.align_documents(table(spark, TEXTS), tokenizer_text(spark), piece_vocabulary()).collect()
    expected = expected_rows(token_alignment.Aligner(tokenizer_text(spark), piece_vocabulary()))
    assert [tuple(r)[1:] for r in sorted(rows, key=lambda r: r.doc_id)] == expected
    assert sum(e[0] > 0 for e in expected) > 8


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two", None, None, 0), (None, "one two", None, None, 0)], DOCS)
    rows = token_alignment.align_documents(docs, tokenizer_text(spark), piece_vocabulary()).collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in rows] == [(None, 2, 4)] * 2
    assert token_alignment.align_documents(docs.where("false"), tokenizer_text(spark), piece_vocabulary()).count() == 0


def test_few_pieces_stay_in_memory():
    known = PieceCache(lambda pieces: pieces)
    for at in range(0, 600_000, 20_000):
        known.learn(map(str, range(at, at + 20_000)))
        assert len(known) + len(known._older) <= 200_000
