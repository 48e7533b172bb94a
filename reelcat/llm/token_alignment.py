"""Align the tokens that two vocabularies cut from the same text, and count which ids go together.

The first vocabulary (A) is a byte-level ``tokenizers`` file, the second (B) a
``sentencepiece`` model.  Both are applied to a space followed by the text, as B
puts a space in front by itself.  Byte offsets where tokens of both end cut the
text into groups; two tokens are linked where their bytes overlap.

Most groups are one token on each side with the same bytes.  An array from A's
ids to B's ids of the same bytes recognises these pairs, and each task counts
them in a vector as long as the vocabulary.  Only other pairs are shuffled.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelcat.llm.bpe import WHITE_SPACE, PieceCache, byte_alphabet, chunks
from reelcat.llm.scratch import Scratch

SPACE = "▁"  # stands for a space in B's pieces
BYTE = re.compile("<0x([0-9A-F]{2})>")
SHIFT = 20  # bits for an id of B in the code of a pair
# A pair is frequent if it makes up at least this part of all counts, so there are
# at most as many frequent pairs; these are broadcast, and no other pair is hot.
FREQUENT = 200_000
TOGETHER = 20_000  # new units aligned at once

COUNTED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
PAIRS = {"pairs": "array<long>", "pair_times": "array<int>"}
ALIGNED = COUNTED | {"same": "array<int>", "same_times": "array<int>"} | PAIRS
SCORED = COUNTED | {"n_best": "long", "count_sum": "long"} | PAIRS


class Aligner:
    """Tokens of both vocabularies for units of text, and how they overlap."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True  # their strings inside a text are plain text
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=piece_model)
        byte_of = byte_alphabet()
        ids = self._a.get_vocab(with_added_tokens=True)
        self._a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self._a_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the piece vocabulary has pieces that hold a space behind other characters")
        # A unit is white space and the word behind it.  Tokens of a unit do not depend on its neighbours, as no token
        # goes on behind the end of a word, except for B's pieces with other white space such as a carriage return.
        joined = "".join(sorted(set(re.findall(f"[{WHITE_SPACE}]", "".join(p for p in pieces if len(p) > 1)))))
        unit = f"[{WHITE_SPACE}]+[^{WHITE_SPACE}]*"
        self._unit = re.compile(f"{unit}(?:(?=[{joined}]){unit})*" if joined else unit)
        self._b_bytes = [bytes.fromhex(m[1]) if (m := BYTE.fullmatch(p)) else p.replace(SPACE, " ").encode() for p in pieces]
        of_bytes = {}
        for i, spelled in enumerate(self._b_bytes):
            if spelled not in of_bytes or BYTE.fullmatch(pieces[of_bytes[spelled]]):
                of_bytes[spelled] = i
        self.same = np.array([of_bytes.get(spelled, -1) for spelled in self._a_bytes], np.int64)
        self._a_length, self._b_length = (np.array(list(map(len, spelled))) for spelled in (self._a_bytes, self._b_bytes))
        # Ids as they are listed within and at the end of their side of a group.
        self._a_listed, self._b_listed = (np.array([[f"{i}{mark}" for i in range(n)] for mark in marks], object)
                                          for n, marks in ((len(self._a_bytes), ",|"), (len(pieces), ",;")))
        self._space = self._b.piece_to_id(SPACE)

    def align(self, texts: list[str], known: PieceCache) -> Iterator[tuple[str, bytes, int] | None]:
        """Per text its groups as text, its links as 64-bit codes and its number of A tokens.

        None for an empty text and for one that either vocabulary does not spell in full.
        ``known`` keeps what ``align_all`` has found for the units of earlier texts.
        """
        units = [self._unit.findall(" " + t) if t else [] for t in texts]
        known.learn(chain.from_iterable(units))
        for own in units:
            found = list(map(known.__getitem__, own))
            if not found or None in found:
                yield None
            else:
                groups, links, tokens = zip(*found)
                yield "".join(groups)[:-1], b"".join(links), sum(tokens)

    def align_all(self, units: list[str]) -> Iterator[tuple[str, bytes, int] | None]:
        for at in range(0, len(units), TOGETHER):
            yield from self.align_units(units[at:at + TOGETHER])

    def align_units(self, units: list[str]) -> list[tuple[str, bytes, int] | None]:
        """``align`` for units, whose tokens are laid out in one row and cut at all token ends together."""
        in_a = [e.ids for e in self._a.encode_batch_fast(units, add_special_tokens=False)]
        # B's own space takes the place of the one that a unit starts with, or stands alone before other white space.
        in_b = self._b.encode([u[1:] if u[0] == " " else u for u in units], num_threads=1)
        in_b = [[self._space] if u == " " else ids if u[0] == " " else ids[1:] for u, ids in zip(units, in_b)]
        spelled = [*map(str.encode, units)]
        unit_ends = np.cumsum([*map(len, spelled)])
        ends = []
        for ids, bytes_of, length in ((in_a, self._a_bytes, self._a_length), (in_b, self._b_bytes, self._b_length)):
            own = np.fromiter(chain.from_iterable(ids), np.int64)
            ends.append((own, np.cumsum(length[own])))
            upto = np.append(0, ends[-1][1])[np.cumsum([*map(len, ids)])]
            if not np.array_equal(upto, unit_ends) or b"".join(map(bytes_of.__getitem__, own.tolist())) != b"".join(spelled):
                return self._align_intact(units, spelled, in_a, in_b)
        (a, end_a), (b, end_b) = ends
        ends = np.union1d(end_a, end_b)  # each stretch between two ends is the overlap of one link
        links = (a[np.searchsorted(end_a, ends)] << SHIFT | b[np.searchsorted(end_b, ends)]).tobytes()
        last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)  # of their groups
        group_a, group_b = (np.cumsum(last) - last for last in (last_a, last_b))
        listed = np.empty(len(a) + len(b), object)  # a group's tokens of A, then those of B
        listed[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]] = self._a_listed[last_a.astype(int), a]
        listed[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[group_b]] = self._b_listed[last_b.astype(int), b]
        listed = listed.tolist()
        to_link = np.searchsorted(ends, unit_ends, "right").tolist()
        found, link, token = [], 0, 0
        for own_a, own_b, to in zip(in_a, in_b, to_link):
            upto = token + len(own_a) + len(own_b)
            found.append(("".join(listed[token:upto]), links[8 * link:8 * to], len(own_a)))
            link, token = to, upto
        return found

    def _align_intact(self, units: list[str], spelled: list[bytes], in_a: list[list[int]], in_b: list[list[int]]) -> list:
        """Align the units that both vocabularies spell in full; None for the others."""
        intact = [b"".join(map(self._a_bytes.__getitem__, a)) == s == b"".join(map(self._b_bytes.__getitem__, b))
                  for s, a, b in zip(spelled, in_a, in_b)]
        found = iter(self.align_units([u for u, whole in zip(units, intact) if whole]) if any(intact) else ())
        return [next(found) if whole else None for whole in intact]


def _lists(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """A list for each of ``n`` rows, given flat values and the ascending rows they belong to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a column of lists, and the row of each."""
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _align_rows(some: list[str], aligner: Aligner, known: PieceCache) -> list[pa.Array]:
    found = [f or ("", b"", 0) for f in aligner.align(some, known)]
    n_links = np.array([len(links) // 8 for _, links, _ in found])
    n_a = np.array([tokens for *_, tokens in found])
    n_groups = np.array([groups.count(";") + 1 if groups else 0 for groups, *_ in found])
    n_b = n_links + n_groups - n_a  # a group of p and q tokens has p + q - 1 links
    digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups, *_ in found]
    links = np.frombuffer(b"".join(links for _, links, _ in found), np.int64)
    row_and_link, times = np.unique(np.repeat(np.arange(len(some)), n_links) << 2 * SHIFT | links, return_counts=True)
    rows, links = row_and_link >> 2 * SHIFT, row_and_link & (1 << 2 * SHIFT) - 1
    same = aligner.same[links >> SHIFT] == links & (1 << SHIFT) - 1
    return [*(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)), pa.array(digests, pa.string()),
            _lists(links[same] >> SHIFT, rows[same], len(some), pa.int32()), _lists(times[same], rows[same], len(some), pa.int32()),
            _lists(links[~same], rows[~same], len(some), pa.int64()), _lists(times[~same], rows[~same], len(some), pa.int32())]


def _count_same(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows hold each id of A linked to the B id of the same bytes."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(batch["same"].flatten().to_numpy(), minlength=len(total))
        own[:len(total)] += total
        total = own
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], ["a", "n"])


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Token groups and links of every document, rated by how common its links are in all documents.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links;
    ``groups_sha256`` is the digest of the groups.  The count of a pair of ids is the
    number of rows that hold it linked: ``count_sum`` adds it up over the links, and
    ``n_best`` counts links whose count is the highest of their A id.

    A text that is null, empty or not spelled in full by both vocabularies has zeros
    and an empty digest.  Repeated rows stay and count each; ``doc_id`` may be null or
    repeated; other columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-alignment")
    shared = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    keys = {"row": "long", "doc_id": docs.schema["doc_id"].dataType.simpleString()}
    schema = lambda columns: ", ".join(f"{name} {kind}" for name, kind in (keys | columns).items())

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would keep memory of its own
        aligner = Aligner(*shared.value)
        known = PieceCache(aligner.align_all)
        gc.disable()  # the many known units hold no cycles, and looking for some takes a fifth of the time
        try:
            for batch in batches:
                at = 0
                for some in chunks(batch["text"].to_pylist()):
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(at, len(some)).columns[:2], *_align_rows(some, aligner, known)], ["row", "doc_id", *ALIGNED])
                    at += len(some)
        finally:
            gc.enable()

    rows = scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        aligned, schema(ALIGNED)), "rows")
    counts = scratch.save(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "counts")

    # As long as A's vocabulary at most.
    same = rows.select("same").mapInArrow(_count_same, "a int, n long").groupBy("a").agg(F.sum("n").alias("n")).toPandas()
    others = counts.groupBy(F.shiftright("pair", SHIFT).alias("a")).agg(F.max("n").alias("n")).toPandas()
    n_same = np.zeros(max([*same["a"], *others["a"], 0]) + 1, np.int64)
    n_same[same["a"]] = same["n"]
    most = n_same.copy()
    most[others["a"]] = np.maximum(most[others["a"]], others["n"])

    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * FREQUENT >= total
    frequent = counts.where(common).orderBy("pair").toPandas()
    known = spark.sparkContext.broadcast((n_same, most, frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_same, most, pairs, n_pairs = known.value
        for batch in batches:
            (ids, at), (ids_times, _) = _flat(batch["same"]), _flat(batch["same_times"])
            (own, own_at), (own_times, _) = _flat(batch["pairs"]), _flat(batch["pair_times"])
            place = np.searchsorted(pairs, own)
            hit = np.append(pairs, -1)[place] == own
            count = np.concatenate([n_same[ids], n_pairs[place[hit]]])
            best = count == most[np.concatenate([ids, own[hit] >> SHIFT])]
            times, at = np.concatenate([ids_times, own_times[hit]]).astype(np.int64), np.concatenate([at, own_at[hit]])
            n_best, count_sum = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            np.add.at(n_best, at, times * best)
            np.add.at(count_sum, at, times * count)
            rest = [_lists(values[~hit], own_at[~hit], len(batch), kind) for values, kind in ((own, pa.int64()), (own_times, pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], pa.array(n_best), pa.array(count_sum), *rest],
                                             ["row", "doc_id", *SCORED])

    partly = scratch.save(rows.mapInArrow(scored, schema(SCORED)), "scored")
    scratch.drop("rows")
    highest = spark.createDataFrame([(int(a), int(n)) for a, n in enumerate(most) if n], "a long, most long")
    rare = counts.where(~common).join(F.broadcast(highest), F.shiftright("pair", SHIFT) == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    rest = partly.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.pair_times").alias("times")).join(rare, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    plus = lambda known, more: (F.col(known) + F.coalesce(more, F.lit(0))).alias(known)
    return partly.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256")
