"""Join documents whose sets of five-word shingles are nearly equal.

Documents with the same shingles count as one class, so copies are never paired.
MinHash bands name candidates, which are gathered into clusters and compared in
tiles.  A pair's MinHash values are read a few at a time: once the probability that
the pair reaches the threshold is negligible it is dropped, and every pair left is
verified on the shingles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from reelcat.llm.components import TileLinks, connected_components, tile_keys
from reelcat.llm.scratch import Scratch

WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 30, 5  # a pair at the threshold shares a band but for 7 in a million
NEGLIGIBLE = 1e-6  # probability at which a candidate is dropped
STEP = 15  # MinHash values read at a time
BLOCK = 1024  # documents of a cluster that are compared together
CACHED_WORDS = 500_000

MULTIPLIERS, SHIFTS = np.random.default_rng(11).integers(1, 2 ** 63, (2, BANDS * ROWS), dtype=np.uint64)
MULTIPLIERS |= np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)

SIGNED = "doc_id long, key long, digest string, bands array<long>"
FOUND = "node long, n_links long, other long"


class Shingler:
    """Shingle hashes of texts; words are told apart without their case."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def shingles(self, text: str) -> np.ndarray:
        """Sorted distinct hashes; a text of fewer words has one shingle, one without words none."""
        words = text.lower().split()
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        for word in set(words).difference(self._known):
            self._known[word] = xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self._known.__getitem__, words), np.uint64, len(words))
        count = max(1, len(words) - WORDS + 1)
        total = np.zeros(count if words else 0, np.uint64)
        for i in range(min(WORDS, len(words))):
            total = (total ^ total >> np.uint64(31)) * MIX + hashes[i:i + count]
        return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set, 32 bits each."""
    least = np.full(BANDS * ROWS, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at:at + 512, None] * MULTIPLIERS + SHIFTS).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingler.shingles(text or "")
            if len(shingles):
                bands = signature(shingles).reshape(BANDS, ROWS)
                rows.append((doc_id, xxh3_128_hexdigest(shingles.tobytes()),
                             [xxh3_64_intdigest(b.tobytes()) >> 1 for b in bands]))
            else:
                rows.append((doc_id, None, None))
        yield pd.DataFrame({"doc_id": pd.array([r[0] for r in rows], "Int64"), "key": batch["key"], "digest": [r[1] for r in rows],
                            "bands": [r[2] for r in rows]})


def least_matches(least: float) -> list[int]:
    """By number of values read, the equal ones below which a pair has a negligible chance to reach ``least``.

    With all similarities equally likely before, the chance after m of n equal
    values is that of at most m successes in n + 1 trials at ``least``.
    """
    needed = [0]
    for n in range(1, BANDS * ROWS + 1):
        chance, m = 0.0, -1
        while chance < NEGLIGIBLE:
            m += 1
            chance += math.comb(n + 1, m) * least ** m * (1 - least) ** (n + 1 - m)
        needed.append(m)
    return needed


def candidates(left: np.ndarray, right: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures that may reach the threshold, read step by step."""
    equal = np.zeros((len(left), len(right)), np.uint8)
    for column in range(STEP):
        equal += left[:, column, None] == right[:, column]
    a, b = np.nonzero(equal >= needed[STEP])
    matches = equal[a, b].astype(np.int16)
    for at in range(STEP, left.shape[1], STEP):
        for column in range(at, at + STEP):
            matches += left[a, column] == right[b, column]
        staying = matches >= needed[at + STEP]
        a, b, matches = a[staying], b[staying], matches[staying]
    return a, b


def link_cluster(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> TileLinks:
    """Links between the documents numbered ``left`` and ``right``, or among them if both are the same."""
    links = TileLinks(len(sets))
    signatures = np.stack([signature(s) for s in sets])
    within = left is right
    a, b = candidates(signatures[left], signatures[right], least_matches(least))
    if within:
        a, b = a[a < b], b[a < b]
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    lengths = np.array([len(s) for s in sets])
    ends = np.cumsum(lengths)
    numbered = [flat[end - n:end] for end, n in zip(ends, lengths)]
    present = np.zeros(flat.max() + 1, np.uint8)
    cuts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))[:len(a)]
    for start, end in zip(cuts, np.append(cuts[1:], len(a))):
        one, others = left[a[start]], right[b[start:end]]
        present[numbered[one]] = 1
        starts = np.cumsum(lengths[others]) - lengths[others]
        shared = np.add.reduceat(present[np.concatenate([numbered[o] for o in others])], starts, dtype=np.int64)
        present[numbered[one]] = 0
        linked = others[shared >= least * (lengths[one] + lengths[others] - shared) - 1e-9]
        if len(linked):
            links.counts[one] += copies[linked].sum()
            links.counts[linked] += copies[one]
            links.add(one, linked)
    return links


def link_tile(tile: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of one tile's documents with those of the same cluster."""
    shingler, out = Shingler(), []
    for _, rows in tile.drop_duplicates("node").groupby("cluster"):
        sets = [shingler.shingles(t or "") for t in rows["text"]]
        own = np.array([len(s) > 0 and xxh3_128_hexdigest(s.tobytes()) == d for s, d in zip(sets, rows["digest"])], bool)
        rows, sets = rows[own], [s for s, o in zip(sets, own) if o]
        blocks = rows["block"].to_numpy()
        low, high = tile["low"].iloc[0], tile["high"].iloc[0]
        left = np.flatnonzero(blocks == low)
        right = left if low == high else np.flatnonzero(blocks == high)
        if not len(left) or not len(right):
            continue
        links = link_cluster(sets, rows["copies"].to_numpy(), left, right, least)
        nodes = rows["node"].to_numpy()
        other = nodes.copy()
        members, firsts = links.edges()
        other[members] = nodes[firsts]
        some = links.counts > 0
        out.append(pd.DataFrame({"node": nodes[some], "n_links": links.counts[some], "other": other[some]}))
    return pd.concat(out) if out else pd.DataFrame({"node": [], "n_links": [], "other": []})


def row_key() -> Column:
    """Tells rows apart by id and text, as ids may be null or shared by different texts."""
    return F.xxhash64("doc_id", "text").alias("key")


def _join_rows(docs: DataFrame, least: float) -> DataFrame:
    """``join_similar`` with the ``key`` of every row."""
    scratch = Scratch(docs.sparkSession, "similar-texts")
    signed = docs.select("doc_id", "text", row_key()).mapInPandas(_sign, SIGNED)
    signed = scratch.save(signed.withColumn("row", F.monotonically_increasing_id()), "signed")
    classes = scratch.save(signed.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "key")).alias("first"), F.count("*").alias("copies")).select(
        "digest", "copies", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("node"),
        F.col("first.key").alias("first_key")), "classes")

    banded = signed.join(classes.select("node"), F.col("row") == F.col("node")).select(
        "node", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where(
        "hub < last").drop("last")
    near = banded.join(buckets, ["band", "value"]).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(near).withColumnRenamed("component", "cluster")

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    clustered = clusters.join(sizes, "cluster").join(classes, "node")
    bins = clusters.count() // BLOCK + 1  # small clusters share a tile
    placed = clustered.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).select(
        "node", "cluster", "copies", "digest", "first_key", "block", F.explode(tile_keys(F.col("block"), F.col("blocks"))).alias("tile"),
        F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("place"))
    texts = docs.select("text", row_key()).join(placed.hint("shuffle_hash"), F.col("key") == F.col("first_key")).select(
        "place", "tile.low", "tile.high", "node", "cluster", "copies", "digest", "block", "text")
    found = scratch.save(texts.groupBy("place", "low", "high").applyInPandas(lambda tile: link_tile(tile, least), FOUND), "found")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("links"))
    joined = classes.join(counts, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = joined.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("_f")).select(
        "component", F.col("_f.first_id").alias("class_id"), F.col("_f.node").alias("kept_row"))
    of_class = joined.join(first, "component").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "class_id", "kept_row")
    alone = F.col("kept_row").isNull()
    return signed.drop("bands").join(of_class, "digest", "left").select(
        "key", "doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        (alone | (F.col("row") == F.col("kept_row"))).alias("kept"))


def join_similar(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Documents that share ``least`` or more of their shingles with others.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_links`` (other rows
    whose Jaccard similarity is ``least`` or more), ``class_id`` (smallest
    ``doc_id`` reachable by such links, itself included) and ``kept`` (true for one
    row of each class).  A text that is null or has no words links with nothing;
    one of fewer than five words has them all as its one shingle.  Repeated rows
    are copies of each other.  Other columns are not read.
    """
    return _join_rows(docs, least).drop("key")


def keep_one_of_each(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` without the rows that are similar to a kept one; columns stay as they are."""
    kept = _join_rows(docs, least).where("kept").groupBy(F.col("key").alias("kept_key")).agg(F.count("*").alias("rows"))
    same = Window.partitionBy("key").orderBy("key")
    numbered = docs.select(F.struct("*").alias("document"), row_key().alias("key")).withColumn("number", F.row_number().over(same))
    return numbered.join(kept.hint("shuffle_hash"), (F.col("key") == F.col("kept_key")) & (F.col("number") <= F.col("rows"))).select(
        "document.*")
