"""Near-duplicate embeddings of the same label.

Vectors are compared in tiles as 8-bit integers.  Each vector's rounding error is
known, which bounds the error of a product; only pairs that the bound leaves open
are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.components import TileLinks, connected_components, tile_keys
from reelcat.llm.scratch import Scratch

LEAST_COSINE = 0.93
BLOCK = 2048  # vectors of a label that are compared together
STRIP = 256
FOUND = "vec_id long, n_links long, other long"


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values of unit vectors, what one step stands for, the rounded vectors' lengths and the errors' lengths."""
    step = np.abs(units).max(1, keepdims=True) / 127
    steps = np.rint(units / step).astype(np.int8)
    rounded = steps * step
    return steps, step[:, 0], np.linalg.norm(rounded, axis=1), np.linalg.norm(units - rounded, axis=1)


def link_tile(ids: np.ndarray, units: np.ndarray, blocks: np.ndarray, least: float) -> TileLinks:
    """Links of one tile: between its two blocks or, if there is but one, within it."""
    steps, step, length, error = quantise(units)
    # Sums of products of 8-bit values are exact in this type.
    exact = steps.astype(np.float32 if 127 * 127 * units.shape[1] < 2 ** 24 else np.float64)
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    within = blocks.min() == blocks.max()
    links = TileLinks(len(ids))
    for at in range(0, len(left), STRIP):
        rows = left[at:at + STRIP]
        near = exact[rows] @ exact[right].T * (step[rows, None] * step[right])
        slack = error[rows, None] * (length[right] + error[right]) + length[rows, None] * error[right] + 1e-5
        linked = near - slack >= least
        open_rows, open_columns = np.nonzero(~linked & (near + slack >= least))
        for part in range(0, len(open_rows), 50_000):
            a, b = open_rows[part:part + 50_000], open_columns[part:part + 50_000]
            linked[a, b] = np.einsum("ij,ij->i", units[rows[a]], units[right[b]]) >= least
        if within:
            linked[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
        links.counts[rows] += linked.sum(1)
        if not within:
            links.counts[right] += linked.sum(0)
        for i in np.flatnonzero(linked.any(1)):
            links.add(rows[i], right[linked[i]])
    return links


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors of equal label whose cosine is ``least`` or more.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest ``vec_id`` reachable by
    links) and ``kept`` (true for that one).  Vectors that are null, empty, zero
    or hold null or non-finite components, and rows without a label or ``vec_id``,
    link with nothing.  Vectors of different length are not compared.  Rows that
    repeat a ``vec_id`` share one group and the sum of their links.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    as_double = F.col("embedding").cast("array<double>")
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(as_double)).select(
        "vec_id", "label", as_double.alias("vector"), F.size("embedding").alias("width"))
    valid = valid.where(F.exists("vector", lambda x: x != 0))
    sizes = valid.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    tiled = valid.join(sizes, ["label", "width"]).withColumn("block", block).withColumn(
        "tile", F.explode(tile_keys(F.col("block"), F.col("blocks"))))

    def linked(tile: pd.DataFrame) -> pd.DataFrame:
        ids, blocks = tile["vec_id"].to_numpy(), tile["block"].to_numpy()
        units = np.stack(tile["vector"])
        units = units / np.abs(units).max(1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        if blocks.min() == blocks.max() and tile["tile"].iloc[0]["low"] != tile["tile"].iloc[0]["high"]:
            return pd.DataFrame({"vec_id": [], "n_links": [], "other": []})  # the tile's other block is empty
        links = link_tile(ids, units, blocks, least)
        other = ids.copy()
        members, firsts = links.edges()
        other[members] = ids[firsts]
        some = (links.counts > 0) | (other != ids)
        return pd.DataFrame({"vec_id": ids[some], "n_links": links.counts[some], "other": other[some]})

    found = scratch.save(tiled.groupBy("label", "width", "tile").applyInPandas(linked, FOUND), "found")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    own = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"))
