"""Exact nearest vectors by inner product, dimension block by dimension block.

Candidates lie in columns.  After each block of dimensions the length of what is
left of query and candidate bounds the rest of their product; candidates that
cannot reach the k best any more are removed before the next block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.near_vectors import usable

QUERIES = 4096  # and candidates that one task compares
CANDIDATES = 16384
DIMENSIONS = 16
FOUND = "query_id long, vec_id long, score long"


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query position, candidate position, score) of each query's k best among ``vectors``, itself left out."""
    order = np.argsort(ids, kind="stable")
    columns = np.ascontiguousarray(vectors[order].T)  # one row for each dimension
    ids = ids[order]
    cuts = list(range(0, len(columns), DIMENSIONS)) or [0]
    # rest[i]: length of each candidate from the end of block i on
    rest = [np.sqrt((columns[c + DIMENSIONS:].astype(np.float64) ** 2).sum(0)) for c in cuts]
    found = []
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != own)
        score = np.zeros(len(alive), columns.dtype)
        whole = len(alive) == len(ids)
        for i, cut in enumerate(cuts):
            part = columns[cut:cut + DIMENSIONS]
            score = score + query[cut:cut + DIMENSIONS] @ (part if whole else part[:, alive])
            if len(alive) > k and i < len(cuts) - 1:
                slack = rest[i][alive] * np.linalg.norm(query[cut + DIMENSIONS:].astype(np.float64)) * (1 + 1e-9) + 1e-6
                reached = np.partition(score - slack, -k)[-k]
                staying = score + slack >= reached
                if not staying.all():
                    alive, score, whole = alive[staying], score[staying], False
        best = np.argsort(-score, kind="stable")[:k]  # equal scores stay in the order of ids
        found.append((q, order[alive[best]], score[best]))
    return found


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Components x become floor(scale * x).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query with
    fewer than ``k`` others lists them all.  Rows whose ``vec_id`` is null or whose
    vector is null or holds null or non-finite components take no part; vectors
    are compared with those of their own length.  Of rows that repeat a ``vec_id``
    none is compared with another.  Other columns are not read.
    """
    as_double = F.col("embedding").cast("array<double>")
    whole = F.transform(as_double, lambda x: F.floor(x * scale))
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(as_double)).select(
        "vec_id", whole.alias("vector"), F.size("embedding").alias("width"), is_query.alias("asks"))
    total, asking = valid.agg(F.count("*"), F.count_if("asks")).first()
    across, down = total // CANDIDATES + 1, asking // QUERIES + 1
    key = F.xxhash64("vec_id")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = valid.select("vec_id", "vector", "width", F.pmod(key, F.lit(across)).cast("int").alias("column")).withColumn("row", each(down))
    queries = valid.where("asks").select("vec_id", "vector", "width", F.pmod(key, F.lit(down)).cast("int").alias("row")).withColumn("column", each(across))

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        asked, stored = np.stack(queries["vector"]), np.stack(candidates["vector"])
        most = float(np.abs(asked).max(initial=0)) * float(np.abs(stored).max(initial=0)) * max(1, asked.shape[1])
        if most < 2 ** 53:  # exact in double precision, which is faster
            asked, stored = asked.astype(np.float64), stored.astype(np.float64)
        query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        found = search_block(asked, query_ids, stored, ids, k)
        return pd.DataFrame({"query_id": np.repeat(query_ids, [len(at) for _, at, _ in found]),
                             "vec_id": np.concatenate([ids[at] for _, at, _ in found]),
                             "score": np.concatenate([score for *_, score in found]).astype(np.int64)})

    tile = ["width", "row", "column"]
    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInPandas(best, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
