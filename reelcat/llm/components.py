"""Links between rows: counting them tile by tile and joining them into groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.scratch import Scratch


class TileLinks:
    """Links among the members of one tile: a count for each and edges that span its groups."""

    def __init__(self, members: int):
        self.counts = np.zeros(members, np.int64)
        self._group = np.arange(members)

    def add(self, member: int, others: np.ndarray) -> None:
        """Join one member's group with those of others."""
        groups = self._group[others]
        own = self._group[member]
        if (groups != own).any():
            joined = np.unique(np.append(groups, own))
            self._group[np.isin(self._group, joined)] = joined[0]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each member that isn't its group's first, with that first member."""
        members = np.flatnonzero(self._group != np.arange(len(self._group)))
        return members, self._group[members]


def tile_keys(block: Column, blocks: Column) -> Column:
    """The tiles that a row of ``block`` belongs to, so that any two blocks meet in exactly one tile."""
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its group's smallest node, for every node of edges ``a``-``b``.

    Each round points every node at its smallest neighbour, follows the pointers
    to their end and repeats on the groups' remaining edges.  A round at least
    halves the groups that still have edges, so the rounds grow with the
    logarithm of the longest chain.
    """
    scratch = Scratch(edges.sparkSession, "components")
    links = scratch.save(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    labels, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = scratch.save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("root")), f"roots-{turn}-0")
        jump = 0
        while True:  # pointers always lead to smaller nodes, so they end
            via = roots.select(F.col("node").alias("_via"), F.col("root").alias("_next"))
            followed = scratch.save(roots.join(via, F.col("root") == F.col("_via")).select(
                "node", F.col("_next").alias("root"), (F.col("root") != F.col("_next")).alias("moved")), f"roots-{turn}-{jump + 1}")
            scratch.drop(f"roots-{turn}-{jump}")
            jump, roots = jump + 1, followed.drop("moved")
            if followed.where("moved").isEmpty():
                break
        root_of = lambda name: roots.select(F.col("node").alias(f"_{name}"), F.col("root").alias(f"{name}_root"))
        rest = links.join(root_of("a"), F.col("a") == F.col("_a")).join(root_of("b"), F.col("b") == F.col("_b"))
        links = scratch.save(rest.where("a_root <> b_root").select(
            F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b")).distinct(), f"links-{turn}")
        if labels is None:
            labels = roots
        else:
            newer = roots.select(F.col("node").alias("_old"), F.col("root").alias("_root"))
            labels = labels.join(newer, F.col("root") == F.col("_old"), "left").select(
                "node", F.coalesce("_root", "root").alias("root"))
        labels = scratch.save(labels, f"labels-{turn}")
        scratch.drop(f"roots-{turn}-{jump}", f"links-{turn - 1}", f"labels-{turn - 1}")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    scratch.drop(f"links-{turn}")
    return labels.select("node", F.col("root").alias("component"))
