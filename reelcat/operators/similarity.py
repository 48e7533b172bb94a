"""Titles with the most similar casts (Jaccard similarity of credited people).

Candidate pairs come from people: two titles are candidates when they share a
person.  Pairing all titles of a prolific person would be quadratic in that
person's titles, so people are split by their number of titles:

* Through a person with at most ``hot_titles`` titles, all pairs of their
  titles are candidates (bounded work per person).
* Titles that share only prolific people are found through the groups of such
  people that they hold.  Among the titles of one group, the best partners
  sharing just that group are the smallest casts (ties by id), so a group with
  many titles offers its ``k + 1`` smallest and is split further by one more
  prolific person.  A group with at most ``hot_titles`` titles offers all pairs
  and is not split.

Two titles that share the prolific people S meet in S itself or, if a part of S
has few titles, in that part; no pair of the exact answer is missed.  Shared
counts of candidates are exact: people with few titles are counted while
pairing, prolific people by intersecting the two titles' (short) lists of them.

Titles carry their size and prolific people into every pair, so pairs are moved
once, to the task that counts and ranks a title's partners.  There are as many
such tasks as the pairs need, so that each holds a bounded number of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.session import checkpoint_dir

DEFAULT_K = 10
DEFAULT_HOT_TITLES = 100
# Rows of pairs that one task counts and ranks.
PAIRS_PER_TASK = 1_000_000

TITLE = ("tconst", "size", "hot")


def _pairs_within(titles: DataFrame, key: str) -> DataFrame:
    """All pairs ``a`` < ``b`` of titles with the same ``key``, once for each key they share; no key has many titles."""
    held = titles.groupBy(key).agg(F.collect_list(F.struct(*TITLE)).alias("titles")).where("size(titles) > 1")
    return held.select("titles", F.explode("titles").alias("a")).select("a", F.explode("titles").alias("b")).where("a.tconst < b.tconst")


def _prolific_pairs(titles: DataFrame, k: int, hot_titles: int) -> tuple[DataFrame, int]:
    """Pairs of titles through groups of prolific people, and how many at most; ``titles`` has ``tconst``, ``size`` and the sorted list ``hot``."""
    smallest = Window.partitionBy("group").orderBy("size", "tconst")
    pairs = []
    held = titles.withColumn("group", F.transform("hot", lambda person: F.array(person))).withColumn("group", F.explode("group"))
    most = held.count() * (k + 1)
    while True:
        best = held.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1).select("group", F.struct(*TITLE).alias("b"))
        pairs.append(held.select("group", F.struct(*TITLE).alias("a")).join(best, "group").where("a.tconst != b.tconst").select("a", "b"))
        more = F.filter("hot", lambda person: person > F.element_at("group", -1))
        split = held.select("tconst", "size", "hot", F.explode(F.transform(more, lambda person: F.concat("group", F.array(person)))).alias("group"))
        split = split.join(split.groupBy("group").agg(F.count(F.lit(1)).alias("titles")), "group").checkpoint()
        pairs.append(_pairs_within(split.where(F.col("titles") <= hot_titles), "group"))
        held = split.where(F.col("titles") > hot_titles).drop("titles")
        large = F.col("titles") > hot_titles
        rows = split.agg(F.count_if(large).alias("large"), F.sum(F.when(~large, F.col("titles") - 1)).alias("small")).first()
        most += rows.large * (k + 1) + (rows.small or 0) // 2
        if not rows.large:
            return reduce(DataFrame.union, pairs), most


def similar_titles_by_cast(credits: DataFrame, k: int = DEFAULT_K, hot_titles: int = DEFAULT_HOT_TITLES) -> DataFrame:
    """The ``k`` most similar other titles per title, or all that share a person if fewer, by Jaccard of distinct credited people."""
    checkpoint_dir(credits.sparkSession)
    casts = credits.select("tconst", "nconst").where("tconst is not null and nconst is not null").groupBy("tconst").agg(
        F.collect_set("nconst").alias("people")).checkpoint()
    cast = casts.select("tconst", F.explode("people").alias("nconst"))
    person_titles = cast.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles")).checkpoint()
    few_pairs = person_titles.where(F.col("titles") <= hot_titles).agg(F.sum(F.col("titles") * (F.col("titles") - 1) / 2)).first()[0] or 0
    # At most one person for every ``hot_titles`` credits.
    prolific = F.broadcast(person_titles.where(F.col("titles") > hot_titles).select("nconst", F.col("nconst").alias("prolific")))
    titles = cast.join(prolific, "nconst", "left").groupBy("tconst").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list("prolific")).alias("hot"),
        F.collect_list(F.when(F.col("prolific").isNull(), F.col("nconst"))).alias("few")).checkpoint()

    few = _pairs_within(titles.select("tconst", "size", "hot", F.explode("few").alias("nconst")), "nconst")
    many, many_pairs = _prolific_pairs(titles.where(F.size("hot") > 0).drop("few"), k, hot_titles)
    pairs = few.withColumn("few_shared", F.lit(1)).unionByName(many.withColumn("few_shared", F.lit(0))).select(
        F.col("a.tconst").alias("a"), F.col("b.tconst").alias("b"), "few_shared",
        F.size(F.array_intersect("a.hot", "b.hot")).alias("hot_shared"), (F.col("a.size") + F.col("b.size")).alias("sizes"))
    both_ways = F.array(F.struct(F.col("a").alias("tconst"), F.col("b").alias("similar_tconst")),
                        F.struct(F.col("b").alias("tconst"), F.col("a").alias("similar_tconst")))
    tasks = max(credits.sparkSession.sparkContext.defaultParallelism, int(2 * (few_pairs + many_pairs)) // PAIRS_PER_TASK + 1)
    shared = F.sum("few_shared") + F.max("hot_shared")
    scored = pairs.select(F.inline(both_ways), "few_shared", "hot_shared", "sizes").repartition(tasks, "tconst").groupBy(
        "tconst", "similar_tconst").agg(shared.alias("shared"), (shared / (F.max("sizes") - shared)).alias("jaccard"))
    rank = Window.partitionBy("tconst").orderBy(F.desc("jaccard"), "similar_tconst")
    return scored.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).select(
        "tconst", "rank", "similar_tconst", "shared", "jaccard")
