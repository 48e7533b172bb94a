"""Sums behind the rating reports that can follow changed ratings without a new report.

Every group of a report (a person, region, genre or kind of title name) holds the sums
over its popular titles.  A title adds to its groups what its ``memberships`` say.  When
ratings change, only two kinds of titles move the sums: those whose own figures changed,
and those whose votes lie between the old and the new mean, as they become popular or
stop being so.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.operators import reports

GROUP = ["view_name", "item"]
SUMS = ["titles", "rows", "tenths", "votes"]


def memberships(tables: dict[str, DataFrame]) -> DataFrame:
    """Groups that each title counts in, with the number of rows it has there."""
    credits, akas, titles = tables["title_principals"], tables["title_akas"], tables["title_basics"]
    people = lambda categories: credits.where(F.col("category").isin(list(categories))).select(F.col("nconst").alias("item"), "tconst")
    title = F.col("titleId").alias("tconst")
    rows = {
        "actor_ratings": people(reports.ACTOR_CATEGORIES),
        "director_ratings": people(reports.DIRECTOR_CATEGORIES),
        "country_ratings": akas.where("region is not null").select(F.col("region").alias("item"), title),
        "original_title_ratings": akas.select(F.col("isOriginalTitle").cast("string").alias("item"), title),
        "genre_ratings": titles.select(F.explode("genres").alias("item"), "tconst"),
    }
    named = [df.select(F.lit(name).alias("view_name"), "item", "tconst") for name, df in rows.items()]
    return reduce(DataFrame.union, named).groupBy(*GROUP, "tconst").agg(F.count(F.lit(1)).alias("rows"))


def group_sums(members: DataFrame, ratings: DataFrame, *keys: str) -> DataFrame:
    """What ``ratings`` add to their groups, apart for each value of ``keys``; a rating with ``sign`` -1 takes its share away."""
    rows, sign = F.col("rows"), F.col("sign")
    return members.join(ratings, "tconst").groupBy(*GROUP, *keys).agg(
        F.sum(sign).alias("titles"), F.sum(sign * rows).alias("rows"),
        F.sum(sign * rows * (F.col("averageRating") * 10).cast("long")).alias("tenths"),
        F.sum(sign * rows * F.col("numVotes")).alias("votes"))


def moved_ratings(old: DataFrame, new: DataFrame, changed: DataFrame, old_mean: float, new_mean: float) -> DataFrame:
    """Ratings that leave (``sign`` -1) or join (1) the popular titles, or do both with other figures.

    ``old`` and ``new`` are all ratings before and after the change, ``changed`` the ids of
    those that differ.
    """
    signed = lambda df, sign: df.select("tconst", "averageRating", "numVotes", F.lit(sign).cast("long").alias("sign"))
    votes = F.col("numVotes")
    left = old.where(votes >= old_mean).join(changed, "tconst", "left_semi")
    joined = new.where(votes >= new_mean).join(changed, "tconst", "left_semi")
    between = old.where((votes >= min(old_mean, new_mean)) & (votes < max(old_mean, new_mean))).join(changed, "tconst", "left_anti")
    return signed(left, -1).union(signed(joined, 1)).union(signed(between, 1 if new_mean < old_mean else -1))


def add_sums(sums: DataFrame, more: DataFrame) -> DataFrame:
    """Both sums together, without groups that have no popular title left."""
    return sums.unionByName(more).groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS)).where("titles > 0")


def reports_from_sums(sums: DataFrame, ratings: DataFrame, mean: float, people: DataFrame, titles: DataFrame) -> dict[str, DataFrame]:
    """The six reports, with the columns that they have when computed from the tables."""
    rating = (F.col("tenths") / (F.col("rows") * 10.0)).alias("avg_rating")

    def groups(view: str, item: str, count: str, least: int = 1) -> DataFrame:
        return sums.where((F.col("view_name") == view) & (F.col("titles") >= least)).select(
            F.col("item").alias(item), F.col("titles").alias(count), rating, F.col("votes").alias("total_votes"))

    def person(view: str, least: int, name: str) -> DataFrame:
        return groups(view, "nconst", "num_movies", least).join(people, "nconst").select(
            "nconst", F.col("primaryName").alias(name), "num_movies", "avg_rating", "total_votes")

    best = ratings.where(F.col("movie") & (F.col("numVotes") >= mean)).orderBy(
        F.desc("averageRating"), F.desc("numVotes"), "tconst").limit(reports.TOP_MOVIES)
    original = groups("original_title_ratings", "isOriginalTitle", "num_titles")
    return {
        "actor_ratings": person("actor_ratings", reports.MIN_ACTOR_TITLES, "actor_name"),
        "director_ratings": person("director_ratings", reports.MIN_DIRECTOR_TITLES, "director_name"),
        "country_ratings": groups("country_ratings", "country", "num_titles"),
        "original_title_ratings": original.withColumn("isOriginalTitle", F.col("isOriginalTitle").cast("boolean")),
        "top_global_ratings": titles.join(best, "tconst").select(
            "tconst", "primaryTitle", "startYear", "genres", "averageRating", "numVotes"),
        "genre_ratings": groups("genre_ratings", "genre", "num_titles"),
    }
