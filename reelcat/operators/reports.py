"""The six rating reports over a cleaned catalogue snapshot.

*Popular* titles are ratings whose vote count reaches the mean vote count over
all ratings (every title type, inclusive, unrounded).  Five reports share one
shape, :func:`rating_summary`: join rows to popular titles, then per group
count distinct titles, average the rating over all joined rows (a title joined
twice weighs twice) and sum the votes.

The summary aggregates in two map-side-combinable steps, first per
(group, title) and then per group, so a group holding a large share of rows
never lands whole in one task before it is reduced.  The mean rating is the
sum of integer tenths divided once, which is exact up to the final division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTOR_CATEGORIES = ("actor", "actress")
DIRECTOR_CATEGORIES = ("director",)
MIN_ACTOR_TITLES = 5
MIN_DIRECTOR_TITLES = 3
TOP_MOVIES = 100
MOVIE_TYPE = "movie"

VIEW_NAMES = ("actor_ratings", "country_ratings", "director_ratings", "original_title_ratings",
              "top_global_ratings", "genre_ratings")

# Cleaned tables that each report is computed from.
VIEW_TABLES = {
    "actor_ratings": ("name_basics", "title_principals", "title_ratings"),
    "director_ratings": ("name_basics", "title_principals", "title_ratings"),
    "country_ratings": ("title_akas", "title_ratings"),
    "original_title_ratings": ("title_akas", "title_ratings"),
    "top_global_ratings": ("title_basics", "title_ratings"),
    "genre_ratings": ("title_basics", "title_ratings"),
    "title_overview": ("title_basics", "title_ratings", "title_principals", "name_basics", "title_akas", "title_episode"),
}

# Row order of each stored report.
VIEW_ORDER = {
    "actor_ratings": "avg_rating DESC, nconst",
    "country_ratings": "avg_rating DESC, country",
    "director_ratings": "avg_rating DESC, nconst",
    "original_title_ratings": "isOriginalTitle",
    "top_global_ratings": "averageRating DESC, numVotes DESC, tconst",
    "genre_ratings": "avg_rating DESC, genre",
}


def popular_titles(ratings: DataFrame) -> DataFrame:
    """Ratings whose numVotes is at least the mean numVotes of all ratings."""
    mean_votes = ratings.select(F.avg("numVotes")).scalar()
    return ratings.where(F.col("numVotes") >= mean_votes).select("tconst", "averageRating", "numVotes")


def rating_summary(rows: DataFrame, title_column: str, keys: list[str], popular: DataFrame,
                   count_name: str) -> DataFrame:
    """Per ``keys``: distinct popular titles, mean rating over joined rows, total votes."""
    joined = rows.select(*keys, F.col(title_column).alias("_tconst")).join(
        popular.withColumnRenamed("tconst", "_tconst"), "_tconst")
    per_title = joined.groupBy(*keys, "_tconst").agg(
        F.sum((F.col("averageRating") * 10).cast("long")).alias("_tenths"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("numVotes").cast("long")).alias("_votes"),
    )
    return per_title.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        (F.sum("_tenths") / (F.sum("_n") * 10.0)).alias("avg_rating"),
        F.sum("_votes").alias("total_votes"),
    )


def _people_ratings(people: DataFrame, credits: DataFrame, ratings: DataFrame, categories: tuple[str, ...],
                    min_titles: int, name_column: str) -> DataFrame:
    chosen = credits.where(F.col("category").isin(list(categories)))
    summary = rating_summary(chosen, "tconst", ["nconst"], popular_titles(ratings), "num_movies")
    kept = summary.where(F.col("num_movies") >= min_titles)
    named = kept.join(people.select("nconst", F.col("primaryName").alias(name_column)), "nconst")
    return named.select("nconst", name_column, "num_movies", "avg_rating", "total_votes")


def actor_ratings(people: DataFrame, credits: DataFrame, ratings: DataFrame,
                  categories: tuple[str, ...] = ACTOR_CATEGORIES, min_titles: int = MIN_ACTOR_TITLES) -> DataFrame:
    """People credited as actor or actress in at least ``min_titles`` popular titles, best first."""
    out = _people_ratings(people, credits, ratings, categories, min_titles, "actor_name")
    return out.orderBy(F.desc("avg_rating"), F.asc("nconst"))


def director_ratings(people: DataFrame, credits: DataFrame, ratings: DataFrame,
                     categories: tuple[str, ...] = DIRECTOR_CATEGORIES,
                     min_titles: int = MIN_DIRECTOR_TITLES) -> DataFrame:
    """People credited as director in at least ``min_titles`` popular titles, best first."""
    out = _people_ratings(people, credits, ratings, categories, min_titles, "director_name")
    return out.orderBy(F.desc("avg_rating"), F.asc("nconst"))


def country_ratings(akas: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each non-null alternate-title region rated by its popular titles, best first."""
    rows = akas.where(F.col("region").isNotNull()).select(F.col("region").alias("country"), "titleId")
    out = rating_summary(rows, "titleId", ["country"], popular_titles(ratings), "num_titles")
    return out.orderBy(F.desc("avg_rating"), F.asc("country"))


def original_title_ratings(akas: DataFrame, ratings: DataFrame) -> DataFrame:
    """Original-title rows against other alternate-title rows; at most two rows, unordered."""
    return rating_summary(akas.select("isOriginalTitle", "titleId"), "titleId", ["isOriginalTitle"],
                          popular_titles(ratings), "num_titles")


def top_global_ratings(titles: DataFrame, ratings: DataFrame, limit: int = TOP_MOVIES,
                       title_type: str = MOVIE_TYPE) -> DataFrame:
    """The ``limit`` best-rated popular titles of ``title_type``; ties by votes, then id."""
    movies = titles.where(F.col("titleType") == title_type).select("tconst", "primaryTitle", "startYear", "genres")
    joined = movies.join(popular_titles(ratings), "tconst")
    return (joined.orderBy(F.desc("averageRating"), F.desc("numVotes"), F.asc("tconst")).limit(limit)
            .select("tconst", "primaryTitle", "startYear", "genres", "averageRating", "numVotes"))


def genre_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each genre rated by its popular titles, a title counting in each of its genres."""
    rows = titles.select("tconst", F.explode("genres").alias("genre"))
    out = rating_summary(rows, "tconst", ["genre"], popular_titles(ratings), "num_titles")
    return out.orderBy(F.desc("avg_rating"), F.asc("genre"))


def all_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six reports over cleaned tables keyed by table name."""
    people, credits = tables["name_basics"], tables["title_principals"]
    ratings, akas, titles = tables["title_ratings"], tables["title_akas"], tables["title_basics"]
    return {
        "actor_ratings": actor_ratings(people, credits, ratings),
        "country_ratings": country_ratings(akas, ratings),
        "director_ratings": director_ratings(people, credits, ratings),
        "original_title_ratings": original_title_ratings(akas, ratings),
        "top_global_ratings": top_global_ratings(titles, ratings),
        "genre_ratings": genre_ratings(titles, ratings),
    }
