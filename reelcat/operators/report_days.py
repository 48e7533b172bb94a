"""The six rating reports as they stood on every day of the ratings feed.

Nothing is computed once per day.  A title's figures hold from one day to another; within
that period the title is popular on the days whose mean vote count it reaches.  Only the
days on which it becomes popular or stops being so reach the groups of the reports, as
additions and removals that a running sum turns into each day's figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators import reports
from reelcat.operators.feed import figures_by_day
from reelcat.operators.report_upkeep import GROUP, SUMS, group_sums, memberships

FEWEST_TITLES = {"actor_ratings": reports.MIN_ACTOR_TITLES, "director_ratings": reports.MIN_DIRECTOR_TITLES}


def feed_days(feed: DataFrame) -> DataFrame:
    """Every ``day`` of the feed, numbered from 1 as ``number``; a row for each calendar day at most."""
    days = feed.select(F.col("snapshot_date").alias("day")).where("day is not null").distinct()
    return days.withColumn("number", F.row_number().over(Window.orderBy("day")))


def rating_periods(feed: DataFrame, days: DataFrame, ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Figures of each title of ``titles`` and the numbers of the days they hold: from ``since`` to before ``until``.

    Figures of ``ratings`` hold until the feed has a usable row of the title.
    """
    fed = figures_by_day(feed).join(days, F.col("snapshot_date") == F.col("day")).select("tconst", "averageRating", "numVotes", "number")
    known = ratings.where("averageRating is not null and numVotes is not null").select("tconst", "averageRating", "numVotes", F.lit(0).alias("number"))
    following = F.lead("number").over(Window.partitionBy("tconst").orderBy("number"))
    after_last = days.select(F.max("number") + 1).scalar()
    return fed.unionByName(known).join(titles.select("tconst"), "tconst", "left_semi").select(
        "tconst", "averageRating", "numVotes", F.greatest("number", F.lit(1)).alias("since"),
        F.coalesce(following, after_last).alias("until")).where("since < until")


def daily_means(periods: DataFrame, days: DataFrame) -> DataFrame:
    """One row with ``means``: the mean vote count of all rated titles on each day, in order of the days."""
    change = lambda day, sign: periods.select(F.col(day).alias("number"), (sign * F.col("numVotes").cast("long")).alias("votes"),
                                              F.lit(sign).cast("long").alias("titles"))
    none = days.select("number", F.lit(0).cast("long").alias("votes"), F.lit(0).cast("long").alias("titles"))
    changes = change("since", 1).union(change("until", -1)).union(none).groupBy("number").agg(
        F.sum("votes").alias("votes"), F.sum("titles").alias("titles"))
    so_far = Window.orderBy("number")
    means = changes.select("number", F.try_divide(F.sum("votes").over(so_far), F.sum("titles").over(so_far)).alias("mean"))
    return means.select(F.transform(F.array_sort(F.collect_list(F.struct("number", "mean"))), lambda day: day["mean"]).alias("means"))


def popular_changes(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Figures of a title with the ``number`` of a day on which they start (``sign`` 1) or cease (-1) to be popular."""
    own = periods.withColumn("means", F.slice(daily_means(periods, days).scalar(), F.col("since"), F.col("until") - F.col("since")))
    popular = lambda at: F.coalesce((F.get("means", at) <= F.col("numVotes")).cast("long"), F.lit(0).cast("long"))
    changes = F.transform(F.sequence(F.lit(0), F.size("means")), lambda at: F.struct(
        (F.col("since") + at).alias("number"), (popular(at) - popular(at - 1)).alias("sign")))
    return own.select("tconst", "averageRating", "numVotes", F.inline(F.filter(changes, lambda change: change["sign"] != 0)))


def _best_movies(changes: DataFrame, titles: DataFrame, last: DataFrame) -> DataFrame:
    """The best popular movies of each day; each task keeps only its own best before they are compared."""
    movies = changes.join(titles.where(F.col("titleType") == reports.MOVIE_TYPE).select("tconst"), "tconst", "left_semi")
    # A title's changes alternate between start and end.
    end = F.lead("number").over(Window.partitionBy("tconst").orderBy("number", "sign"))
    spans = movies.withColumn("end", F.coalesce(end, last.scalar() + 1)).where("sign = 1 and number < end")
    listed = spans.select("tconst", "averageRating", "numVotes", F.explode(F.sequence("number", F.col("end") - 1)).alias("number"))
    best = Window.partitionBy("number").orderBy(F.desc("averageRating"), F.desc("numVotes"), "tconst")
    return listed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= reports.TOP_MOVIES).select(
        "number", F.lit("top_global_ratings").alias("view_name"), F.col("tconst").alias("item"), F.lit(1).cast("long").alias("num_titles"),
        F.col("averageRating").cast("double").alias("avg_rating"), F.col("numVotes").cast("long").alias("total_votes"))


def rating_views_by_day(feed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all six reports for every day of ``feed``, over cleaned ``tables``.

    A title counts on a day with its latest usable figures up to that day, whenever they
    were received, or with those of ``title_ratings`` if the feed has none yet.  Rows
    without usable figures and rows of unknown titles are ignored, but their day has
    reports too.  Repeated rows change nothing; an empty feed has no day.
    """
    days = feed_days(feed)
    last = days.select(F.max("number"))
    changes = popular_changes(rating_periods(feed, days, tables["title_ratings"], tables["title_basics"]), days)
    moved = group_sums(memberships(tables), changes, "number")
    by_day = Window.partitionBy(*GROUP).orderBy("number")
    sums = moved.select(*GROUP, "number", (F.coalesce(F.lead("number").over(by_day), last.scalar() + 1) - 1).alias("through"),
                        *(F.sum(column).over(by_day).alias(column) for column in SUMS))
    fewest = F.lit(1)
    for view, titles in FEWEST_TITLES.items():
        fewest = F.when(F.col("view_name") == view, titles).otherwise(fewest)
    groups = sums.where((F.col("titles") >= fewest) & (F.col("number") <= F.col("through"))).select(
        F.explode(F.sequence("number", "through")).alias("number"), *GROUP, F.col("titles").alias("num_titles"),
        (F.col("tenths") / (F.col("rows") * 10.0)).alias("avg_rating"), F.col("votes").alias("total_votes"))
    return groups.unionByName(_best_movies(changes, tables["title_basics"], last)).join(F.broadcast(days), "number").select(
        "day", "view_name", "item", "num_titles", "avg_rating", "total_votes")
