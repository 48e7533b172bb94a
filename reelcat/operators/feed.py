"""Batch jobs over the ratings feed.

The feed is a stream of rating updates: one row per delivered update, arriving
out of order, sometimes late, sometimes repeated, sometimes corrected.  Every
"latest row" choice here is a ``max`` over an ordered struct, which combines
map-side, instead of a window that would gather a title's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions import coerce_integer, coerce_integer_violation, null_tokens_to_null, strict_rating

FEED_COLUMNS = ("tconst", "averageRating", "numVotes", "snapshot_date", "received_at")
DEFAULT_ALLOWED_LATENESS_SECONDS = 24 * 3600
MICROS = 1_000_000


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with numVotes and averageRating typed as in the ratings table."""
    votes = null_tokens_to_null(F.col("numVotes"))
    return feed.select(
        "tconst",
        strict_rating(null_tokens_to_null(F.col("averageRating"))).alias("averageRating"),
        coerce_integer(votes).alias("numVotes"),
        "snapshot_date", "received_at",
    )


def latest_ratings(feed: DataFrame) -> DataFrame:
    """Per title, its latest usable row: greatest day, then arrival, then votes."""
    usable = typed_feed(feed).where(F.col("numVotes").isNotNull())
    best = usable.groupBy("tconst").agg(F.max(F.struct(
        "snapshot_date", "received_at", "numVotes", "averageRating")).alias("b"))
    return best.select("tconst", "b.averageRating", "b.numVotes", "b.snapshot_date", "b.received_at")


def dedupe_rating_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct feed row, with the number of delivered copies."""
    return feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def lateness_micros(date_col: Column, ts_col: Column) -> Column:
    """Microseconds between the end of a day (next midnight UTC) and a timestamp."""
    day_end = (F.unix_date(date_col).cast("long") + 1) * 86400 * MICROS
    return F.unix_micros(ts_col) - day_end


def late_feed_rows(feed: DataFrame, allowed_lateness_seconds: int = DEFAULT_ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Distinct feed rows that arrived more than the allowed lateness after their day."""
    late = lateness_micros(F.col("snapshot_date"), F.col("received_at"))
    rows = feed.select(*FEED_COLUMNS).distinct().withColumn("_late", late)
    listed = rows.where(F.col("_late") > allowed_lateness_seconds * MICROS)
    whole_seconds = ((F.col("_late") - F.pmod(F.col("_late"), F.lit(MICROS))) / F.lit(MICROS)).cast("long")
    return listed.select(*FEED_COLUMNS, whole_seconds.alias("lateness_seconds"))


def daily_vote_growth(feed: DataFrame) -> DataFrame:
    """Per title and feed day: the day's votes and the gain since its previous day."""
    usable = typed_feed(feed).where(F.col("numVotes").isNotNull())
    per_day = usable.groupBy("tconst", "snapshot_date").agg(
        F.max(F.struct("received_at", "numVotes")).alias("b")).select("tconst", "snapshot_date", "b.numVotes")
    w = Window.partitionBy("tconst").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    prev_votes = F.lag("numVotes").over(w)
    return per_day.select("tconst", "snapshot_date", "numVotes", prev_date.alias("previous_date"),
                          (F.col("numVotes").cast("long") - prev_votes.cast("long")).alias("vote_gain"))


def vote_velocity_top_titles(growth: DataFrame, limit: int = 100) -> DataFrame:
    """The titles with the largest total vote gain over the feed period."""
    per_title = growth.groupBy("tconst").agg(
        F.sum("vote_gain").alias("total_gain"), F.count(F.lit(1)).alias("days"),
        F.count("vote_gain").alias("_gains"))
    return (per_title.where(F.col("_gains") > 0).orderBy(F.desc("total_gain"), F.asc("tconst")).limit(limit)
            .select("tconst", "total_gain", "days"))


def feed_quality_report(feed: DataFrame, raw_titles: DataFrame,
                        allowed_lateness_seconds: int = DEFAULT_ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Per feed day: rows, repeats, corrections, late rows, unusable votes, unknown titles.

    Rows are reduced to distinct rows, then to (day, title), then to days; each
    step combines map-side.
    """
    votes = null_tokens_to_null(F.col("numVotes"))
    bad_votes = coerce_integer(votes).isNull() | coerce_integer_violation(votes)
    distinct_rows = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).select(
        "snapshot_date", "tconst", "_copies",
        (lateness_micros(F.col("snapshot_date"), F.col("received_at")) > allowed_lateness_seconds * MICROS)
        .cast("int").alias("_late"),
        bad_votes.cast("int").alias("_bad"))
    per_title = distinct_rows.groupBy("snapshot_date", "tconst").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.sum("_late").alias("_late"), F.sum(F.col("_copies") * F.col("_bad")).alias("_bad"))
    keys = (null_tokens_to_null(F.col("tconst")))
    titles = raw_titles.select(keys.alias("_key")).where(F.col("_key").isNotNull()).distinct()
    marked = per_title.join(titles, per_title["tconst"] == titles["_key"], "left")
    per_day = marked.groupBy("snapshot_date").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("_distinct"), F.count(F.lit(1)).alias("_titles"),
        F.sum("_late").alias("late"), F.sum("_bad").alias("bad_votes"),
        F.count_if(F.col("_key").isNull()).alias("unknown_titles"))
    return per_day.select(
        "snapshot_date", "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeats"),
        (F.col("_distinct") - F.col("_titles")).alias("corrections"),
        F.col("late").cast("long").alias("late"), F.col("bad_votes").cast("long").alias("bad_votes"),
        "unknown_titles")


def merge_feed_into_ratings(ratings: DataFrame, titles: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the feed's latest figures into the ratings: update, insert known titles, keep the rest."""
    feed = latest.select("tconst", F.col("averageRating").alias("_f_rating"), F.col("numVotes").alias("_f_votes"))
    feed = feed.join(titles.select("tconst"), "tconst", "left_semi")
    old = ratings.select("tconst", F.col("averageRating").alias("_o_rating"), F.col("numVotes").alias("_o_votes"),
                         F.lit(True).alias("_old"))
    both = old.join(feed.withColumn("_new", F.lit(True)), "tconst", "full_outer")
    from_feed = F.col("_new").isNotNull()
    return both.select(
        "tconst",
        F.when(from_feed, F.col("_f_rating")).otherwise(F.col("_o_rating")).alias("averageRating"),
        F.when(from_feed, F.col("_f_votes")).otherwise(F.col("_o_votes")).alias("numVotes"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("snapshot")).alias("source"),
    )


def ratings_snapshot_diff(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Classify every title as added, changed, unchanged or not in the feed."""
    old = ratings.select("tconst", F.col("averageRating").alias("old_rating"), F.col("numVotes").alias("old_votes"),
                         F.lit(True).alias("_old"))
    new = latest.select("tconst", F.col("averageRating").alias("new_rating"), F.col("numVotes").alias("new_votes"),
                        F.lit(True).alias("_new"))
    both = old.join(new, "tconst", "full_outer")
    same = F.col("old_rating").eqNullSafe(F.col("new_rating")) & F.col("old_votes").eqNullSafe(F.col("new_votes"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "not_in_feed")
              .when(same, "unchanged").otherwise("changed"))
    return both.select("tconst", change.alias("change"), "old_rating", "old_votes", "new_rating", "new_votes")


def figures_by_day(feed: DataFrame) -> DataFrame:
    """Each title's figures of every day that it has any: those of the day's last arrived usable row."""
    usable = typed_feed(feed).dropna(subset=["tconst", "snapshot_date", "averageRating", "numVotes"])
    days = usable.groupBy("tconst", "snapshot_date").agg(
        F.max(F.struct("received_at", "numVotes", "averageRating")).alias("last"))
    return days.select("tconst", "snapshot_date", "last.numVotes", "last.averageRating")


def rating_history(feed: DataFrame) -> DataFrame:
    """Each title's past ratings as dated periods of one unchanged rating.

    A day counts with its last arrived usable row.  ``valid_to`` is the next
    period's first day and null for the current one.
    """
    by_day = Window.partitionBy("tconst").orderBy("snapshot_date")
    rated = figures_by_day(feed).withColumn(
        "changed", ~F.lag("averageRating").over(by_day).eqNullSafe(F.col("averageRating")))
    periods = (rated.withColumn("period", F.count_if("changed").over(by_day))
               .groupBy("tconst", "period", "averageRating")
               .agg(F.min("snapshot_date").alias("valid_from"), F.max_by("numVotes", "snapshot_date").alias("numVotes")))
    following = F.lead("valid_from").over(Window.partitionBy("tconst").orderBy("valid_from"))
    return periods.select("tconst", "averageRating", "valid_from", following.alias("valid_to"), "numVotes")


def new_vote_scores(feed: DataFrame) -> DataFrame:
    """Bounds of the mean score that a title's new votes gave between two of its days in the feed.

    A published rating is the votes' mean rounded to one decimal, so the sum of n votes at
    rating a lies from (a - 0.05) n to (a + 0.05) n.  ``explained`` is false where no votes
    from 1 to 10 can have moved the rating as published.  Sums are kept as whole twentieths.
    """
    votes, tenths = F.col("numVotes").cast("long"), (F.col("averageRating") * 10).cast("long")
    by_day = Window.partitionBy("tconst").orderBy("snapshot_date")
    before = F.lag(F.struct("snapshot_date", "votes", "least", "most", "averageRating")).over(by_day)
    days = figures_by_day(feed).select("tconst", "snapshot_date", "averageRating", votes.alias("votes"),
                                       ((2 * tenths - 1) * votes).alias("least"), ((2 * tenths + 1) * votes).alias("most"))
    moved = days.withColumn("before", before).where("before is not null").select(
        "tconst", "snapshot_date", F.col("before.snapshot_date").alias("previous_date"), (F.col("votes") - F.col("before.votes")).alias("new_votes"),
        (F.col("least") - F.col("before.most")).alias("least"), (F.col("most") - F.col("before.least")).alias("most"),
        (F.col("averageRating") == F.col("before.averageRating")).alias("same"))
    new = F.col("new_votes")
    bound = lambda total: F.when(new > 0, F.col(total) / (20.0 * new))
    explained = F.when(new > 0, (F.col("least") <= 200 * new) & (F.col("most") >= 20 * new)).otherwise((new == 0) & F.col("same"))
    return moved.select("tconst", "snapshot_date", "previous_date", "new_votes", bound("least").alias("lowest"),
                        bound("most").alias("highest"), explained.alias("explained"))
