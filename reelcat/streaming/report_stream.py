"""Keep the six rating reports current while the ratings feed streams in."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions import null_tokens_to_null, strict_rating
from reelcat.operators import report_upkeep as upkeep
from reelcat.operators.reports import MOVIE_TYPE
from reelcat.plans import names, refresh, snapshot
from reelcat.streaming.feed_stream import latest_ratings_stream, read_feed_stream
from reelcat.streaming.state_table import checkpoint_location, run_to_end, stream_area

# Columns of each report that hold its item, number of titles, rating and votes.
REPORT_COLUMNS = {
    "actor_ratings": ("nconst", "num_movies", "avg_rating", "total_votes"),
    "director_ratings": ("nconst", "num_movies", "avg_rating", "total_votes"),
    "country_ratings": ("country", "num_titles", "avg_rating", "total_votes"),
    "original_title_ratings": ("isOriginalTitle", "num_titles", "avg_rating", "total_votes"),
    "top_global_ratings": ("tconst", "1", "averageRating", "numVotes"),
    "genre_ratings": ("genre", "num_titles", "avg_rating", "total_votes"),
}


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of all six reports in one table of common columns."""
    return reduce(DataFrame.unionByName, [reports[name].select(
        F.lit(name).alias("view_name"), F.col(item).cast("string").alias("item"), F.expr(titles).cast("long").alias("num_titles"),
        F.col(rating).cast("double").alias("avg_rating"), F.col(votes).cast("long").alias("total_votes"))
        for name, (item, titles, rating, votes) in REPORT_COLUMNS.items()])


class ReportSink:
    """``foreachBatch`` function that moves the stored reports by what a batch of latest ratings changes.

    Ratings, sums per group and reports of a batch are published together under its
    number, so a batch that is replayed after a stop finds its work done.  The tables'
    own part, such as which titles a person counts with, is stored once for as long as
    the tables stay the same; other tables start the sums anew from the stored ratings.
    """

    def __init__(self, spark: SparkSession, area: str, tables: dict[str, DataFrame]):
        self.spark, self.area = spark, area
        fingerprint = refresh.input_fingerprint(spark, tables)
        base_area = f"{area}/tables-{fingerprint}"
        if snapshot.latest_manifest(spark, base_area) is None:
            titles = tables["title_basics"].select(
                "tconst", "primaryTitle", "startYear", "genres", (F.col("titleType") == MOVIE_TYPE).alias("movie"))
            snapshot.write_snapshot(spark, base_area, {
                "members": upkeep.memberships(tables), "titles": titles, "people": tables["name_basics"].select("nconst", "primaryName"),
                "ratings": tables["title_ratings"]})
        self.base = snapshot.read_published(spark, base_area)
        self.fingerprint = fingerprint
        known = snapshot.latest_manifest(spark, area)
        if known is None or known.info["tables"] != fingerprint:
            self._start(known)

    def _start(self, known: snapshot.Manifest | None) -> None:
        """Sum up all ratings: the feed's, as far as it has been read, and those of the tables."""
        ratings = self._with_type(self.base["ratings"]).withColumn("from_feed", F.lit(False))
        if known:
            fed = self._with_type(self.spark.read.parquet(known.tables["ratings"]).where("from_feed").drop("movie"))
            ratings = ratings.join(fed.select("tconst"), "tconst", "left_anti").unionByName(fed)
        batches = known.run_id.split("-")[0] if known else f"{0:015d}"
        self._publish(f"{batches}-tables-{snapshot.new_run_id()}", ratings, lambda stored, mean: upkeep.group_sums(
            self.base["members"], stored.where(F.col("numVotes") >= mean).withColumn("sign", F.lit(1).cast("long"))))

    def _with_type(self, ratings: DataFrame) -> DataFrame:
        """Ratings of known titles, and whether the title is a movie."""
        return ratings.join(self.base["titles"].select("tconst", "movie"), "tconst")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_id = f"{batch_id + 1:015d}-batch"
        if snapshot.path_exists(self.spark, f"{snapshot.area_path(self.spark, self.area)}/{snapshot.MANIFESTS}/{run_id}.json"):
            return
        known = snapshot.latest_manifest(self.spark, self.area)
        old, sums = (self.spark.read.parquet(known.tables[name]) for name in ("ratings", "sums"))
        path = f"{snapshot.area_path(self.spark, self.area)}/runs/{run_id}-{snapshot.new_run_id()}/changed"
        snapshot.write_table(self._with_type(batch.select("tconst", "averageRating", "numVotes")).withColumn("from_feed", F.lit(True)), path)
        changed = self.spark.read.parquet(path)
        ids = changed.select("tconst")

        def moved(new: DataFrame, mean: float) -> DataFrame:
            return upkeep.add_sums(sums, upkeep.group_sums(
                self.base["members"], upkeep.moved_ratings(old, new, ids, known.info["mean"], mean)))

        self._publish(run_id, old.join(ids, "tconst", "left_anti").unionByName(changed), moved)

    def _publish(self, run_id: str, ratings: DataFrame, sums: Callable[[DataFrame, float], DataFrame]) -> None:
        """Write ratings, then the sums that follow from them, then the reports, and make all of them current."""
        folder = f"{snapshot.area_path(self.spark, self.area)}/runs/{run_id}-{snapshot.new_run_id()}"

        def store(name: str, df: DataFrame) -> DataFrame:
            snapshot.write_table(df, f"{folder}/{name}", name)
            return self.spark.read.parquet(f"{folder}/{name}")

        stored = store("ratings", ratings)
        mean = stored.agg(F.avg("numVotes")).first()[0]
        mean = float("inf") if mean is None else mean
        reports = upkeep.reports_from_sums(store("sums", sums(stored, mean)), stored, mean, self.base["people"], self.base["titles"].drop("movie"))
        snapshot.run_concurrently({name: (lambda name=name, df=df: store(name, df)) for name, df in reports.items()})
        paths = {name: f"{folder}/{name}" for name in ("ratings", "sums", *reports)}
        snapshot.publish(self.spark, self.area, snapshot.Manifest(run_id, paths, {"mean": mean, "tables": self.fingerprint}))
        names.move_names(self.spark, {name: paths[name] for name in reports})


def stream_rating_views(spark: SparkSession, folder: str, tables: dict[str, DataFrame], file_glob: str = "*.parquet",
                        max_files_per_trigger: int = 100) -> DataFrame:
    """Follow the feed in ``folder`` to its end and return the rows of the stored reports.

    A title's rating is its latest feed row with a valid rating and votes or,
    without one, that of the cleaned ``tables``.  Feed rows of unknown titles are
    left out.  A later call reads only files that have come since.
    """
    area = stream_area("rating_views", f"{folder}|{file_glob}")
    sink = ReportSink(spark, area, tables)
    feed = read_feed_stream(spark, folder, file_glob, max_files_per_trigger)
    rated = feed.where(strict_rating(null_tokens_to_null(F.col("averageRating"))).isNotNull())
    run_to_end(latest_ratings_stream(rated).writeStream.outputMode("update").foreachBatch(sink), checkpoint_location(spark, area))
    return report_rows(snapshot.read_published(spark, area))
