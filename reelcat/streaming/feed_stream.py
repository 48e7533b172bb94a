"""Streaming jobs over the ratings feed.

The feed is read as an unbounded file stream.  Rows may arrive late and out of
order; state is kept per key, so a late row updates the state like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.operators.feed import typed_feed
from reelcat.schema import RATING_FEED_SCHEMA
from reelcat.streaming.state_table import UpsertSink, checkpoint_location, run_to_end, stream_area

LATEST_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("averageRating", T.DecimalType(3, 1)),
    T.StructField("numVotes", T.IntegerType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

HOURLY_STATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("tconst", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int = 100) -> DataFrame:
    """The feed files landing in ``folder``, or the one file of that path, as a stream."""
    return (spark.readStream.schema(RATING_FEED_SCHEMA).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def latest_ratings_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of each title's latest usable feed row."""
    usable = typed_feed(stream).where(F.col("numVotes").isNotNull())
    best = usable.groupBy("tconst").agg(F.max(F.struct(
        "snapshot_date", "received_at", "numVotes", "averageRating")).alias("b"))
    return best.select("tconst", "b.averageRating", "b.numVotes", "b.snapshot_date", "b.received_at")


def stream_latest_ratings(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                          max_files_per_trigger: int = 100) -> DataFrame:
    """Maintain the latest-state table from the feed stream and return its current rows."""
    area = stream_area("latest_ratings", f"{folder}|{file_glob}")
    sink = UpsertSink(spark, area, ["tconst"], LATEST_SCHEMA)
    latest = latest_ratings_stream(read_feed_stream(spark, folder, file_glob, max_files_per_trigger))
    run_to_end(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint_location(spark, area))
    return sink.current()


def hourly_title_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming counts per (arrival hour, title).

    Files bring rows of any hour in no order, so there is no watermark: every
    row counts in its own window, however late its file is read.
    """
    counts = stream.groupBy(F.window("received_at", "1 hour"), "tconst").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.col("window.start").alias("window_start"), "tconst", "rows")


def hourly_volume(state: DataFrame) -> DataFrame:
    """Roll the per-title hourly state up to one row per hour."""
    return state.groupBy("window_start").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("titles"))


def hourly_feed_volume(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int = 100) -> DataFrame:
    """Feed arrivals per hour of arrival time, counted by a windowed streaming aggregate."""
    area = stream_area("hourly_volume", f"{folder}|{file_glob}")
    sink = UpsertSink(spark, area, ["window_start", "tconst"], HOURLY_STATE_SCHEMA)
    counts = hourly_title_counts_stream(read_feed_stream(spark, folder, file_glob, max_files_per_trigger))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint_location(spark, area))
    return hourly_volume(sink.current())



