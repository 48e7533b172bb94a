"""Streams over tables stored as folders of many files, read in several micro-batches."""

import os

from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.operators import reports
from reelcat.operators.feed import latest_ratings, merge_feed_into_ratings
from reelcat.streaming import feed_stream, report_stream
from tests.conftest import data_root


def split_feed(spark, tmp_path):
    feed = spark.read.parquet(os.path.join(data_root(), "rating_feed.parquet"))
    feed.repartition(12, F.rand(1)).write.parquet(str(tmp_path / "rating_feed.parquet"))
    return feed


def test_every_row_counts_in_its_own_hour(spark, tmp_path, fresh_warehouse):
    feed = split_feed(spark, tmp_path)
    found = feed_stream.hourly_feed_volume(spark, str(tmp_path / "rating_feed.parquet"), max_files_per_trigger=2)
    expected = feed.groupBy(F.date_trunc("hour", "received_at")).agg(F.count("*"), F.countDistinct("tconst"))
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected.collect()}


def test_latest_ratings_of_a_folder_equal_the_batch(spark, tmp_path, fresh_warehouse):
    feed = split_feed(spark, tmp_path)
    found = jobs.stream_latest_ratings(spark, str(tmp_path))
    expected = latest_ratings(feed).select(*found.columns)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_reports_follow_the_feed(spark, tmp_path, fresh_warehouse):
    root = data_root("sf0.001")
    tables = jobs.Snapshot(spark, root).cleaned
    feed = spark.read.parquet(os.path.join(root, "rating_feed.parquet"))
    # A made-up row of an unknown title and one without a valid rating, both later than all others.
    late = feed.orderBy("tconst").limit(1).withColumn("snapshot_date", F.lit("2027-01-01").cast("date"))
    feed = feed.unionByName(late.withColumn("tconst", F.lit("tt-unknown"))).unionByName(late.withColumn("averageRating", F.lit("good")))
    first, second = feed.where(F.xxhash64("tconst", "received_at") % 2 == 0), feed.where(F.xxhash64("tconst", "received_at") % 2 != 0)
    folder = str(tmp_path / "feed")
    first.repartition(4).write.parquet(folder)
    report_stream.stream_rating_views(spark, folder, tables, max_files_per_trigger=3)
    second.repartition(2).write.mode("append").parquet(folder)
    found = report_stream.stream_rating_views(spark, folder, tables)

    usable = feed.where("averageRating rlike '^[0-9.]+$'")
    merged = merge_feed_into_ratings(tables["title_ratings"], tables["title_basics"], latest_ratings(usable))
    expected = {(name, str(row[0]).lower(), round(float(row[rating]), 9), row[votes])
                for name, report in reports.all_views({**tables, "title_ratings": merged}).items()
                for rating, votes in [report_stream.REPORT_COLUMNS[name][2:]] for row in report.collect()}
    assert {(r.view_name, r.item.lower(), round(r.avg_rating, 9), r.total_votes) for r in found.collect()} == expected
