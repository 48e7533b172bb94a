"""Streaming jobs give the batch answers and survive restarts without double counting."""

import tempfile

from reelcat import jobs
from reelcat.operators import feed
from reelcat.sources.raw import read_rating_feed
from reelcat.streaming import feed_stream
from tests.compare import normalise
from tests.conftest import data_root


def _sorted(df):
    return sorted(normalise(df.collect()), key=repr)


def test_latest_ratings_stream_matches_batch_and_reruns_cleanly(spark, fresh_warehouse):
    root = data_root("sf0.01")
    batch = _sorted(jobs.latest_feed_ratings(spark, root))
    assert _sorted(jobs.stream_latest_ratings(spark, root)) == batch
    assert _sorted(jobs.stream_latest_ratings(spark, root)) == batch


def test_stream_resumes_with_new_files_late_rows_included(spark, fresh_warehouse):
    rows = read_rating_feed(spark, data_root("sf0.01"))
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Newest rows first, so the second file holds rows older than what was already seen.
    late_first = rows.where("received_at >= '2026-12-15'")
    early = rows.where("received_at < '2026-12-15'")
    late_first.coalesce(1).write.parquet(landing + "/part1")
    first = feed_stream.stream_latest_ratings(spark, landing + "/part1")
    assert first.count() > 0
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late_first.coalesce(1).write.parquet(staged + "/a")
    early.coalesce(1).write.parquet(staged + "/b")
    import glob
    import shutil
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(glob.glob(staged + "/a/part-*.parquet")[0], folder + "/a.parquet")
    feed_stream.stream_latest_ratings(spark, folder)
    shutil.copy(glob.glob(staged + "/b/part-*.parquet")[0], folder + "/b.parquet")
    resumed = feed_stream.stream_latest_ratings(spark, folder)
    assert _sorted(resumed) == _sorted(feed.latest_ratings(rows))


def test_hourly_volume_counts_every_row_once(spark, fresh_warehouse):
    root = data_root("sf0.01")
    got = jobs.hourly_feed_volume(spark, root)
    assert got.agg({"rows": "sum"}).first()[0] == read_rating_feed(spark, root).count()
    again = jobs.hourly_feed_volume(spark, root)
    assert _sorted(again) == _sorted(got)


def test_landing_stream_matches_batch_parse(spark, fresh_warehouse):
    root = data_root("sf0.01")
    assert _sorted(jobs.stream_landing_ratings(spark, root)) == _sorted(jobs.parse_landing_ratings(spark, root))
    assert _sorted(jobs.stream_landing_ratings(spark, root)) == _sorted(jobs.parse_landing_ratings(spark, root))
