"""Jobs on the odd tables (nulls, repeated rows and keys): each runs, or names the table it cannot use."""

import os

import pytest

from reelcat import jobs
from reelcat.__main__ import available_jobs
from reelcat.operators.cleaning import RejectedTable

JOBS = available_jobs()
# Jobs over raw tables, the feed and delivered lines; all others need cleaned tables.
WITHOUT_CLEANED_TABLES = {
    "check_not_null", "check_primary_key", "check_foreign_key", "check_strict_casts", "null_token_profile",
    "latest_feed_ratings", "rating_history", "dedupe_rating_feed", "late_feed_rows", "daily_vote_growth", "vote_velocity_top_titles",
    "feed_quality_report", "parse_landing_ratings", "parse_landing_names", "parse_landing_episodes", "full_refresh",
    "restart_refresh_after_stop", "stream_latest_ratings", "hourly_feed_volume", "stream_landing_ratings",
    "quarantine_landing_lines", "delivery_quoting", "new_vote_scores", "publish_loadable_rows"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, name, fresh_warehouse):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    try:
        JOBS[name](spark, root).write.format("noop").mode("overwrite").save()
    except RejectedTable as rejected:
        assert name not in WITHOUT_CLEANED_TABLES
        broken = str(rejected).split()[1]
        assert jobs.Snapshot(spark, root).cleaners[broken].violations().count() > 0
