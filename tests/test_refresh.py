"""Publishing: all-or-nothing refresh, restart after a stop, idempotent reruns."""

import os
import shutil

import pytest

from reelcat import jobs
from reelcat.operators import reports
from reelcat.plans import refresh, snapshot
from reelcat.schema import SPECS
from tests.compare import normalise
from tests.conftest import data_root


def _published(spark):
    return {name: sorted(normalise(df.collect()), key=repr) for name, df in refresh.read_catalog(spark).items()}


def test_refresh_publishes_tables_and_views(spark, fresh_warehouse):
    status = {r.table_name: r for r in jobs.full_refresh(spark, data_root("sf0.001")).collect()}
    assert all(r.passed for r in status.values()) and len(status) == 7
    assert status["title_principals"].dropped == status["title_principals"].rows_in - status["title_principals"].rows_out
    assert status["title_basics"].dropped == 0
    catalog = refresh.read_catalog(spark)
    assert set(catalog) == {*SPECS, *reports.VIEW_NAMES, "title_overview"}
    want = jobs.genre_ratings(spark, data_root("sf0.001")).collect()
    assert sorted(normalise(catalog["genre_ratings"].collect())) == sorted(normalise(want))


def test_failed_refresh_keeps_previous_snapshot(spark, fresh_warehouse):
    jobs.full_refresh(spark, data_root("sf0.001"))
    before = snapshot.latest_manifest(spark, refresh.CATALOG_AREA)
    status = jobs.full_refresh(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect()
    assert not all(r.passed for r in status)
    after = snapshot.latest_manifest(spark, refresh.CATALOG_AREA)
    assert after.run_id == before.run_id


class Stop(Exception):
    pass


def test_restart_after_stop_equals_uninterrupted_run(spark, fresh_warehouse):
    root = data_root("sf0.001")
    raw = jobs.Snapshot(spark, root).raw

    def stop_after_principals(step):
        if step == "title_principals":
            raise Stop()

    with pytest.raises(Stop):
        refresh.full_refresh(spark, raw, after_step=stop_after_principals)
    assert snapshot.latest_manifest(spark, refresh.CATALOG_AREA) is None
    resumed = sorted(tuple(r) for r in refresh.full_refresh(spark, raw).collect())
    resumed_data = _published(spark)
    spark.conf.set("reelcat.warehouse.dir", fresh_warehouse + "-clean")
    clean = sorted(tuple(r) for r in refresh.full_refresh(spark, raw).collect())
    assert resumed == clean
    assert _published(spark) == resumed_data
    spark.conf.set("reelcat.warehouse.dir", fresh_warehouse)


def test_second_refresh_of_same_input_publishes_same_data(spark, fresh_warehouse):
    root = data_root("sf0.001")
    jobs.full_refresh(spark, root)
    first = _published(spark)
    jobs.full_refresh(spark, root)
    assert _published(spark) == first


def test_view_refresh_replaces_stale_copies(spark, fresh_warehouse):
    root = data_root("sf0.001")
    counts = {r.view_name: r.row_count for r in jobs.refresh_views(spark, root).collect()}
    assert counts["genre_ratings"] == jobs.genre_ratings(spark, root).count()
    first = snapshot.latest_manifest(spark, refresh.VIEWS_AREA)
    jobs.refresh_views(spark, root)
    second = snapshot.latest_manifest(spark, refresh.VIEWS_AREA)
    assert second.run_id > first.run_id and set(second.tables) == set(first.tables)


def test_unreadable_table_is_reported_and_others_checked(spark, fresh_warehouse, tmp_path):
    src = data_root("sf0.001")
    for name in ("title_basics", "name_basics", "title_crew", "title_episode", "title_principals", "title_akas"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    status = {r.table_name: r for r in jobs.full_refresh(spark, str(tmp_path)).collect()}
    assert not status["title_ratings"].passed and status["title_ratings"].rows_in == 0
    assert status["title_basics"].passed and status["title_basics"].rows_out > 0
    assert snapshot.latest_manifest(spark, refresh.CATALOG_AREA) is None


def test_jobs_read_the_published_refresh_only_when_asked(spark, fresh_warehouse):
    root = data_root("sf0.001")
    before = sorted(normalise(jobs.genre_ratings(spark, root).collect()))
    jobs.full_refresh(spark, root)
    published = snapshot.latest_manifest(spark, refresh.CATALOG_AREA).tables["title_ratings"]
    assert not any(published in f for f in jobs.clean_title_ratings(spark, root).inputFiles())
    spark.conf.set(jobs.READ_PUBLISHED_CONF, "true")
    try:
        assert all(published in f for f in jobs.clean_title_ratings(spark, root).inputFiles())
        assert sorted(normalise(jobs.genre_ratings(spark, root).collect())) == before
        with pytest.raises(RuntimeError, match="was not made from"):
            jobs.clean_title_ratings(spark, data_root("sf0.01"))
    finally:
        spark.conf.unset(jobs.READ_PUBLISHED_CONF)


@pytest.mark.parametrize("cut", ["_stats.json", "_manifests"])
def test_stop_while_a_small_file_is_written(spark, fresh_warehouse, monkeypatch, cut):
    """A stop after creating a stats file or manifest and before filling it hides nothing and blocks nothing."""
    jobs.full_refresh(spark, data_root("sf0.001"))
    before = snapshot.latest_manifest(spark, refresh.CATALOG_AREA)
    raw = jobs.Snapshot(spark, data_root("sf0.001")).raw
    fill = snapshot._fill

    def stop(out, text):
        if ('"run_id"' in text) == (cut == "_manifests"):
            raise Stop()
        fill(out, text)

    monkeypatch.setattr(snapshot, "_fill", stop)
    with pytest.raises(Stop):
        refresh.full_refresh(spark, raw, fingerprint="second")
    monkeypatch.undo()
    assert snapshot.latest_manifest(spark, refresh.CATALOG_AREA) == before
    assert all(r.passed for r in refresh.full_refresh(spark, raw, fingerprint="second").collect())
    assert snapshot.latest_manifest(spark, refresh.CATALOG_AREA).run_id > before.run_id


def test_reports_can_be_opened_by_name_in_another_session(spark, fresh_warehouse):
    small = normalise(jobs.genre_ratings(spark, data_root("sf0.001")).collect())
    other = spark.newSession()
    assert normalise(other.table("genre_ratings").collect()) == small
    large = normalise(jobs.genre_ratings(spark, data_root("sf0.01")).collect())
    assert normalise(other.table("genre_ratings").collect()) == large != small


def test_merge_replaces_the_catalogue_ratings(spark, fresh_warehouse):
    root = data_root("sf0.001")
    merged = {r.tconst: r.numVotes for r in jobs.merge_feed_into_ratings(spark, root).collect()}
    catalog = refresh.read_catalog(spark)
    assert set(catalog) == {*SPECS, *reports.VIEW_NAMES, "title_overview"}
    assert {r.tconst: r.numVotes for r in catalog["title_ratings"].collect()} == merged
    old = {r.tconst: r.numVotes for r in jobs.clean_title_ratings(spark, root).collect()}
    assert merged != old and set(old) <= set(merged)
    assert {r.tconst: r.numVotes for r in jobs.merge_feed_into_ratings(spark, root).collect()} == merged


def test_published_snapshot_is_queryable_by_name(spark, fresh_warehouse):
    root = data_root("sf0.001")
    jobs.full_refresh(spark, root)
    names = refresh.register_catalog_views(spark)
    assert "genre_ratings" in names and "title_basics" in names
    got = spark.sql("SELECT genre, num_titles FROM genre_ratings ORDER BY genre").collect()
    want = sorted((r.genre, r.num_titles) for r in jobs.genre_ratings(spark, root).collect())
    assert [tuple(r) for r in got] == want
