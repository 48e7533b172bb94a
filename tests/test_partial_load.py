"""Rows set aside from a small broken catalogue, worked out by hand, and what is published of it."""

from reelcat import jobs
from reelcat.operators.loadable import mark_problems
from reelcat.plans import partial_load, refresh, snapshot
from reelcat.schema import SPECS, TITLE_PRINCIPALS
from tests.conftest import data_root
from tests.test_worked_rows import N, RAW


def test_broken_rows_are_set_aside(spark, fresh_warehouse):
    more = {"title_ratings": [("t1", "7.5", "12.5")], "title_akas": [("t1", "01", "Again", N, N, N, N, "0"), ("t1", "x", "Bad", N, N, N, N, N)]}
    raw = {name: spark.createDataFrame(rows + more.get(name, []), SPECS[name].raw_schema) for name, rows in RAW.items()}
    found = sorted((tuple(r) for r in partial_load.publish_loadable_rows(spark, raw).collect()), key=repr)
    assert found == sorted([
        ("title_basics", "t3", None, None, ["duplicate_key"]), ("title_basics", "t3", None, None, ["duplicate_key"]),
        ("title_basics", N, None, None, ["not_null"]), ("title_crew", "t9", None, None, ["orphan"]),
        ("title_episode", "t1", None, None, ["orphan"]), ("title_episode", "t2", None, None, ["orphan"]), ("title_episode", "t4", None, None, ["orphan"]),
        ("title_principals", "t2", "1", "n9", ["orphan"]), ("title_principals", "t1", "3", "n1", ["not_null"]),
        ("title_ratings", "t1", None, None, ["duplicate_key"]), ("title_ratings", "t1", None, None, ["bad_value", "duplicate_key"]),
        ("title_ratings", "t2", None, None, ["not_null"]),
        ("title_akas", "t1", "1", None, ["duplicate_key"]), ("title_akas", "t1", "01", None, ["duplicate_key"]),
        ("title_akas", "t1", "x", None, ["bad_value", "not_null"]), ("title_akas", "t7", "1", None, ["orphan"]), ("title_akas", N, "2", None, ["not_null"]),
    ], key=repr)
    catalog = refresh.read_catalog(spark)
    assert {name: catalog[name].count() for name in SPECS} == {
        "title_basics": 2, "name_basics": 4, "title_crew": 2, "title_episode": 0, "title_principals": 2, "title_ratings": 0, "title_akas": 0}
    review = snapshot.read_published(spark, partial_load.REVIEW_AREA)
    assert [r.characters for r in review["title_principals"].where("nconst = 'n9'").collect()] == ["not a list"]


def test_a_sound_snapshot_is_published_as_by_a_refresh(spark, fresh_warehouse):
    root = data_root("sf0.001")
    jobs.full_refresh(spark, root)
    whole = {name: sorted(map(repr, df.collect())) for name, df in refresh.read_catalog(spark).items()}
    aside = jobs.publish_loadable_rows(spark, root)
    assert {r.table_name for r in aside.collect()} <= {"title_akas", "title_principals"}
    assert {name: sorted(map(repr, df.collect())) for name, df in refresh.read_catalog(spark).items()} == whole
    kept, raw = refresh.read_catalog(spark), jobs.Snapshot(spark, root).raw
    assert sum(df.count() for df in raw.values()) == aside.count() + sum(kept[name].count() for name in SPECS)
    jobs.publish_loadable_rows(spark, root, null_tokens=["\\N"])
    assert refresh.read_catalog(spark)["title_akas"].where("region = 'NA'").count() > 0


def test_whole_rows_are_not_moved_to_find_problems(spark, tmp_path):
    raw = {name: spark.createDataFrame(rows, SPECS[name].raw_schema) for name, rows in RAW.items()}
    keep = lambda name, found: snapshot.keep_found(found, str(tmp_path / name))
    marked = mark_problems(raw["title_principals"], TITLE_PRINCIPALS, raw, keep)
    assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert [r.nconst for r in marked.where("array_contains(problems, 'orphan')").collect()] == ["n9"]
