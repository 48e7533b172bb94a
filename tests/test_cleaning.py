"""Table cleaners: fill, type, drop orphans, and reject a table on any violation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelcat.operators import cleaning
from reelcat.operators.integrity import check_primary_key
from reelcat.plans import snapshot
from reelcat.schema import LOAD_ORDER, SPECS


def _raw(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].raw_schema)


def _titles(spark, rows=None):
    # Made-up raw title rows with the dump's null tokens and odd number spellings.
    rows = rows or [
        ("tt1", "movie", "Alpha", "\\N", "0", "2001", "\\N", "90.0", "Drama, Comedy"),
        ("tt2", "tvSeries", "None", "", "1", "1e3", "2005", "Documentary", "   "),
        ("tt3", "short", "  padded  ", "Orig", "t", "\\N", "\\N", "\\N", "Action,"),
    ]
    return _raw(spark, "title_basics", rows)


def test_title_basics_rules(spark):
    out = {r.tconst: r for r in cleaning.clean_title_basics(_titles(spark)).accepted().collect()}
    assert out["tt1"].originalTitle == "Alpha" and out["tt1"].runtimeMinutes == 90
    assert out["tt1"].genres == ["Drama", "Comedy"] and out["tt1"].isAdult is False
    assert out["tt2"].primaryTitle == "Unknown Title" and out["tt2"].originalTitle == "Unknown Title"
    assert out["tt2"].startYear == 1000 and out["tt2"].runtimeMinutes is None and out["tt2"].genres is None
    assert out["tt2"].isAdult is True
    assert out["tt3"].primaryTitle == "  padded  " and out["tt3"].isAdult is False
    assert out["tt3"].genres == ["Action", ""]


def test_title_basics_rejected_on_repeated_key_or_fraction(spark):
    repeated = _titles(spark, [("tt1", "movie", "A", "A", "0", "2001", "\\N", "\\N", "\\N"),
                               ("tt1", "movie", "B", "B", "0", "2002", "\\N", "\\N", "\\N")])
    with pytest.raises(cleaning.RejectedTable, match="title_basics.*duplicate_key: 1"):
        cleaning.clean_title_basics(repeated).accepted()
    fraction = _titles(spark, [("tt1", "movie", "A", "A", "0", "2001.5", "\\N", "\\N", "\\N")])
    cleaned = cleaning.clean_title_basics(fraction)
    with pytest.raises(cleaning.RejectedTable, match="row: 1"):
        cleaned.accepted()
    assert [r.rule for r in cleaned.violations().collect()] == ["row"]


def test_akas_drop_orphans_and_null_region_token(spark):
    akas = _raw(spark, "title_akas", [
        ("tt1", "1", "\\N", "NA", "\\N", "working,festival", "\\N", "1"),
        ("tt1", "2", "Other", "US", "en", "\\N", "\\N", "0"),
        ("tx9", "1", "Orphan", "US", "\\N", "\\N", "\\N", "0"),
        ("\\N", "1", "No id", "US", "\\N", "\\N", "\\N", "0"),
    ])
    cleaned = cleaning.clean_title_akas(akas, _titles(spark))
    rows = sorted(cleaned.accepted().collect(), key=lambda r: r.ordering)
    assert [(r.titleId, r.ordering) for r in rows] == [("tt1", 1), ("tt1", 2)]
    assert rows[0].title == "Unknown Title" and rows[0].region is None and rows[0].types == ["working", "festival"]
    assert rows[0].isOriginalTitle is True


def test_principals_drop_unknown_titles_and_people(spark):
    names = _raw(spark, "name_basics", [("nm1", "Ann", "1950", "\\N", "actress", "tt1"),
                                        ("nm2", "\\N", "\\N", "\\N", "\\N", "\\N")])
    credits = _raw(spark, "title_principals", [
        ("tt1", "1", "nm1", "actress", "\\N", '["A"]'),
        ("tt1", "2", "nm9", "actor", "\\N", "\\N"),
        ("tx1", "1", "nm1", "actor", "\\N", "\\N"),
        ("tt2", "1", "nm2", "self", "host", "\\N"),
    ])
    rows = cleaning.clean_title_principals(credits, _titles(spark), names).accepted().collect()
    assert sorted((r.tconst, r.ordering, r.nconst) for r in rows) == [("tt1", 1, "nm1"), ("tt2", 1, "nm2")]
    people = {r.nconst: r for r in cleaning.clean_name_basics(names).accepted().collect()}
    assert people["nm2"].primaryName == "Unknown" and people["nm2"].primaryProfession == []


def test_ratings_rounding_and_orphan_rejection(spark):
    ok = _raw(spark, "title_ratings", [("tt1", "7.25", "12.0"), ("tt2", "5", "1e3")])
    rows = {r.tconst: r for r in cleaning.clean_title_ratings(ok, _titles(spark)).accepted().collect()}
    assert rows["tt1"].averageRating == Decimal("7.3") and rows["tt1"].numVotes == 12
    assert rows["tt2"].numVotes == 1000
    orphan = _raw(spark, "title_ratings", [("tt1", "7.0", "5"), ("tt404", "6.0", "9")])
    with pytest.raises(cleaning.RejectedTable, match="orphan tconst: 1"):
        cleaning.clean_title_ratings(orphan, _titles(spark)).accepted()


def test_episode_parent_must_exist_but_own_id_need_not(spark):
    episodes = _raw(spark, "title_episode", [("tt77", "tt2", "1", "3.0")])
    rows = cleaning.clean_title_episode(episodes, _titles(spark)).accepted().collect()
    assert [(r.tconst, r.seasonNumber, r.episodeNumber) for r in rows] == [("tt77", 1, 3)]
    orphan = _raw(spark, "title_episode", [("tt77", "tt404", "1", "1")])
    with pytest.raises(cleaning.RejectedTable, match="orphan parentTconst: 1"):
        cleaning.clean_title_episode(orphan, _titles(spark)).accepted()


def test_odd_snapshot_rejects_tables_with_violations(spark):
    from reelcat import jobs
    from tests.conftest import data_root
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    snap = jobs.Snapshot(spark, odd)
    assert snap.cleaners["title_basics"].violations().count() > 0
    with pytest.raises(cleaning.RejectedTable, match="title_basics"):
        jobs.clean_title_basics(spark, odd)
    assert jobs.clean_title_basics(spark, data_root("sf0.001")).count() > 0


def test_tally_counts_rows_read_and_kept(spark):
    akas = _raw(spark, "title_akas", [("tt1", "1", "A", "US", "en", "x", "y", "1"), ("tt404", "1", "B", "US", "en", "x", "y", "0")])
    tally = cleaning.clean_title_akas(akas, _titles(spark)).tally()
    assert (tally.read, tally.kept, tally.broken) == (2, 1, {})


def chosen_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_only_repeated_keys_are_grouped(spark):
    raw = {spec.name: spark.createDataFrame([], spec.raw_schema) for spec in LOAD_ORDER}
    plan = chosen_plan(check_primary_key({name: c.rows for name, c in cleaning.clean_catalog(raw).items()}))
    assert plan.count("Window [row_number()") == len(LOAD_ORDER)


def test_rows_with_parents_are_found_without_sorting_them(spark):
    raw = {spec.name: spark.range(1).select(*(F.col("id").cast("string").alias(c) for c in spec.columns)) for spec in LOAD_ORDER}
    plan = chosen_plan(cleaning.clean_catalog(raw)["title_principals"].rows)
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_tally_groups_no_unique_keys(spark):
    plan = chosen_plan(cleaning.clean_title_basics(_titles(spark)).counts())
    assert "Aggregate(keys=[tconst" not in plan


def test_keys_are_grouped_only_if_one_is_repeated(spark):
    from reelcat.operators.cleaning import repeated_keys
    # Made-up keys; a null counts as a value.
    unique = spark.createDataFrame([("t1", 1), ("t1", 2), ("t2", 1), (None, 1), ("t2", None)], "title string, ordering int")
    none = repeated_keys(unique, ("title", "ordering"))
    assert none.collect() == [] and "Aggregate" not in none._jdf.queryExecution().optimizedPlan().toString()
    twice = repeated_keys(unique.union(unique.where("title is null or ordering = 2")), ("title", "ordering"))
    assert sorted(map(tuple, twice.collect()), key=str) == [("t1", 2), (None, 1)]


def test_orphans_found_by_id_leave_the_same_rows(spark, tmp_path):
    # Made-up credits and alternate titles: repeated, null and unknown references.
    rows = {"title_basics": [("t1", "movie", *["\\N"] * 7)], "name_basics": [("n1", *["\\N"] * 5)],
            "title_principals": [(t, str(i), n, "actor", None, None) for i, (t, n) in enumerate(
                [("t1", "n1"), ("t1", "n1"), ("t1", "n9"), ("t9", "n1"), ("t1", None), (None, "n1"), ("\\N", "n1"), ("t9", "n9")])],
            "title_akas": [(t, "1", "A", None, None, None, None, "0") for t in ("t1", "t1", "t9", None)]}
    raw = {name: spark.createDataFrame(rows.get(name, []), spec.raw_schema) for name, spec in SPECS.items()}
    for name in ("title_principals", "title_akas"):
        cleaner = cleaning.clean_catalog(raw)[name]
        found = cleaner.flagged_by_absent(lambda column, absent: snapshot.keep_found(absent, str(tmp_path / name / column)))
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, found.collect())) == sorted(map(str, cleaner.flagged.collect())) and found.count() == 2
