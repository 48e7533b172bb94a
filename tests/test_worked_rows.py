"""Checks, cascades and text jobs on a small catalogue whose results were worked out by hand.

All rows are made up; some deliberately break a rule.
"""

from datetime import date, datetime

import pytest

from reelcat.operators import analyses, cleaning, feed, integrity, quality, search
from reelcat.schema import LOAD_ORDER, RATING_FEED_SCHEMA, SPECS

N = "\\N"
RAW = {
    "title_basics": [("t1", "movie", "Café  Noir", "Café Noir", "0", "1999", N, "90", "Drama"), ("t2", "movie", "CAFÉ NOIR", N, "0", "1999", N, N, N),
                     ("t3", "tvSeries", "Cafe Noir", N, "0", N, N, N, N), ("t3", "tvSeries", "Again", N, "0", "2001", N, N, N),
                     (N, "movie", "No id", N, "0", "2001", N, N, N)],
    "name_basics": [("n1", "Ann Lee", "1950", N, "actor", "t1"), ("n2", "ANN LEE ", N, N, N, N), ("n3", "Ann Léé", N, N, N, N), ("n4", N, N, N, N, N)],
    "title_crew": [("t1", "n1, n2,", " n4 "), ("t2", N, "  "), ("t9", "n1", N)],
    "title_episode": [("t1", "t3", "1.0", "2"), ("t2", "t8", "1", "3"), ("t4", "t8", N, N)],
    "title_principals": [("t1", "1", "n1", "actor", N, '["The \\"Boss\\"", "\\u00c9va"]'), ("t1", "2", "n2", "director", N, "[]"),
                         ("t2", "1", "n9", "actor", N, "not a list"), ("t1", "3", "n1", N, N, N)],
    "title_ratings": [("t1", "7.5", "10"), ("t2", "8.0", "abc")],
    "title_akas": [("t1", "1", "Schwarzes Café", "DE", N, N, N, "0"), ("t7", "1", "x", "DE", N, N, N, "0"), (N, "2", "y", N, N, N, N, "1")],
}


@pytest.fixture(scope="module")
def raw(spark):
    return {name: spark.createDataFrame(rows, SPECS[name].raw_schema) for name, rows in RAW.items()}


@pytest.fixture(scope="module")
def cleaned(raw):
    return {name: table.rows for name, table in cleaning.clean_catalog(raw).items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_required_columns(cleaned):
    found = {(r.table_name, r.column_name): r.null_rows for r in integrity.check_not_null(cleaned).collect()}
    assert len(found) == sum(len(spec.required) for spec in LOAD_ORDER)
    assert {k: n for k, n in found.items() if n} == {
        ("title_basics", "tconst"): 1, ("title_principals", "category"): 1, ("title_ratings", "numVotes"): 1}


def test_primary_keys(cleaned):
    found = {(r.table_name, r.occurrences) for r in integrity.check_primary_key(cleaned).collect()}
    assert found == {("title_basics", 1), ("title_basics", 2)}  # the null key and t3


def test_references(raw):
    assert rows(integrity.check_foreign_key(raw)) == [
        ("title_akas.titleId", "t7", 1), ("title_crew.tconst", "t9", 1), ("title_episode.parentTconst", "t8", 2), ("title_principals.nconst", "n9", 1)]


def test_cascades(spark, cleaned):
    count = lambda tables: {name: df.count() for name, df in tables.items()}
    before = count(cleaned)
    ids = spark.createDataFrame([("t1",), ("n2",), (None,)], "id string")
    assert count(integrity.cascade_delete(cleaned, ids)) == before | {
        "title_basics": 4, "name_basics": 3, "title_crew": 2, "title_principals": 0, "title_ratings": 1, "title_akas": 0}
    assert count(integrity.truncate_cascade(cleaned, "name_basics")) == before | {"name_basics": 0, "title_principals": 0}


def test_crew_lists(cleaned):
    assert rows(cleaned["title_crew"]) == [("t1", ["n1", "n2", ""], ["n4"]), ("t2", None, None), ("t9", ["n1"], None)]


def test_characters(cleaned):
    assert rows(analyses.parse_characters(cleaned["title_principals"])) == [("t1", 1, "n1", 1, 'The "Boss"'), ("t1", 1, "n1", 2, "Éva")]


def test_same_names_and_titles(cleaned):
    assert rows(quality.namesake_groups(cleaned["name_basics"])) == [("ann lee", 2, ["n1", "n2"])]
    assert rows(quality.duplicate_title_candidates(cleaned["title_basics"])) == [("café noir", 1999, "movie", 2, ["t1", "t2"])]


def test_search_index(cleaned):
    found = {(r.token, r.tconst): r.sources for r in search.title_search_index(cleaned["title_basics"], cleaned["title_akas"]).collect()}
    assert {k: n for k, n in found.items() if k[1] == "t1"} == {("café", "t1"): 2, ("noir", "t1"): 1, ("schwarzes", "t1"): 1}
    assert found["cafe", "t3"] == 1


def test_scores_of_new_votes(spark):
    def row(day, rating, votes):
        values = {"tconst": "t", "averageRating": rating, "numVotes": votes, "snapshot_date": date(2024, 1, day), "received_at": datetime(2024, 2, 1)}
        return tuple(values[f.name] for f in RATING_FEED_SCHEMA.fields)

    days = [row(1, "7.0", "100"), row(3, "7.1", "110"), row(4, "7.1", "110"), row(5, "7.2", "110"), row(6, "9.0", "120"), row(7, "9.0", "50"), row(8, "bad", "60")]
    found = [tuple(r)[1:] for r in feed.new_vote_scores(spark.createDataFrame(days, RATING_FEED_SCHEMA)).orderBy("snapshot_date").collect()]
    day = lambda n: date(2024, 1, n)
    # From 100 votes summing to 695-705 to 110 summing to 775.5-786.5: ten votes of 7.05 to 9.15.
    # From 110 votes summing to 786.5-797.5 to 120 summing to 1074-1086: ten votes above 27.
    assert found == [(day(3), day(1), 10, 7.05, 9.15, True), (day(4), day(3), 0, None, None, True), (day(5), day(4), 0, None, None, False),
                     (day(6), day(5), 10, 27.65, 29.95, False), (day(7), day(6), -70, None, None, False)]
