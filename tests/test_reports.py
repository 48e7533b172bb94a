"""The six rating reports on a tiny catalogue with hand-computed answers."""

from decimal import Decimal

import pytest

from reelcat.operators import reports
from reelcat.schema import SPECS


@pytest.fixture()
def tables(spark):
    # A made-up catalogue small enough to compute every report by hand.
    d = Decimal
    titles = spark.createDataFrame([
        ("t1", "movie", "One", "One", False, 2001, None, 90, ["Drama", "Comedy"]),
        ("t2", "movie", "Two", "Two", False, 2002, None, 80, ["Drama"]),
        ("t3", "movie", "Three", "Three", False, 2003, None, 70, ["Drama"]),
        ("t4", "short", "Four", "Four", False, 2004, None, 10, ["Comedy"]),
    ], SPECS["title_basics"].schema)
    # Mean votes is 50, so t1 (100) and t2 (50, inclusive) are popular; t3 and t4 are not.
    ratings = spark.createDataFrame([("t1", d("8.0"), 100), ("t2", d("6.0"), 50), ("t3", d("9.0"), 10),
                                     ("t4", d("7.0"), 40)], SPECS["title_ratings"].schema)
    people = spark.createDataFrame([("nm1", "Ann", None, None, [], []), ("nm2", "Ann", None, None, [], [])],
                                   SPECS["name_basics"].schema)
    credits = spark.createDataFrame([
        ("t1", 1, "nm1", "actor", None, None), ("t1", 2, "nm1", "actress", None, None),
        ("t2", 1, "nm1", "actor", None, None), ("t3", 1, "nm1", "actor", None, None),
        ("t1", 3, "nm2", "director", None, None), ("t2", 2, "nm2", "director", None, None),
    ], SPECS["title_principals"].schema)
    akas = spark.createDataFrame([
        ("t1", 1, "One", "US", None, None, None, True), ("t1", 2, "Uno", "US", None, None, None, False),
        ("t2", 1, "Two", "FR", None, None, None, True), ("t2", 2, "Deux", None, None, None, None, False),
    ], SPECS["title_akas"].schema)
    return {"title_basics": titles, "title_ratings": ratings, "name_basics": people,
            "title_principals": credits, "title_akas": akas}


def test_genre_ratings(tables):
    got = reports.genre_ratings(tables["title_basics"], tables["title_ratings"]).collect()
    assert [tuple(r) for r in got] == [("Comedy", 1, 8.0, 100), ("Drama", 2, 7.0, 150)]


def test_actor_ratings_weigh_repeated_credits(tables):
    got = reports.actor_ratings(tables["name_basics"], tables["title_principals"], tables["title_ratings"],
                                min_titles=2).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.nconst, r.actor_name, r.num_movies, r.total_votes) == ("nm1", "Ann", 2, 250)
    assert r.avg_rating == pytest.approx((8 + 8 + 6) / 3)
    assert reports.actor_ratings(tables["name_basics"], tables["title_principals"],
                                 tables["title_ratings"]).count() == 0


def test_director_ratings_keep_namesakes_apart(tables):
    got = reports.director_ratings(tables["name_basics"], tables["title_principals"], tables["title_ratings"],
                                   min_titles=2).collect()
    assert [(r.nconst, r.director_name, r.num_movies, r.total_votes) for r in got] == [("nm2", "Ann", 2, 150)]


def test_country_and_original_title_ratings(tables):
    got = reports.country_ratings(tables["title_akas"], tables["title_ratings"]).collect()
    assert [tuple(r) for r in got] == [("US", 1, 8.0, 200), ("FR", 1, 6.0, 50)]
    orig = {r.isOriginalTitle: tuple(r)[1:] for r in
            reports.original_title_ratings(tables["title_akas"], tables["title_ratings"]).collect()}
    assert orig == {True: (2, 7.0, 150), False: (2, 7.0, 150)}


def test_top_global_ratings_order_and_type(tables):
    got = reports.top_global_ratings(tables["title_basics"], tables["title_ratings"]).collect()
    assert [r.tconst for r in got] == ["t1", "t2"]
    assert got[0].genres == ["Drama", "Comedy"]


def test_no_ratings_means_empty_reports(tables, spark):
    empty = tables["title_ratings"].limit(0)
    assert reports.genre_ratings(tables["title_basics"], empty).count() == 0
    assert reports.top_global_ratings(tables["title_basics"], empty).count() == 0
