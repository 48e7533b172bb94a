"""The flat title table on a few made-up rows, with the answers worked out by hand."""

from decimal import Decimal

from reelcat.operators.analyses import title_overview
from reelcat.schema import SPECS


def test_title_overview(spark):
    # Made up: a series with two directors of one name, its unrated episode, and a bare title.
    rows = {
        "title_basics": [("s", "tvSeries", "Show", "Show", False, 2000, None, 50, ["Drama", "Crime"]),
                         ("e", "tvEpisode", "Pilot", "Pilot", False, None, None, None, None),
                         ("b", "movie", "Bare", "Bare", False, None, None, None, None)],
        "name_basics": [("n1", "Ann", None, None, [], []), ("n2", "Ann", None, None, [], []), ("n3", "Cy", None, None, [], [])],
        "title_principals": [("s", 3, "n1", "director", None, None), ("s", 1, "n2", "director", None, None),
                             ("s", 2, "n3", "actor", None, None), ("s", 5, "n1", "actress", None, None),
                             ("s", 4, "n3", "actor", None, None), ("s", 6, "n3", "writer", None, None)],
        "title_ratings": [("s", Decimal("8.1"), 10), ("b", Decimal("5.0"), 2)],
        "title_akas": [("s", 1, "x", "US", None, None, None, True), ("s", 2, "y", "US", None, None, None, False),
                       ("s", 3, "z", "FR", None, None, None, False), ("s", 4, "w", None, None, None, None, False)],
        "title_episode": [("e", "s", 1, 2)],
    }
    tables = {name: spark.createDataFrame(data, SPECS[name].schema) for name, data in rows.items()}
    got = {r.tconst: tuple(r)[5:] for r in title_overview(tables).collect()}
    assert got == {
        "s": ("Drama, Crime", "Ann, Ann", "Cy, Ann", Decimal("8.1"), 10, True, 2, None, None, None),
        "e": (None, None, None, None, None, False, 0, "Show", 1, 2),
        "b": (None, None, None, Decimal("5.0"), 2, False, 0, None, None, None),
    }


def test_new_ratings_need_only_the_earlier_overview(spark):
    tables = {name: spark.createDataFrame([], spec.schema) for name, spec in SPECS.items()}
    tables["title_basics"] = spark.createDataFrame([(t, "movie", t, t, False, 2000, None, 90, ["Drama"]) for t in ("t1", "t2", "t3")], SPECS["title_basics"].schema)
    rated = lambda *rows: tables | {"title_ratings": spark.createDataFrame([(t, Decimal(r), n) for t, r, n in rows], SPECS["title_ratings"].schema)}
    earlier, new = title_overview(rated(("t1", "5.0", 10), ("t2", "6.0", 20))), rated(("t2", "7.0", 5), ("t3", "8.0", 50))
    ratings_only = {"title_ratings": new["title_ratings"]}
    assert sorted(map(tuple, title_overview(ratings_only, earlier).collect())) == sorted(map(tuple, title_overview(new).collect()))
