"""Reports kept by sums equal reports computed anew, while ratings and their mean move both ways."""

import random

from pyspark.sql import functions as F

from reelcat.operators import report_upkeep as upkeep
from reelcat.operators import reports
from reelcat.schema import SPECS
from tests.compare import same_rows

TITLES = 60


def made_tables(spark):
    draw = random.Random(4)
    ids = [f"tt{i}" for i in range(TITLES)]
    rows = {
        "title_basics": [(t, draw.choice(["movie", "short"]), t.upper(), t, False, 2000, None, None, draw.choice([None, [], ["Drama"], ["Drama", "War"]])) for t in ids],
        "name_basics": [(f"nm{i}", f"Person {i}", None, None, [], []) for i in range(9)],
        "title_principals": [(t, o, f"nm{draw.randrange(9)}", draw.choice(["actor", "actress", "director", "self"]), None, None)
                             for t in ids for o in range(4)],
        "title_akas": [(t, o, "x", draw.choice([None, "FR", "US"]), None, None, None, o == 0) for t in ids for o in range(3)],
    }
    return {name: spark.createDataFrame(r, SPECS[name].schema) for name, r in rows.items()}


def test_sums_follow_changed_ratings(spark):
    tables, draw = made_tables(spark), random.Random(9)
    members = upkeep.memberships(tables).cache()
    types = tables["title_basics"].select("tconst", (F.col("titleType") == "movie").alias("movie"))
    ratings, old, old_mean, sums = {}, None, None, None
    for step, most in enumerate((1000, 20, 100000, 5)):
        changed = draw.sample(range(TITLES), 12 if step else 40)
        ratings |= {f"tt{i}": (draw.randrange(10, 100) / 10, draw.randrange(1, most)) for i in changed}
        frame = spark.createDataFrame([(t, *r) for t, r in ratings.items()], "tconst string, averageRating double, numVotes int").select(
            "tconst", F.col("averageRating").cast("decimal(3,1)").alias("averageRating"), "numVotes").join(types, "tconst")
        mean = frame.agg(F.avg("numVotes")).first()[0]
        if old is None:
            sums = upkeep.group_sums(members, frame.where(F.col("numVotes") >= mean).withColumn("sign", F.lit(1).cast("long")))
        else:
            ids = spark.createDataFrame([(f"tt{i}",) for i in changed], "tconst string")
            sums = upkeep.add_sums(sums, upkeep.group_sums(members, upkeep.moved_ratings(old, frame, ids, old_mean, mean)))
        sums = spark.createDataFrame(sums.collect(), sums.schema)
        found = upkeep.reports_from_sums(sums, frame, mean, tables["name_basics"].select("nconst", "primaryName"), tables["title_basics"])
        for name, expected in reports.all_views({**tables, "title_ratings": frame.drop("movie")}).items():
            assert found[name].columns == expected.columns
            same, why = same_rows(found[name].collect(), expected.collect())
            assert same, (step, name, why)
        old, old_mean = frame, mean
