"""Learned jobs judged on held-out data."""

from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.operators import learning
from reelcat.schema import SPECS
from tests.conftest import data_root


def test_rating_prediction_not_worse_than_the_mean(spark):
    root = data_root("sf0.01")
    pred = jobs.rating_prediction(spark, root).persist()
    ratings = jobs.Snapshot(spark, root).clean("title_ratings")
    held = ratings.where(learning.is_held_out(F.col("tconst")))
    assert pred.count() == held.count() == pred.select("tconst").distinct().count()
    mean = ratings.where(~learning.is_held_out(F.col("tconst"))).agg(F.avg("averageRating")).first()[0]
    m = pred.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("model"),
                 F.sqrt(F.avg((F.lit(float(mean)) - F.col("actual")) ** 2)).alias("mean")).first()
    assert m["model"] <= 1.02 * m["mean"]


def test_genre_prediction_recovers_a_planted_signal(spark):
    # Made-up titles: the word "zombie" marks Horror, "laugh" marks Comedy.
    rows = []
    for i in range(60):
        word, genre = ("zombie", "Horror") if i % 2 else ("laugh", "Comedy")
        genres = None if i >= 50 else [genre]
        rows.append((f"t{i}", "movie", f"The {word} {i}", "x", False, 2000, None, 90, genres))
    titles = spark.createDataFrame(rows, SPECS["title_basics"].schema)
    credits = spark.createDataFrame([], SPECS["title_principals"].schema)
    got = learning.genre_prediction(titles, credits).where("rank = 1").collect()
    assert len(got) == 10
    for r in got:
        expected = "Horror" if int(r.tconst[1:]) % 2 else "Comedy"
        assert r.genre == expected and r.probability > 0.5


def test_title_clusters_assign_every_title_once(spark):
    titles = jobs.Snapshot(spark, data_root("sf0.001")).clean("title_basics")
    got = learning.title_clusters(titles, k=4)
    assert got.count() == titles.count() == got.select("tconst").distinct().count()
    assert {r.cluster for r in got.collect()} <= set(range(4))


def test_genre_prediction_reads_its_credits_once(spark):
    # Made-up titles and credits; every read of a credit is counted.
    titles = spark.createDataFrame([(f"t{i}", "movie", f"Title {i}", "x", False, 2000, None, 90, None if i > 30 else ["Drama"]) for i in range(40)],
                                   SPECS["title_basics"].schema)
    reads = spark.sparkContext.accumulator(0)

    def counted(credit):
        reads.add(1)
        return credit

    rows = spark.sparkContext.parallelize([(f"t{i}", 1, f"n{i % 5}", "actor", None, None) for i in range(40)]).map(counted)
    credits = spark.createDataFrame(rows, SPECS["title_principals"].schema)
    assert learning.genre_prediction(titles, credits).where("rank = 1").count() == 9
    assert reads.value == 40
