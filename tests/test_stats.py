"""Sketch accuracy and sampling bounds against exact answers."""

import math

from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.operators import stats
from tests.conftest import data_root


def _brackets(values, v, q, n):
    below_eq = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return below - 0.01 * n <= q * n <= below_eq + 0.01 * n


def test_runtime_quantiles(spark):
    titles = jobs.Snapshot(spark, data_root("sf0.01")).clean("title_basics")
    got = stats.runtime_quantiles_by_type(titles).collect()
    values = {}
    for r in titles.where(F.col("runtimeMinutes").isNotNull()).select("titleType", "runtimeMinutes").collect():
        values.setdefault(r.titleType, []).append(r.runtimeMinutes)
    assert {r.titleType for r in got} == set(values)
    for r in got:
        vs = values[r.titleType]
        assert r.runtimes == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs and _brackets(vs, v, q, len(vs))


def test_vote_quantiles(spark):
    ratings = jobs.Snapshot(spark, data_root("sf0.01")).clean("title_ratings")
    votes = [r.numVotes for r in ratings.select("numVotes").collect()]
    for r in stats.vote_quantiles(ratings).collect():
        assert r.n == len(votes) and r.votes in votes and _brackets(votes, r.votes, r.q, len(votes))


def test_distinct_people_estimate_within_three_percent(spark):
    snap = jobs.Snapshot(spark, data_root("sf0.01"))
    credits, titles = snap.clean("title_principals"), snap.clean("title_basics")
    got = {r.genre: r.people for r in stats.approx_distinct_people_by_genre(credits, titles).collect()}
    exact = {r.genre: r.people for r in credits.join(titles.select("tconst", F.explode("genres").alias("genre")),
                                                     "tconst").groupBy("genre")
             .agg(F.count_distinct("nconst").alias("people")).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.03 * n


def test_sample_is_reproducible_and_proportional(spark):
    titles = jobs.Snapshot(spark, data_root("sf0.1")).clean("title_basics")
    a = stats.stratified_title_sample(titles, 0.01, seed=5)
    b = stats.stratified_title_sample(titles.repartition(7), 0.01, seed=5)
    ids = [r.tconst for r in a.collect()]
    assert sorted(ids) == sorted(r.tconst for r in b.collect()) and len(ids) == len(set(ids))
    totals = {r.titleType: r["count"] for r in titles.groupBy("titleType").count().collect()}
    kept = {r.titleType: r["count"] for r in a.groupBy("titleType").count().collect()}
    for t, n in totals.items():
        k = kept.get(t, 0)
        assert abs(k - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1
