"""Distribution sketches and sampling.

Quantiles use Spark's mergeable quantile summaries and distinct counts use
HyperLogLog++, both combined map-side, so a large group is never gathered in
one task.  Sampling hashes each key with a seed, so the sample does not depend
on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNTIME_QUANTILES = (0.5, 0.9, 0.99)
VOTE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def runtime_quantiles_by_type(titles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile runtime per title type."""
    timed = titles.where(F.col("runtimeMinutes").isNotNull())
    q = F.percentile_approx("runtimeMinutes", list(RUNTIME_QUANTILES), accuracy)
    out = timed.groupBy("titleType").agg(F.count(F.lit(1)).alias("runtimes"), q.alias("_q"))
    return out.select("titleType", "runtimes", *[F.col("_q")[i].cast("int").alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])


def vote_quantiles(ratings: DataFrame, quantiles: tuple[float, ...] = VOTE_QUANTILES,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Vote counts at the requested quantiles over all rated titles."""
    agg = ratings.agg(F.percentile_approx("numVotes", list(quantiles), accuracy).alias("_v"),
                      F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("votes"))), "n").select(
        F.col("q").cast("double").alias("q"), F.col("votes").cast("int").alias("votes"), "n")


def approx_distinct_people_by_genre(credits: DataFrame, titles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct people credited on titles of each genre."""
    genres = titles.select("tconst", F.explode(F.array_distinct("genres")).alias("genre"))
    rows = credits.select("tconst", "nconst").join(genres, "tconst")
    return rows.groupBy("genre").agg(F.approx_count_distinct("nconst", rsd).alias("people"))


def stratified_title_sample(titles: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each title kept independently with probability ``fraction``, reproducibly per seed."""
    u = (F.xxhash64(F.col("tconst"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    return titles.where(u < fraction).select("tconst", "titleType", "primaryTitle", "startYear")
