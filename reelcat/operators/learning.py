"""Learned catalogue jobs: rating regression, genre assignment and title clusters.

Features are built with DataFrame joins and aggregations and the models are
Spark ML estimators, so training and scoring are distributed like any job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions import normalise_text, word_tokens
from reelcat.session import checkpoint_dir

# Rated titles whose id ends in one of these digits are held out for scoring.
HELD_OUT_DIGITS = ("0", "5")
PERSON_PRIOR_WEIGHT = 5.0
# Ridge strengths tried by cross-validation.
RIDGE_GRID = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_held_out(tconst: Column) -> Column:
    return F.substring(tconst, -1, 1).isin(list(HELD_OUT_DIGITS))


def _person_encoding(credits: DataFrame, train: DataFrame) -> DataFrame:
    """Per title: mean over its people of their smoothed mean training rating.

    For a training title the title's own rating is left out of its people's
    means, so the feature carries no trace of the label it is used to learn.
    """
    mean = train.agg(F.avg("y")).first()[0] or 0.0
    people = credits.select("tconst", "nconst").distinct()
    rated = people.join(train.select("tconst", "y"), "tconst")
    per_person = rated.groupBy("nconst").agg(F.sum("y").alias("_s"), F.count(F.lit(1)).alias("_n"))
    joined = people.join(per_person, "nconst", "left").join(train.select("tconst", "y"), "tconst", "left")
    s = F.coalesce(F.col("_s"), F.lit(0.0)) - F.coalesce(F.col("y"), F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)) - F.when(F.col("y").isNotNull(), 1).otherwise(0)
    smoothed = (s + PERSON_PRIOR_WEIGHT * mean) / (n + PERSON_PRIOR_WEIGHT)
    return joined.groupBy("tconst").agg(F.avg(smoothed).alias("person_mean"),
                                        F.max(smoothed).alias("person_max"),
                                        F.count(F.lit(1)).alias("people"))


def rating_features(titles: DataFrame, ratings: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per rated title: label ``y``, a held-out flag and raw feature columns."""
    base = ratings.select("tconst", F.col("averageRating").cast("double").alias("y"),
                          F.log1p(F.col("numVotes").cast("double")).alias("log_votes"))
    rows = base.join(titles.select("tconst", "titleType", "isAdult", "startYear", "runtimeMinutes", "genres"),
                     "tconst", "left")
    rows = rows.withColumn("held_out", is_held_out(F.col("tconst")))
    train = rows.where(~F.col("held_out"))
    enc = _person_encoding(credits, train)
    mean = train.agg(F.avg("y")).first()[0] or 0.0
    return rows.join(enc, "tconst", "left").select(
        "tconst", "y", "held_out", "log_votes",
        F.coalesce("titleType", F.lit("unknown")).alias("titleType"),
        F.coalesce(F.col("isAdult").cast("double"), F.lit(0.0)).alias("adult"),
        F.coalesce(F.col("startYear").cast("double"), F.lit(2000.0)).alias("year"),
        F.col("startYear").isNull().cast("double").alias("no_year"),
        F.coalesce(F.log1p(F.col("runtimeMinutes").cast("double")), F.lit(0.0)).alias("log_runtime"),
        F.col("runtimeMinutes").isNull().cast("double").alias("no_runtime"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("person_mean", F.lit(mean)).alias("person_mean"),
        F.coalesce("person_max", F.lit(mean)).alias("person_max"),
        F.coalesce(F.col("people").cast("double"), F.lit(0.0)).alias("people"),
    )


def rating_prediction(titles: DataFrame, ratings: DataFrame, credits: DataFrame, seed: int = 11) -> DataFrame:
    """Train on rated titles that are not held out; predict every held-out rated title."""
    rows = rating_features(titles, ratings, credits)
    numeric = ["log_votes", "adult", "year", "no_year", "log_runtime", "no_runtime", "person_mean",
               "person_max", "people"]
    featurize = Pipeline(stages=[
        StringIndexer(inputCol="titleType", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type"], handleInvalid="keep"),
        CountVectorizer(inputCol="genres", outputCol="_genres", binary=True, minDF=1.0),
        VectorAssembler(inputCols=numeric + ["_type", "_genres"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ])
    rows = _cut(rows)
    if rows.where(~F.col("held_out")).limit(1).count() == 0:
        return rows.limit(0).select("tconst", F.col("y").alias("actual"), F.col("y").alias("predicted"))
    features = featurize.fit(rows.where(~F.col("held_out"))).transform(rows)
    features = _cut(features.select("tconst", "y", "held_out", "features"))
    # The ridge strength is chosen by cross-validation on the training titles:
    # weak attributes are shrunk toward the mean instead of fitting noise.
    regression = LinearRegression(featuresCol="features", labelCol="y", elasticNetParam=0.0,
                                  predictionCol="predicted")
    grid = ParamGridBuilder().addGrid(regression.regParam, list(RIDGE_GRID)).build()
    search = CrossValidator(estimator=regression, estimatorParamMaps=grid, numFolds=3, seed=seed, parallelism=4,
                            evaluator=RegressionEvaluator(labelCol="y", predictionCol="predicted", metricName="rmse"))
    model = search.fit(features.where(~F.col("held_out"))).bestModel
    scored = model.transform(features.where(F.col("held_out")))
    return scored.select("tconst", F.col("y").alias("actual"), F.least(F.greatest("predicted", F.lit(1.0)),
                                                                        F.lit(10.0)).alias("predicted"))


# Genre assignment ----------------------------------------------------------

SMOOTHING = 1.0
TOP_GENRES = 3
# Weights of the token evidence tried on the validation titles.
EVIDENCE_WEIGHTS = (0.0, 0.02, 0.05, 0.1, 0.25, 0.5, 1.0)


def _genre_tokens(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """(tconst, token): title words, type, runtime band and credited people."""
    words = titles.select("tconst", F.explode(F.array_distinct(word_tokens(normalise_text(F.col("primaryTitle")))))
                          .alias("w")).select("tconst", F.concat(F.lit("word:"), "w").alias("token"))
    kind = titles.select("tconst", F.concat(F.lit("type:"), F.coalesce("titleType", F.lit("?"))).alias("token"))
    band = titles.select("tconst", F.concat(F.lit("runtime:"), F.coalesce(
        (F.col("runtimeMinutes") / 15).cast("int").cast("string"), F.lit("?"))).alias("token"))
    people = credits.select("tconst", F.concat(F.lit("person:"), "nconst").alias("token"))
    return words.unionByName(kind).unionByName(band).unionByName(people).distinct()


def _genre_model(labelled: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Naive-Bayes statistics from labelled (tconst, genre) rows: token lifts and genre terms."""
    docs = labelled.join(tokens, "tconst")
    counts = docs.groupBy("token", "genre").agg(F.count(F.lit(1)).alias("c"))
    vocabulary = tokens.select("token").distinct().count()
    all_docs = max(labelled.count(), 1)
    stats = (docs.groupBy("genre").agg(F.count(F.lit(1)).alias("total"))
             .join(labelled.groupBy("genre").agg(F.count(F.lit(1)).alias("docs")), "genre")
             .select("genre", "docs", F.log(F.col("docs") / F.lit(float(all_docs))).alias("log_prior"),
                     F.log(F.col("total") + F.lit(SMOOTHING * vocabulary)).alias("log_norm")))
    lifts = counts.select("token", "genre", (F.log(F.col("c") + SMOOTHING) - F.log(F.lit(SMOOTHING))).alias("lift"))
    return lifts, stats


def _genre_evidence(ids: DataFrame, tokens: DataFrame, lifts: DataFrame, stats: DataFrame,
                    candidates: list[str]) -> DataFrame:
    """Per title and candidate genre: the log prior and the token evidence."""
    own = tokens.join(ids, "tconst")
    length = own.groupBy("tconst").agg(F.count(F.lit(1)).alias("length"))
    lifted = own.join(lifts, "token").groupBy("tconst", "genre").agg(F.sum("lift").alias("lift"))
    pairs = ids.select("tconst", F.explode(F.array(*[F.lit(g) for g in candidates])).alias("genre"))
    rows = (pairs.join(lifted, ["tconst", "genre"], "left").join(length, "tconst", "left").join(stats, "genre"))
    evidence = (F.coalesce(F.col("lift"), F.lit(0.0))
                + F.coalesce(F.col("length"), F.lit(0)) * (F.log(F.lit(SMOOTHING)) - F.col("log_norm")))
    return rows.select("tconst", "genre", F.col("log_prior").alias("prior"), evidence.alias("evidence"))


def _genres(stats: DataFrame) -> list[str]:
    """Every genre of the labelled titles: a short fixed vocabulary."""
    return [r.genre for r in stats.select("genre").orderBy("genre").collect()]


def genre_prediction(titles: DataFrame, credits: DataFrame, top: int = TOP_GENRES,
                     weights: tuple[float, ...] = EVIDENCE_WEIGHTS) -> DataFrame:
    """Rank likely genres for every title without genres (naive Bayes with a validated evidence weight).

    Each (title, genre) of titles with genres is a training document made of
    the title's tokens.  A title's score for a genre is its log prior plus a
    weight times the token evidence; the weight is the one that ranks a true
    genre first most often on a validation fifth of the labelled titles, so
    tokens that carry no information fall back to the prior.  Every genre is
    scored; ``probability`` normalises the scores over the genres ranked for a
    title.
    """
    tokens = _cut(_genre_tokens(titles, credits))  # read by both models and their scores
    labelled = titles.where(F.size("genres") > 0).select("tconst", F.explode(F.array_distinct("genres")).alias("genre"))
    validation = F.pmod(F.xxhash64("tconst"), F.lit(5)) == 0
    lifts, stats = _genre_model(labelled.where(~validation), tokens)
    pool = _genres(stats)
    truth = titles.where((F.size("genres") > 0) & validation).select("tconst", "genres")
    best_weight = 0.0
    if pool and truth.limit(1).count() > 0:
        evidence = _genre_evidence(truth.select("tconst"), tokens, lifts, stats, pool)
        tried = evidence.select("tconst", "genre", "prior", "evidence",
                                F.explode(F.array(*[F.lit(float(w)) for w in weights])).alias("w"))
        firsts = tried.groupBy("w", "tconst").agg(
            F.max_by("genre", F.col("prior") + F.col("w") * F.col("evidence")).alias("first"))
        hits = (firsts.join(truth, "tconst").groupBy("w")
                .agg(F.avg(F.array_contains("genres", F.col("first")).cast("double")).alias("hit")).collect())
        best_weight = max(hits, key=lambda r: (r["hit"], -r["w"]))["w"] if hits else 0.0
    lifts, stats = _genre_model(labelled, tokens)
    pool = _genres(stats)
    targets = titles.where(F.col("genres").isNull() | (F.size("genres") == 0)).select("tconst")
    if not pool:
        return targets.limit(0).select("tconst", F.lit(0).alias("rank"), F.lit("").alias("genre"),
                                       F.lit(0.0).alias("score"), F.lit(0.0).alias("probability"))
    scored = _genre_evidence(targets, tokens, lifts, stats, pool).select(
        "tconst", "genre", (F.col("prior") + F.lit(best_weight) * F.col("evidence")).alias("score"))
    w = Window.partitionBy("tconst").orderBy(F.desc("score"), F.asc("genre"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    norm = Window.partitionBy("tconst")
    return ranked.select("tconst", F.col("rank").cast("int").alias("rank"), "genre", "score",
                         (F.exp(F.col("score") - F.max("score").over(norm))
                          / F.sum(F.exp(F.col("score") - F.max("score").over(norm))).over(norm)).alias("probability"))


# Title clusters --------------------------------------------------------------

def title_clusters(titles: DataFrame, k: int = 12, seed: int = 7, max_iterations: int = 30) -> DataFrame:
    """Cluster titles by type, era, runtime and genre mix with k-means.

    A missing runtime counts as the median one and is marked by a small flag,
    so titles aren't drawn together only for lacking it.
    """
    median = F.coalesce(titles.select(F.percentile_approx("runtimeMinutes", 0.5)).scalar(), F.lit(0))
    rows = titles.select(
        "tconst", F.coalesce("titleType", F.lit("unknown")).alias("titleType"),
        F.coalesce(F.col("startYear").cast("double"), F.lit(2000.0)).alias("year"),
        F.log1p(F.coalesce("runtimeMinutes", median).cast("double")).alias("log_runtime"),
        F.col("runtimeMinutes").isNull().cast("double").alias("no_runtime"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="titleType", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type"], handleInvalid="keep"),
        CountVectorizer(inputCol="genres", outputCol="_genres", binary=True),
        VectorAssembler(inputCols=["year", "log_runtime"], outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_num_scaled", "no_runtime", "_type", "_genres"], outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iterations),
    ])
    if rows.limit(1).count() == 0:
        return rows.select("tconst", F.lit(0).alias("cluster"))
    model = pipeline.fit(rows)
    return model.transform(rows).select("tconst", F.col("cluster").cast("int").alias("cluster"))
