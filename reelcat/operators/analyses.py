"""Catalogue analyses over cleaned tables.

All of these are joins and groupings.  Counts of distinct values are taken in
two grouping steps (first per group and value, then per group), so every step
combines map-side and a group that holds a large share of the rows is reduced
before it is shuffled.  Top-k per group uses a ranking window with a limit,
which Spark plans as a partial per-task limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.reports import popular_titles

ACTOR_CATEGORIES = ("actor", "actress")
ARCHIVE_CATEGORIES = ("archive_footage", "archive_sound")


def _tenths(col: str = "averageRating"):
    return (F.col(col) * 10).cast("long")


def _mean_rating(tenths_sum: str, count: str):
    return F.when(F.col(count) > 0, F.col(tenths_sum) / (F.col(count) * 10.0))


def series_episode_summary(episodes: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series: episodes, seasons, rated episodes, their mean rating and votes."""
    rated = episodes.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
    per_season = rated.groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("_eps"),
        F.count("averageRating").alias("_rated"),
        F.sum(_tenths()).alias("_tenths"),
        F.sum(F.col("numVotes").cast("long")).alias("_votes"),
    )
    per_series = per_season.groupBy("parentTconst").agg(
        F.sum("_eps").alias("episodes"),
        F.count("seasonNumber").alias("seasons"),
        F.sum("_rated").alias("rated_episodes"),
        F.sum("_tenths").alias("_tenths"),
        F.sum("_votes").alias("episode_votes"),
    )
    named = per_series.join(titles.select(F.col("tconst").alias("parentTconst"), "primaryTitle"),
                            "parentTconst", "left")
    return named.select(
        F.col("parentTconst").alias("series_tconst"),
        F.col("primaryTitle").alias("series_title"),
        "episodes", "seasons", "rated_episodes",
        _mean_rating("_tenths", "rated_episodes").alias("avg_episode_rating"),
        F.when(F.col("rated_episodes") > 0, F.col("episode_votes")).alias("episode_votes"),
    )


def episode_numbering_gaps(episodes: DataFrame) -> DataFrame:
    """Seasons whose episode numbers have holes (below the highest) or repeats."""
    numbered = episodes.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull())
    per_number = numbered.groupBy("parentTconst", "seasonNumber", "episodeNumber").agg(
        F.count(F.lit(1)).alias("_n"))
    per_season = per_number.groupBy("parentTconst", "seasonNumber").agg(
        F.max("episodeNumber").alias("max_episode"),
        F.count_if(F.col("episodeNumber") >= 1).alias("_present"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats"),
    )
    out = per_season.select(
        F.col("parentTconst").alias("series_tconst"),
        F.col("seasonNumber").alias("season"),
        "max_episode",
        F.greatest(F.col("max_episode").cast("long") - F.col("_present"), F.lit(0).cast("long")).alias("missing"),
        "repeats",
    )
    return out.where((F.col("missing") > 0) | (F.col("repeats") > 0))


def person_filmography(credits: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person and credited title, with the credit kinds held on it."""
    pairs = credits.groupBy("nconst", "tconst").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("credits"),
    )
    out = (pairs.join(people.select("nconst", "primaryName"), "nconst", "left")
           .join(titles.select("tconst", "primaryTitle", "titleType", "startYear"), "tconst", "left"))
    return out.select("nconst", "primaryName", "tconst", "primaryTitle", "titleType", "startYear",
                      "categories", "credits")


def career_span(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """First and last start year of each person's credited titles, and the span."""
    dated = titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    per_title = credits.select("nconst", "tconst").join(dated, "tconst").groupBy("nconst", "tconst").agg(
        F.min("startYear").alias("_year"))
    out = per_title.groupBy("nconst").agg(
        F.min("_year").alias("first_year"), F.max("_year").alias("last_year"),
        F.count(F.lit(1)).alias("titles"))
    return out.select("nconst", "first_year", "last_year",
                      (F.col("last_year") - F.col("first_year")).alias("span_years"), "titles")


def collaboration_pairs(credits: DataFrame, ratings: DataFrame, min_shared: int = 2) -> DataFrame:
    """Actor and director pairs sharing at least ``min_shared`` titles, with their mean rating.

    Pairs are formed inside each title, whose credit list is short; the pair
    counts are then reduced per pair, so no person's full credit list is ever
    paired with another's.
    """
    actors = (credits.where(F.col("category").isin(list(ACTOR_CATEGORIES)))
              .select("tconst", F.col("nconst").alias("actor_nconst")).distinct())
    directors = (credits.where(F.col("category") == "director")
                 .select("tconst", F.col("nconst").alias("director_nconst")).distinct())
    pairs = actors.join(directors, "tconst").where(F.col("actor_nconst") != F.col("director_nconst"))
    rated = pairs.join(ratings.select("tconst", "averageRating"), "tconst", "left")
    out = rated.groupBy("actor_nconst", "director_nconst").agg(
        F.count(F.lit(1)).alias("shared_titles"),
        F.sum(_tenths()).alias("_tenths"),
        F.count("averageRating").alias("_rated"),
    )
    return out.where(F.col("shared_titles") >= min_shared).select(
        "actor_nconst", "director_nconst", "shared_titles", _mean_rating("_tenths", "_rated").alias("avg_rating"))


def _distinct_genres(titles: DataFrame) -> DataFrame:
    return titles.select("tconst", F.explode(F.array_distinct("genres")).alias("genre"))


def genre_cooccurrence(titles: DataFrame) -> DataFrame:
    """Number of titles holding each unordered pair of different genres."""
    g = F.array_sort(F.array_distinct("genres"))
    pairs = F.flatten(F.transform(g, lambda x, i: F.transform(
        F.filter(g, lambda y, j: j > i), lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))))
    exploded = titles.where(F.size("genres") > 1).select(F.explode(pairs).alias("p"))
    return exploded.groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("titles"))


def genre_decade_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and votes of rated titles per genre and decade of release."""
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade")
    dated = titles.where(F.col("startYear").isNotNull()).select(
        "tconst", decade, F.explode(F.array_distinct("genres")).alias("genre"))
    rated = dated.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    out = rated.groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("num_titles"),
        F.sum(_tenths()).alias("_tenths"),
        F.sum(F.col("numVotes").cast("long")).alias("total_votes"),
    )
    return out.select("genre", "decade", "num_titles", _mean_rating("_tenths", "num_titles").alias("avg_rating"),
                      "total_votes")


def weighted_rating_ranking(titles: DataFrame, ratings: DataFrame, limit: int = 250,
                            title_type: str = "movie") -> DataFrame:
    """Movies ranked by a vote-weighted rating shrunk toward the overall mean."""
    means = ratings.agg(F.avg("numVotes").alias("m"), (F.sum(_tenths()) / (F.count(F.lit(1)) * 10.0)).alias("c"))
    m = means.select("m").scalar()
    c = means.select("c").scalar()
    movies = titles.where(F.col("titleType") == title_type).select("tconst", "primaryTitle")
    rated = movies.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    v, r = F.col("numVotes").cast("double"), F.col("averageRating").cast("double")
    scored = rated.withColumn("weighted_rating", v / (v + m) * r + m / (v + m) * c)
    return (scored.orderBy(F.desc("weighted_rating"), F.desc("numVotes"), F.asc("tconst")).limit(limit)
            .select("tconst", "primaryTitle", "averageRating", "numVotes", "weighted_rating"))


def region_language_matrix(akas: DataFrame) -> DataFrame:
    """Alternate-title rows and distinct titles per (region, language), nulls grouped."""
    per_title = akas.groupBy("region", "language", "titleId").agg(F.count(F.lit(1)).alias("_n"))
    return per_title.groupBy("region", "language").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("titles"))


def top_titles_per_genre(titles: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated popular titles of each genre."""
    rows = _distinct_genres(titles).join(popular_titles(ratings), "tconst")
    w = Window.partitionBy("genre").orderBy(F.desc("averageRating"), F.desc("numVotes"), F.asc("tconst"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "tconst", "averageRating", "numVotes")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rated titles and their votes for every rating value."""
    return ratings.groupBy("averageRating").agg(
        F.count(F.lit(1)).alias("titles"), F.sum(F.col("numVotes").cast("long")).alias("votes"))


def most_credited_people(credits: DataFrame, people: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` people with the most credit rows, with their distinct titles."""
    per_title = credits.groupBy("nconst", "tconst").agg(F.count(F.lit(1)).alias("_n"))
    per_person = per_title.groupBy("nconst").agg(F.sum("_n").alias("credits"), F.count(F.lit(1)).alias("titles"))
    top = per_person.orderBy(F.desc("credits"), F.asc("nconst")).limit(limit)
    named = top.join(people.select("nconst", "primaryName"), "nconst", "left")
    return named.select("nconst", "primaryName", "credits", "titles").orderBy(F.desc("credits"), F.asc("nconst"))


def credits_by_category(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Credits, distinct people and distinct titles per (category, titleType).

    People and titles are each counted in two steps, first per person or title,
    so no row is copied for a second distinct count.
    """
    groups, types = ["category", "titleType"], titles.select("tconst", "titleType")
    per_title = credits.groupBy("category", "tconst").agg(F.count(F.lit(1)).alias("n")).join(types, "tconst")
    title_counts = per_title.groupBy(*groups).agg(F.sum("n").alias("credits"), F.count(F.lit(1)).alias("titles"))
    per_person = credits.select("tconst", "nconst", "category").join(types, "tconst").select(*groups, "nconst").distinct()
    people_counts = per_person.groupBy(*groups).agg(F.count("nconst").alias("people"))
    return title_counts.join(people_counts, groups).select(*groups, "credits", "people", "titles")


def adult_share_by_genre(titles: DataFrame) -> DataFrame:
    """Titles per genre and the share of them marked adult."""
    rows = titles.select("isAdult", F.explode(F.array_distinct("genres")).alias("genre"))
    out = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"),
                                    F.count_if(F.col("isAdult")).alias("adult_titles"))
    return out.withColumn("adult_share", F.col("adult_titles") / F.col("titles"))


def explode_crew(crew: DataFrame) -> DataFrame:
    """One row per title, role and list position of the crew lists."""
    def one(column: str, role: str) -> DataFrame:
        return crew.select("tconst", F.posexplode(column).alias("pos", "nconst")).select(
            "tconst", F.lit(role).alias("role"), (F.col("pos") + 1).cast("int").alias("position"), "nconst")
    return one("directors", "director").unionAll(one("writers", "writer"))


# A JSON array of JSON strings, and nothing else.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
JSON_STRING_ARRAY = rf"^\s*\[\s*(?:{_JSON_STRING}\s*(?:,\s*{_JSON_STRING}\s*)*+)?\]\s*$"


def parse_characters(credits: DataFrame) -> DataFrame:
    """One row per role name of each credit's JSON list of characters."""
    valid = credits.where(F.col("characters").rlike(JSON_STRING_ARRAY))
    roles = F.from_json("characters", "array<string>")
    return valid.select("tconst", "ordering", "nconst", F.posexplode(roles).alias("pos", "role")).select(
        "tconst", "ordering", "nconst", (F.col("pos") + 1).cast("int").alias("position"), "role")


def title_type_year_summary(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type and start year: titles, rated titles, their mean rating and votes."""
    rows = titles.where(F.col("startYear").isNotNull()).select("tconst", "titleType", "startYear").join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
    out = rows.groupBy("titleType", "startYear").agg(
        F.count(F.lit(1)).alias("titles"), F.count("averageRating").alias("rated_titles"),
        F.sum(_tenths()).alias("_tenths"), F.sum(F.col("numVotes").cast("long")).alias("total_votes"))
    return out.select("titleType", "startYear", "titles", "rated_titles",
                      _mean_rating("_tenths", "rated_titles").alias("avg_rating"), "total_votes")


def season_rating_trend(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series and season: episodes, rated episodes and their mean rating and votes."""
    rows = episodes.where(F.col("seasonNumber").isNotNull()).join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
    out = rows.groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("episodes"), F.count("averageRating").alias("rated_episodes"),
        F.sum(_tenths()).alias("_tenths"), F.sum(F.col("numVotes").cast("long")).alias("total_votes"))
    return out.select(F.col("parentTconst").alias("series_tconst"), F.col("seasonNumber").alias("season"),
                      "episodes", "rated_episodes", _mean_rating("_tenths", "rated_episodes").alias("avg_rating"),
                      "total_votes")


def _people_text(role: str) -> Column:
    """Names of a title's people in one role, by their first credit, as one text."""
    people = F.array_sort(F.collect_list(F.when(F.col("role") == role, F.struct("first", "nconst", "primaryName"))))
    return F.nullif(F.array_join(F.transform(people, lambda p: p["primaryName"]), ", "), F.lit(""))


def title_overview(tables: dict[str, DataFrame], earlier: DataFrame | None = None) -> DataFrame:
    """One flat row per title: rating, people, regions and series, lists written as text.

    Unrated titles are not popular; a person credited several times in a role
    is named once.  ``earlier`` is an overview of the same tables but for the ratings;
    all else is then taken from it.
    """
    ratings = tables["title_ratings"]
    mean_votes = ratings.select(F.avg("numVotes")).scalar()
    unrated = _unrated_overview(tables) if earlier is None else earlier.drop("averageRating", "numVotes", "is_popular")
    return unrated.join(ratings, "tconst", "left").select(
        "tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres", "directors", "actors", "averageRating", "numVotes",
        F.coalesce(F.col("numVotes") >= mean_votes, F.lit(False)).alias("is_popular"),
        "regions", "series_title", "seasonNumber", "episodeNumber")


def _unrated_overview(tables: dict[str, DataFrame]) -> DataFrame:
    titles = tables["title_basics"]
    role = (F.when(F.col("category") == "director", "directors")
            .when(F.col("category").isin("actor", "actress"), "actors"))
    credited = tables["title_principals"].select("tconst", "nconst", "ordering", role.alias("role")).where(F.col("role").isNotNull())
    # Moved to their titles once, before both groupings.
    named = credited.join(tables["name_basics"].select("nconst", "primaryName"), "nconst").repartition("tconst")
    people = (named.groupBy("tconst", "role", "nconst", "primaryName").agg(F.min("ordering").alias("first")).groupBy("tconst")
              .agg(_people_text("directors").alias("directors"), _people_text("actors").alias("actors")))
    regions = (tables["title_akas"].where(F.col("region").isNotNull()).select(F.col("titleId").alias("tconst"), "region")
               .distinct().groupBy("tconst").agg(F.count(F.lit(1)).alias("regions")))
    series = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    episodes = tables["title_episode"].join(series, "parentTconst").drop("parentTconst")
    return (titles.join(people, "tconst", "left").join(regions, "tconst", "left")
            .join(episodes, "tconst", "left")
            .select("tconst", "titleType", "primaryTitle", "startYear", "runtimeMinutes",
                    F.when(F.size("genres") > 0, F.array_join("genres", ", ")).alias("genres"),
                    "directors", "actors", F.coalesce("regions", F.lit(0)).alias("regions"),
                    "series_title", "seasonNumber", "episodeNumber"))
