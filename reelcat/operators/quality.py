"""Data-quality findings across cleaned tables: dangling ids, disagreements,
implausible credits and likely duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions import normalise_text

ARCHIVE_CATEGORIES = ("archive_footage", "archive_sound")


def known_for_dangling(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Known-for list elements that name no existing title, with their position."""
    elements = people.select("nconst", F.posexplode("knownForTitles").alias("pos", "missing_tconst"))
    keys = titles.select(F.col("tconst").alias("_key"))
    missing = elements.join(keys, elements["missing_tconst"] == keys["_key"], "left_anti")
    return missing.select("nconst", (F.col("pos") + 1).cast("int").alias("position"), "missing_tconst")


def crew_vs_principals_directors(crew: DataFrame, credits: DataFrame) -> DataFrame:
    """(title, person) pairs that are directors in only one of crew lists and credits.

    Both sides are tagged and unioned, then reduced per pair: one aggregation
    instead of a full outer join.
    """
    from_crew = crew.select("tconst", F.explode("directors").alias("nconst")).select(
        "tconst", "nconst", F.lit(1).alias("_crew"), F.lit(0).alias("_credit"))
    from_credits = credits.where(F.col("category") == "director").select(
        "tconst", "nconst", F.lit(0).alias("_crew"), F.lit(1).alias("_credit"))
    both = from_crew.unionAll(from_credits).groupBy("tconst", "nconst").agg(
        F.max("_crew").alias("_in_crew"), F.max("_credit").alias("_in_credits"))
    one_side = both.where(F.col("_in_crew") != F.col("_in_credits"))
    return one_side.select("tconst", "nconst", F.when(F.col("_in_crew") == 1, "crew_only")
                           .otherwise("credits_only").alias("source"))


def profession_mismatch(credits: DataFrame, people: DataFrame) -> DataFrame:
    """(person, category) credits whose category is not among the person's professions."""
    per_category = credits.groupBy("nconst", "category").agg(F.count(F.lit(1)).alias("credits"))
    joined = per_category.join(people.select("nconst", "primaryProfession"), "nconst")
    return joined.where(~F.array_contains("primaryProfession", F.col("category"))).select(
        "nconst", "category", "credits")


def credits_after_death(credits: DataFrame, people: DataFrame, titles: DataFrame) -> DataFrame:
    """Credits on titles that started after the person's death year, archive material aside."""
    dead = people.where(F.col("deathYear").isNotNull()).select("nconst", F.col("deathYear").alias("death_year"))
    dated = titles.where(F.col("startYear").isNotNull()).select("tconst", F.col("startYear").alias("start_year"))
    rows = (credits.where(~F.col("category").isin(list(ARCHIVE_CATEGORIES)))
            .select("tconst", "ordering", "nconst", "category")
            .join(dead, "nconst").join(dated, "tconst"))
    return rows.where(F.col("start_year") > F.col("death_year")).select(
        "tconst", "ordering", "nconst", "category", "death_year", "start_year")


def namesake_groups(people: DataFrame) -> DataFrame:
    """Different people whose names match once case, accent encoding and spacing are ignored."""
    keyed = people.select("nconst", normalise_text(F.col("primaryName")).alias("name_key"))
    keyed = keyed.where((F.col("name_key") != "") & (F.col("name_key") != "unknown"))
    groups = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("people"),
                                           F.array_sort(F.collect_list("nconst")).alias("nconsts"))
    return groups.where(F.col("people") >= 2)


def duplicate_title_candidates(titles: DataFrame) -> DataFrame:
    """Titles sharing a normalised name, start year and title type."""
    keyed = titles.where(F.col("startYear").isNotNull()).select(
        "tconst", "startYear", "titleType", normalise_text(F.col("primaryTitle")).alias("title_key"))
    keyed = keyed.where((F.col("title_key") != "") & (F.col("title_key") != "unknown title"))
    groups = keyed.groupBy("title_key", "startYear", "titleType").agg(
        F.count(F.lit(1)).alias("titles"), F.array_sort(F.collect_list("tconst")).alias("tconsts"))
    return groups.where(F.col("titles") >= 2)
