"""Word index from title texts to titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions import normalise_text, word_tokens

PLACEHOLDER_TITLE = "Unknown Title"


def title_search_index(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """One row per (token, title) with the number of distinct title texts holding it.

    Texts are the primary and original titles and every alternate title; the
    fill-in placeholder is skipped.  Texts are normalised and deduplicated per
    title before tokenising, so each distinct text is tokenised once.
    """
    texts = (titles.select("tconst", F.col("primaryTitle").alias("text"))
             .unionAll(titles.select("tconst", F.col("originalTitle").alias("text")))
             .unionAll(akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("text"))))
    texts = texts.where(F.col("text").isNotNull() & (F.col("text") != PLACEHOLDER_TITLE))
    normalised = texts.select("tconst", normalise_text(F.col("text")).alias("text")).distinct()
    tokens = normalised.select("tconst", F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("token"))
    return tokens.groupBy("token", "tconst").agg(F.count(F.lit(1)).alias("sources")).select(
        "token", "tconst", "sources")
