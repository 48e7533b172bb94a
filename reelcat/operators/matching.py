"""Match an outside list of names and years to catalogue titles, spelling slips included.

Names are compared after normalisation by their edit distance.  Comparing every
name of a year with every other would be quadratic, so a title's name is cut into
one piece more than there may be slips: one piece must then be whole in the other
name.  Of these pieces, take the first that has no more slips up to its end than
pieces before it.  It has as many slips on its left as pieces, and the rest on its
right, so it can only have moved by few places.  Entries are matched with no slips
first, then with one, then with two, each time only those still without a title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import normalise_text
from reelcat.session import checkpoint_dir

MOST_SLIPS = 2


def _piece(size: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a piece of a name of ``size`` characters."""
    start = (size * number / pieces).cast("int")
    return start, (size * (number + 1) / pieces).cast("int") - start


def _key(size: Column, number: int, text: Column) -> Column:
    return F.xxhash64(size, F.lit(number), text)


def title_keys(name: Column, slips: int) -> Column:
    """The pieces of a title's name."""
    size = F.length(name)
    cuts = [_piece(size, i, slips + 1) for i in range(slips + 1)]
    return F.array(*(_key(size, i, F.substring(name, start + 1, length)) for i, (start, length) in enumerate(cuts)))


def entry_keys(name: Column, slips: int) -> Column:
    """The pieces that a title within ``slips`` of this name may have in common with it."""
    keys = []
    for change in range(-slips, slips + 1):
        size = F.length(name) + change
        for i in range(slips + 1):
            start, length = _piece(size, i, slips + 1)
            left, right = i, slips - i  # slips on each side of the piece
            for shift in range(max(-left, -change - right), min(left, right - change) + 1):
                at = start + shift
                fits = (size >= 0) & (at >= 0) & (at + length <= F.length(name))
                keys.append(F.when(fits, _key(size, i, F.substring(name, at + 1, length))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def match_titles(entries: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalogue title that each of ``entries`` (``entry_id``, ``name``, ``year``) most likely means.

    Candidates start in the entry's year and have a primary or original title at
    most ``MOST_SLIPS`` inserted, deleted or replaced characters away.  The nearest
    one wins, then the one with most votes, then the smallest ``tconst``.  Returns
    the entry's columns with ``tconst`` and ``distance``, both null without a candidate.
    """
    # Of titles with the same name and year only the first choice can win.
    choice = F.struct((-F.coalesce("numVotes", F.lit(-1))).alias("order"), "tconst")
    named = titles.where(F.col("startYear").isNotNull()).join(ratings.select("tconst", "numVotes"), "tconst", "left").select(
        F.col("startYear").alias("year"), choice.alias("choice"), F.explode(F.array("primaryTitle", "originalTitle")).alias("name"))
    names = named.select("year", "choice", normalise_text(F.col("name")).alias("title")).where("title is not null").groupBy(
        "year", "title").agg(F.min("choice").alias("choice"))

    checkpoint_dir(titles.sparkSession)
    names = names.checkpoint()
    listed = entries.select("entry_id", "name", "year", normalise_text(F.col("name")).alias("wanted"))
    waiting = listed.select("year", "wanted").where("year is not null and wanted is not null").distinct()
    best = names.select("year", F.col("title").alias("wanted"), F.struct(F.lit(0).alias("distance"), "choice").alias("best"))
    matched = waiting.join(best, ["year", "wanted"], "left").checkpoint()
    found = matched.where("best is not null")
    for slips in range(1, MOST_SLIPS + 1):
        waiting = matched.where("best is null").drop("best")
        keyed = names.withColumn("key", F.explode(title_keys(F.col("title"), slips)))
        # A name has many keys, which Spark's size estimate leaves out: unhinted, it may send all of them through the driver.
        near = waiting.withColumn("key", F.explode(entry_keys(F.col("wanted"), slips))).hint("merge").join(keyed, ["year", "key"]).withColumn(
            "distance", F.levenshtein("wanted", "title", slips)).where("distance >= 0")
        best = near.groupBy("year", "wanted").agg(F.min(F.struct("distance", "choice")).alias("best"))
        matched = waiting.join(best, ["year", "wanted"], "left").checkpoint()
        found = found.unionByName(matched.where("best is not null"))
    return listed.join(found, ["year", "wanted"], "left").select(
        "entry_id", "name", "year", F.col("best.choice.tconst").alias("tconst"), F.col("best.distance").alias("distance"))
