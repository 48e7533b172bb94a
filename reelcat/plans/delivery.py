"""Load a later delivery into the published catalogue.

A delivery holds files of ratings, people and episodes.  Its valid rows replace the
published rows with their key or are added; everything else stays.  The changed
tables and the reports rebuilt from them are published together.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions.nulls import NULL_TOKENS
from reelcat.plans import refresh, snapshot
from reelcat.schema import TableSpec
from reelcat.sources import landing

REVIEW_AREA = "delivery_review"
ACTION = "_action"  # what the delivery did to a row; readers of the table don't see it


def merge_rows(current: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """``current`` with the rows of ``changes`` in the place of those with their key, and what became of each.

    ``_action`` is ``inserted``, ``updated`` or, if every column is the same, ``unchanged``; it is
    null for rows that the changes don't name.  Keys are unique on both sides.
    """
    key, = spec.key
    old, new = F.struct(*(f"old.{c}" for c in spec.columns)), F.struct(*(f"new.{c}" for c in spec.columns))
    named = F.col(f"new.{key}").isNotNull()
    action = F.when(~named, None).when(F.col(f"old.{key}").isNull(), "inserted").when(old == new, "unchanged").otherwise("updated")
    merged = current.alias("old").join(changes.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    return merged.select(*(F.when(named, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in spec.columns), action.alias(ACTION))


def apply_delivery(spark: SparkSession, lines: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS,
                   quoted: bool | None = True, area: str = refresh.CATALOG_AREA) -> DataFrame:
    """Apply a delivery's valid rows to the published catalogue; one row per applied row with its action.

    A file whose first line is missing or does not name its table's columns in order is
    refused whole.  Refused files, lines with too many fields and rows with problems are
    published for review before anything changes.  ``quoted`` tells whether double quotes
    enclose fields; None settles that for each file by what fits its lines.
    """
    catalog = refresh.read_catalog(spark, area)
    if not catalog:
        raise RuntimeError(f"nothing published in {area!r}")
    if quoted is None:
        lines, quoted = landing.with_own_quoting(lines), F.col("quoted")
    files = landing.check_headers(lines, quoted)
    usable = lines.join(files.where("accepted"), "file_name", "left_semi")
    titles = catalog["title_basics"]
    rows = {
        landing.TITLE_RATINGS: landing.typed_ratings_rows(usable, titles, null_tokens, quoted),
        landing.NAME_BASICS: landing.typed_name_rows(usable, null_tokens, quoted),
        landing.TITLE_EPISODE: landing.typed_episode_rows(usable, titles, null_tokens, quoted),
    }
    bad = reduce(DataFrame.unionByName, [found.where(F.size("problems") > 0).select(
        F.lit(spec.name).alias("table_name"), "file_name", "line_number", F.col(spec.key[0]).alias("id"), "problems") for spec, found in rows.items()])
    snapshot.write_snapshot(spark, REVIEW_AREA, {
        "refused_files": files.where("not accepted").select("file_name", F.lit("bad_header").alias("reason")),
        "rejected_lines": landing.quarantine_landing_lines(usable, quoted), "bad_rows": bad})

    replaced = {spec.name: merge_rows(catalog[spec.name], found.where(F.size("problems") == 0).select(*spec.columns), spec)
                for spec, found in rows.items()}
    published = refresh.republish(spark, replaced, area)
    return reduce(DataFrame.unionByName, [spark.read.parquet(published.tables[spec.name]).where(F.col(ACTION).isNotNull()).select(
        F.lit(spec.name).alias("table_name"), F.col(spec.key[0]).alias("id"), F.col(ACTION).alias("action")) for spec in rows])
