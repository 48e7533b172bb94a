"""Constraint checks and cascades over the catalogue tables.

Parquet enforces neither required columns, primary keys nor references, so
these jobs do.  Each check returns its findings as a DataFrame: required
columns are counted in one aggregate pass per table, repeated keys by one
sort per table, and missing references by pre-aggregating each child
column before an anti-join, so a value held by millions of rows travels as
one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions import (
    NULL_TOKENS,
    apply_null_tokens,
    coerce_integer_violation,
    strict_boolean_violation,
    strict_integer_violation,
    strict_rating_violation,
)
from reelcat.operators.cleaning import key_text, nth_of_key
from reelcat.schema import LOAD_ORDER, SPECS, children_of


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, parts)


def _unpivot_one_row(row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``names`` into (label, value) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(n).alias(value)) for n in names])
    return row.select(F.inline(pairs))


def check_not_null(rows_by_table: dict[str, DataFrame]) -> DataFrame:
    """Per table and required column, the number of null rows (zero when none)."""
    parts = []
    for spec in LOAD_ORDER:
        rows = rows_by_table[spec.name]
        counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
        parts.append(_unpivot_one_row(counts, list(spec.required), "column_name", "null_rows")
                     .select(F.lit(spec.name).alias("table_name"), "column_name", "null_rows"))
    return _union(parts)


def check_primary_key(rows_by_table: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur more than once or have a null part, with their count."""
    parts = []
    for spec in LOAD_ORDER:
        key = [F.col(k) for k in spec.key]
        any_null = reduce(lambda a, b: a | b, [k.isNull() for k in key])
        numbered = rows_by_table[spec.name].select(*spec.key, nth_of_key(spec.key).alias("nth"))
        parts.append(numbered.where((F.col("nth") > 1) | any_null).groupBy(*spec.key).agg(F.max("nth").cast("long").alias("occurrences"))
                     .select(F.lit(spec.name).alias("table_name"), key_text(key).alias("key_text"), "occurrences"))
    return _union(parts)


def check_foreign_key(raw: dict[str, DataFrame]) -> DataFrame:
    """Per reference and missing parent value, the child rows holding it.

    All references to a parent are checked together, so its keys are read once.
    """
    references = [(spec, ref) for spec in LOAD_ORDER for ref in spec.references]
    parts = []
    for parent, column in sorted({(ref.parent, ref.parent_column) for _, ref in references}):
        held = _union([apply_null_tokens(raw[spec.name].select(F.col(ref.column).alias("missing_key"))).select(
            F.lit(f"{spec.name}.{ref.column}").alias("child"), "missing_key") for spec, ref in references if ref.parent == parent])
        counted = held.where("missing_key is not null").groupBy("child", "missing_key").agg(F.count(F.lit(1)).alias("child_rows"))
        keys = apply_null_tokens(raw[parent].select(F.col(column).alias("missing_key")))
        parts.append(counted.join(keys, "missing_key", "left_anti").select("child", "missing_key", "child_rows"))
    return _union(parts)


# Columns checked by the strict load, with the rule that applies to each.
STRICT_CHECKS = {
    "title_basics": {"startYear": coerce_integer_violation, "endYear": coerce_integer_violation,
                     "runtimeMinutes": coerce_integer_violation},
    "name_basics": {"birthYear": strict_integer_violation, "deathYear": strict_integer_violation},
    "title_akas": {"ordering": strict_integer_violation, "isOriginalTitle": strict_boolean_violation},
    "title_principals": {"ordering": strict_integer_violation},
    "title_episode": {"seasonNumber": coerce_integer_violation, "episodeNumber": coerce_integer_violation},
    "title_ratings": {"averageRating": strict_rating_violation, "numVotes": coerce_integer_violation},
}


def check_strict_casts(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw value a strict typed load would refuse, with its number of rows."""
    parts = []
    for table, rules in STRICT_CHECKS.items():
        df = apply_null_tokens(raw[table].select(*rules))
        bad = F.array_compact(F.array(*[
            F.when(rule(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c, rule in rules.items()]))
        found = df.select(F.explode(bad).alias("v")).select("v.column_name", "v.raw_value")
        parts.append(found.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "rows"))
    return _union(parts)


def null_token_profile(raw: dict[str, DataFrame], tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """How each raw column marks missing values: rows per null token and real null.

    Each row contributes one small record per field that holds a token or a
    real null; the records are counted per (column, token) with map-side
    combining, so only a handful of rows per task reach the shuffle.
    """
    parts = []
    for spec in LOAD_ORDER:
        marks = F.array_compact(F.array(*[
            F.when(F.col(c).isNull() | F.col(c).isin(list(tokens)),
                   F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit("<null>")).alias("token")))
            for c in spec.columns]))
        found = raw[spec.name].select(F.explode(marks).alias("m")).select("m.column_name", "m.token")
        parts.append(found.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(spec.name).alias("table_name"), "column_name", "token", "rows"))
    return _union(parts)


def default_deleted_ids(titles: DataFrame) -> DataFrame:
    """Ids to delete when none are given: every title whose startYear is null."""
    return titles.where(F.col("startYear").isNull()).select(F.col("tconst").alias("id"))


def cascade_delete(tables: dict[str, DataFrame], deleted_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove the given title and person ids and, one level deep, rows naming them.

    ``deleted_ids`` has one column ``id``.  Title ids remove title rows and the
    akas, crew, ratings and credits of the title and episodes whose series it
    is; person ids remove the person and their credits.  Ids inside lists stay.
    """
    ids = deleted_ids.select(F.col("id").alias("_id")).where(F.col("_id").isNotNull())

    def without(df: DataFrame, column: str) -> DataFrame:
        return df.join(ids, df[column] == ids["_id"], "left_anti")

    out = {
        "title_basics": without(tables["title_basics"], "tconst"),
        "name_basics": without(tables["name_basics"], "nconst"),
        "title_crew": without(tables["title_crew"], "tconst"),
        "title_episode": without(tables["title_episode"], "parentTconst"),
        "title_principals": without(without(tables["title_principals"], "tconst"), "nconst"),
        "title_ratings": without(tables["title_ratings"], "tconst"),
        "title_akas": without(tables["title_akas"], "titleId"),
    }
    return {spec.name: out[spec.name] for spec in LOAD_ORDER}


def truncate_cascade(tables: dict[str, DataFrame], table: str = "title_basics") -> dict[str, DataFrame]:
    """Empty ``table`` and every table referencing it; the rest stay unchanged."""
    if table not in SPECS:
        raise ValueError(f"unknown table {table!r}")
    emptied = {table} | {c.name for c in children_of(table)}
    return {spec.name: (tables[spec.name].limit(0) if spec.name in emptied else tables[spec.name])
            for spec in LOAD_ORDER}
