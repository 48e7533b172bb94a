"""Clean raw catalogue tables into typed tables.

Each cleaner takes raw all-string DataFrames, applies the null tokens, types
and fills every column in one projection and flags the rows that a strict
load would refuse.  Table-level rules (repeated keys, references to missing
parents) are joins and aggregates over the typed rows.  A table with any
violation is rejected: :meth:`CleanedTable.accepted` then raises an error.

Orphan credits and orphan alternate titles are dropped (semi-joins against
the parent keys); orphans anywhere else reject the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions import (
    apply_null_tokens,
    coerce_integer,
    coerce_integer_violation,
    flag_is_one,
    split_trim_list,
    split_trim_list_or_empty,
    strict_boolean,
    strict_boolean_violation,
    strict_integer,
    strict_integer_violation,
    strict_rating,
)
from reelcat.functions.nulls import NULL_TOKENS
from reelcat.schema import (
    NAME_BASICS,
    TITLE_AKAS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_EPISODE,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
    TableSpec,
)

VIOLATION = "_violation"

VIOLATION_SCHEMA = "table_name string, rule string, key_text string"


def key_text(cols: list[Column]) -> Column:
    """A key's parts joined by a tab, null written ``\\N``."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("\\N")) for c in cols])


def nth_of_key(key: tuple[str, ...]) -> Column:
    """Number of a row among those with its key, from 1.

    Nearly every key is unique, so grouping would hold a hash entry for each row;
    the sort behind this column holds less and can spill.
    """
    return F.row_number().over(Window.partitionBy(*key).orderBy(*key))


def repeated_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The keys that several rows have, each once.

    Nearly every table has none.  Counting short hashes shows that at once; the keys
    themselves are grouped only if two rows share a hash.
    """
    hashes = rows.groupBy(F.xxhash64(*key).alias("_hash")).count()
    if hashes.where(F.col("count") > 1).isEmpty():
        return rows.select(*key).limit(0)
    return rows.groupBy(*key).count().where(F.col("count") > 1).select(*key)


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags, F.lit(False))


class RejectedTable(ValueError):
    """A table broke its rules; the message names the table, the rules and their counts."""


@dataclass(frozen=True)
class Tally:
    """What cleaning one table did: rows read, rows kept and violations per broken rule."""

    table: str
    read: int
    kept: int
    broken: dict[str, int]

    def require(self) -> None:
        """Raise :class:`RejectedTable` if any rule is broken."""
        if self.broken:
            rules = ", ".join(f"{rule}: {count}" for rule, count in sorted(self.broken.items()))
            raise RejectedTable(f"table {self.table} is rejected ({rules})")


@dataclass
class CleanedTable:
    """Typed rows of one table plus everything needed to decide its rejection.

    ``flagged`` holds the typed columns and a boolean ``_violation`` column for
    row-level faults.  ``orphan_checks`` pairs a child column with the parent
    keys it must match; orphans found there reject the table.  ``dropped_orphans``
    has such pairs where orphans are dropped instead, and ``typed`` turns raw rows
    into flagged ones without dropping any.
    """

    spec: TableSpec
    raw: DataFrame
    flagged: DataFrame
    orphan_checks: list[tuple[str, DataFrame]] = field(default_factory=list)
    dropped_orphans: list[tuple[str, DataFrame]] = field(default_factory=list)
    typed: Callable[[DataFrame], DataFrame] | None = None

    @property
    def rows(self) -> DataFrame:
        """Typed rows after the cleaning rules, before rejection."""
        return self.flagged.drop(VIOLATION)

    def flagged_by_absent(self, keep: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
        """The rows of ``flagged``, found by the few references that have no parent.

        Only ids are shuffled, each once a task, not the rows that hold them.  ``keep`` stores
        what is found for a column and returns it.
        """
        if not self.dropped_orphans:
            return self.flagged
        rows = self.raw
        for column, keys in self.dropped_orphans:
            absent = keep(column, absent_references(self.raw, column, keys))
            rows = rows.where(F.col(column).isNotNull()).join(absent, F.col(column) == F.col("_absent"), "left_anti")
        return self.typed(rows)

    def violations(self, flagged: DataFrame | None = None) -> DataFrame:
        """One row per violation: the rule broken and the offending key."""
        flagged = self.flagged if flagged is None else flagged
        key_cols = [F.col(k) for k in self.spec.key]
        name = F.lit(self.spec.name)
        parts = [
            flagged.where(F.col(VIOLATION)).select(name.alias("table_name"), F.lit("row").alias("rule"),
                                                   key_text(key_cols).alias("key_text")),
            repeated_keys(flagged, self.spec.key)
            .select(name.alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    key_text(key_cols).alias("key_text")),
        ]
        for column, parent_keys in self.orphan_checks:
            child = flagged.select(F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
            parts.append(
                child.join(parent_keys, child["_ref"] == parent_keys["_key"], "left_anti")
                .select(name.alias("table_name"), F.lit(f"orphan {column}").alias("rule"),
                        F.col("_ref").alias("key_text")))
        return reduce(DataFrame.unionAll, parts)

    def counts(self) -> DataFrame:
        """One row: the rows kept, those with a fault of their own and the keys that are repeated."""
        return self.flagged.select(VIOLATION, nth_of_key(self.spec.key).alias("_nth")).agg(
            F.count(F.lit(1)).alias("kept"), F.count_if(F.col(VIOLATION)).alias("bad"),
            F.count_if(F.col("_nth") == 2).alias("repeated"))

    def tally(self) -> Tally:
        """Rows read and kept, and violations per rule.

        Row faults, repeated keys and kept rows come from one pass over the rows
        sorted by key; each reference adds one anti-join against its parent's keys.
        """
        got = self.counts().first()
        broken = {"row": got["bad"] or 0, "duplicate_key": got["repeated"]}
        for column, keys in self.orphan_checks:
            child = self.flagged.where(F.col(column).isNotNull())
            broken[f"orphan {column}"] = child.join(keys, child[column] == keys["_key"], "left_anti").count()
        return Tally(self.spec.name, self.raw.count(), got["kept"] or 0, {k: n for k, n in broken.items() if n})

    def accepted(self) -> DataFrame:
        """The typed rows; raises :class:`RejectedTable` if the table has a violation."""
        self.tally().require()
        return self.rows


def parent_keys(raw_parent: DataFrame, column: str, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Non-null key values of a raw parent table (after null tokens) as ``_key``."""
    return (apply_null_tokens(raw_parent.select(column), tokens=null_tokens)
            .select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()))


def absent_references(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The values of ``column`` that are not among the parent's ``_key``, each once, as ``_absent``."""
    used = rows.select(F.col(column).alias("_absent")).where(F.col("_absent").isNotNull()).distinct()
    return used.join(keys, F.col("_absent") == F.col("_key"), "left_anti")


def _semi(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows with a parent; only the parents' keys are held in memory, the many more child rows are not sorted."""
    return df.join(keys.hint("shuffle_hash"), df[column] == keys["_key"], "left_semi")


def clean_title_basics(raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> CleanedTable:
    raw = apply_null_tokens(raw_titles, tokens=null_tokens)
    c = F.col
    primary = F.coalesce(c("primaryTitle"), F.lit("Unknown Title"))
    years = ["startYear", "endYear", "runtimeMinutes"]
    flagged = raw.select(
        c("tconst"), c("titleType"),
        primary.alias("primaryTitle"),
        F.coalesce(c("originalTitle"), primary).alias("originalTitle"),
        flag_is_one(c("isAdult")).alias("isAdult"),
        *[coerce_integer(c(y)).alias(y) for y in years],
        split_trim_list(c("genres")).alias("genres"),
        _any([c("tconst").isNull(), c("titleType").isNull()]
             + [coerce_integer_violation(c(y)) for y in years]).alias(VIOLATION),
    )
    return CleanedTable(TITLE_BASICS, raw, flagged)


def clean_name_basics(raw_names: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> CleanedTable:
    raw = apply_null_tokens(raw_names, tokens=null_tokens)
    c = F.col
    flagged = raw.select(
        c("nconst"),
        F.coalesce(c("primaryName"), F.lit("Unknown")).alias("primaryName"),
        strict_integer(c("birthYear")).alias("birthYear"),
        strict_integer(c("deathYear")).alias("deathYear"),
        split_trim_list_or_empty(c("primaryProfession")).alias("primaryProfession"),
        split_trim_list_or_empty(c("knownForTitles")).alias("knownForTitles"),
        _any([c("nconst").isNull(), strict_integer_violation(c("birthYear")),
              strict_integer_violation(c("deathYear"))]).alias(VIOLATION),
    )
    return CleanedTable(NAME_BASICS, raw, flagged)


def clean_title_akas(raw_akas: DataFrame, raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> CleanedTable:
    raw = apply_null_tokens(raw_akas, tokens=null_tokens)
    c = F.col
    titles = parent_keys(raw_titles, "tconst", null_tokens)
    typed = lambda rows: rows.select(
        c("titleId"),
        strict_integer(c("ordering")).alias("ordering"),
        F.coalesce(c("title"), F.lit("Unknown Title")).alias("title"),
        c("region"), c("language"),
        split_trim_list(c("types")).alias("types"),
        split_trim_list(c("attributes")).alias("attributes"),
        strict_boolean(c("isOriginalTitle")).alias("isOriginalTitle"),
        _any([c("ordering").isNull(), strict_integer_violation(c("ordering")),
              c("isOriginalTitle").isNull(), strict_boolean_violation(c("isOriginalTitle"))]).alias(VIOLATION),
    )
    return CleanedTable(TITLE_AKAS, raw, typed(_semi(raw, "titleId", titles)), dropped_orphans=[("titleId", titles)], typed=typed)


def clean_title_crew(raw_crew: DataFrame, raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> CleanedTable:
    raw = apply_null_tokens(raw_crew, tokens=null_tokens)
    c = F.col
    flagged = raw.select(
        c("tconst"),
        split_trim_list(c("directors")).alias("directors"),
        split_trim_list(c("writers")).alias("writers"),
        c("tconst").isNull().alias(VIOLATION),
    )
    return CleanedTable(TITLE_CREW, raw, flagged, [("tconst", parent_keys(raw_titles, "tconst", null_tokens))])


def clean_title_episode(raw_episodes: DataFrame, raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> CleanedTable:
    raw = apply_null_tokens(raw_episodes, tokens=null_tokens)
    c = F.col
    numbers = ["seasonNumber", "episodeNumber"]
    flagged = raw.select(
        c("tconst"), c("parentTconst"),
        *[coerce_integer(c(n)).alias(n) for n in numbers],
        _any([c("tconst").isNull(), c("parentTconst").isNull()]
             + [coerce_integer_violation(c(n)) for n in numbers]).alias(VIOLATION),
    )
    return CleanedTable(TITLE_EPISODE, raw, flagged, [("parentTconst", parent_keys(raw_titles, "tconst", null_tokens))])


def clean_title_principals(raw_credits: DataFrame, raw_titles: DataFrame, raw_names: DataFrame,
                           null_tokens: Iterable[str] = NULL_TOKENS) -> CleanedTable:
    raw = apply_null_tokens(raw_credits, tokens=null_tokens)
    c = F.col
    people, titles = parent_keys(raw_names, "nconst", null_tokens), parent_keys(raw_titles, "tconst", null_tokens)
    typed = lambda rows: rows.select(
        c("tconst"),
        strict_integer(c("ordering")).alias("ordering"),
        c("nconst"), c("category"), c("job"), c("characters"),
        _any([c("ordering").isNull(), strict_integer_violation(c("ordering")),
              c("category").isNull()]).alias(VIOLATION),
    )
    # People first, titles second: most consumers join credits on tconst next,
    # so the last semi-join's partitioning by tconst is reused.
    kept = _semi(_semi(raw, "nconst", people), "tconst", titles)
    return CleanedTable(TITLE_PRINCIPALS, raw, typed(kept), dropped_orphans=[("nconst", people), ("tconst", titles)], typed=typed)


def clean_title_ratings(raw_ratings: DataFrame, raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> CleanedTable:
    raw = apply_null_tokens(raw_ratings, tokens=null_tokens)
    c = F.col
    rating = strict_rating(c("averageRating"))
    votes = coerce_integer(c("numVotes"))
    flagged = raw.select(
        c("tconst"),
        rating.alias("averageRating"),
        votes.alias("numVotes"),
        _any([c("tconst").isNull(), rating.isNull(), votes.isNull(),
              coerce_integer_violation(c("numVotes"))]).alias(VIOLATION),
    )
    return CleanedTable(TITLE_RATINGS, raw, flagged, [("tconst", parent_keys(raw_titles, "tconst", null_tokens))])


def clean_catalog(raw: dict[str, DataFrame], null_tokens: Iterable[str] = NULL_TOKENS) -> dict[str, CleanedTable]:
    """Cleaners for all seven tables of one raw snapshot, keyed by table name."""
    titles, names = raw["title_basics"], raw["name_basics"]
    return {
        "title_basics": clean_title_basics(titles, null_tokens),
        "name_basics": clean_name_basics(names, null_tokens),
        "title_crew": clean_title_crew(raw["title_crew"], titles, null_tokens),
        "title_episode": clean_title_episode(raw["title_episode"], titles, null_tokens),
        "title_principals": clean_title_principals(raw["title_principals"], titles, names, null_tokens),
        "title_ratings": clean_title_ratings(raw["title_ratings"], titles, null_tokens),
        "title_akas": clean_title_akas(raw["title_akas"], titles, null_tokens),
    }
