"""Parse delivered text lines of catalogue files.

A delivery is a set of gzipped tab-separated files, each with a header line.
Lines are split on tabs in the JVM with one regular expression: a field that
opens with a double quote runs to its closing quote (tabs inside it do not
split, doubled quotes read as one); any other quote is kept as written.  Lines
with more fields than their file's header are set aside, shorter ones are
padded with nulls, and blank lines are skipped.

Some files hold double quotes as plain text.  ``quoted`` tells how a file is meant:
True or False for all files, or a column of the lines (see :func:`with_own_quoting`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions import (
    apply_null_tokens,
    coerce_integer,
    coerce_integer_violation,
    split_trim_list_or_empty,
    strict_integer,
    strict_integer_violation,
    strict_rating,
    strict_rating_violation,
)
from reelcat.functions.nulls import NULL_TOKENS
from reelcat.schema import NAME_BASICS, TITLE_EPISODE, TITLE_RATINGS, TableSpec

# One field behind a tab (lines get one in front, so that an empty first field counts):
# a quoted field that ends at a tab or the end of the line, else everything up to the next tab.
FIELD_PATTERN = r'\t("(?:[^"]|"")*+"(?=\t|$)|[^\t]*+)'
BLANK_PATTERN = r"^[^\S\t]*$"  # a line of tabs is a row of empty fields

LANDING_TABLES: dict[str, TableSpec] = {
    "ratings": TITLE_RATINGS,
    "names": NAME_BASICS,
    "episodes": TITLE_EPISODE,
}


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(f, r'^"|"$', "")
    return F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def fields_of(line: Column, quoted: bool | Column = True) -> Column:
    """Array of unquoted fields of one tab-separated line; where ``quoted`` is false, every quote is plain text."""
    plain = F.split(line, "\t", -1)
    if quoted is False:
        return plain
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(FIELD_PATTERN), 1), _unquote)
    return fields if quoted is True else F.when(quoted, fields).otherwise(plain)


def _by_table(value: Callable[[TableSpec], Column]) -> Column:
    """A value that depends on which table a line's file is for; null for files of no known table."""
    return F.coalesce(*(F.when(F.col("file_name").contains(spec.file_stem), value(spec)) for spec in LANDING_TABLES.values()))


def fits_by_quoting(lines: DataFrame, file_column: str, data: Column, columns: int | Column) -> DataFrame:
    """Per file, how many data lines have ``columns`` fields if quotes enclose fields, and if they are plain text.

    ``data`` marks the data lines.  ``quoted`` is the better reading; on a tie quotes enclose fields.
    """
    fits = lambda quoted: F.count_if(data & (F.size(fields_of(F.col("line"), quoted)) == columns))
    counted = lines.groupBy(file_column).agg(
        F.count_if(data).alias("data_lines"), fits(True).alias("fits_quoted"), fits(False).alias("fits_plain"))
    return counted.withColumn("quoted", F.col("fits_quoted") >= F.col("fits_plain"))


def delivery_quoting(lines: DataFrame) -> DataFrame:
    """For each delivered file of a known table, whether double quotes enclose its fields or are plain text."""
    data = (F.col("line_number") != 1) & ~F.col("line").rlike(BLANK_PATTERN)
    columns = _by_table(lambda spec: F.lit(len(spec.columns)))
    return fits_by_quoting(lines.where(columns.isNotNull()), "file_name", data, columns)


def with_own_quoting(lines: DataFrame) -> DataFrame:
    """Lines of known tables with a column ``quoted``, the setting that fits their file."""
    return lines.join(delivery_quoting(lines).select("file_name", "quoted"), "file_name")


def check_headers(lines: DataFrame, quoted: bool | Column = True) -> DataFrame:
    """Every file of a known table, and whether its first line names the table's columns in order (``accepted``)."""
    expected = _by_table(lambda spec: F.array(*map(F.lit, spec.columns)))
    accepted = (F.col("line_number") == 1) & (fields_of(F.col("line"), quoted) == expected)
    return lines.where(expected.isNotNull()).groupBy("file_name").agg(F.coalesce(F.bool_or(accepted), F.lit(False)).alias("accepted"))


def lines_for(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Lines of the files whose name contains the table's file stem."""
    return lines.where(F.col("file_name").contains(spec.file_stem))


def split_lines(lines: DataFrame, spec: TableSpec, quoted: bool | Column = True) -> DataFrame:
    """Split lines into fields and attach their file's header facts.

    Adds ``fields``, ``n_fields``, ``header`` and ``header_fields`` (names and
    field count of the file's line 1), ``header_ok`` and ``blank``.  The per-file header table
    holds one row per file, so adaptive execution can broadcast it when joining
    it back to the lines.
    """
    split = lines.select("file_name", "line_number", "line", fields_of(F.col("line"), quoted).alias("fields"),
                         F.col("line").rlike(BLANK_PATTERN).alias("blank"))
    split = split.withColumn("n_fields", F.size("fields"))
    expected = F.array(*[F.lit(c) for c in spec.columns])
    headers = split.where(F.col("line_number") == 1).select(
        F.col("file_name").alias("_file"), F.col("fields").alias("header"), F.col("n_fields").alias("header_fields"),
        (F.col("fields") == expected).alias("header_ok"))
    return split.join(headers, split["file_name"] == headers["_file"], "left").drop("_file")


def quarantine_lines(lines: DataFrame, spec: TableSpec, quoted: bool | Column = True) -> DataFrame:
    """Lines of one table's files that cannot be loaded, with the reason."""
    s = split_lines(lines_for(lines, spec), spec, quoted)
    reason = (F.when(F.col("line_number") == 1, F.when(~F.col("header_ok"), F.lit("bad_header")))
              .when(~F.col("blank") & (F.col("n_fields") > F.coalesce(F.col("header_fields"), F.lit(len(spec.columns)))),
                    F.lit("too_many_fields")))
    return s.select("file_name", "line_number", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def loaded_fields(lines: DataFrame, spec: TableSpec, null_tokens: Iterable[str] = NULL_TOKENS,
                  quoted: bool | Column = True) -> DataFrame:
    """Data lines that load, as raw text columns after null tokens.

    A file whose header names the table's columns in another order is read by
    name; under any other header, fields are taken in the table's order.
    """
    s = split_lines(lines_for(lines, spec), spec, quoted)
    limit = F.coalesce(F.col("header_fields"), F.lit(len(spec.columns)))
    data = s.where((F.col("line_number") > 1) & ~F.col("blank") & (F.col("n_fields") <= limit))
    reordered = ~F.col("header_ok") & (
        F.array_sort("header") == F.array_sort(F.array(*[F.lit(c) for c in spec.columns])))
    cols = [F.get(F.col("fields"), F.when(reordered, F.array_position("header", c).cast("int") - 1).otherwise(i)).alias(c)
            for i, c in enumerate(spec.columns)]
    return apply_null_tokens(data.select("file_name", "line_number", *cols), spec.columns, null_tokens)


def _problems(flags: dict[str, Column]) -> Column:
    items = [F.when(cond, F.lit(name)) for name, cond in flags.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))


def _duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(F.col(key).alias("_dup_key")))


def _with_duplicates(rows: DataFrame, key: str) -> DataFrame:
    dups = _duplicate_keys(rows, key)
    return rows.join(dups, rows[key] == dups["_dup_key"], "left").withColumn(
        "_duplicate", F.col("_dup_key").isNotNull()).drop("_dup_key")


def _keys(raw_parent: DataFrame, column: str) -> DataFrame:
    return (apply_null_tokens(raw_parent.select(column)).select(F.col(column).alias("_parent"))
            .where(F.col("_parent").isNotNull()).distinct())


def _with_orphans(rows: DataFrame, column: str, raw_titles: DataFrame) -> DataFrame:
    parents = _keys(raw_titles, "tconst")
    return rows.join(parents, rows[column] == parents["_parent"], "left").withColumn(
        "_orphan", F.col(column).isNotNull() & F.col("_parent").isNull()).drop("_parent")


def ratings_flags(lines: DataFrame, raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS,
                  quoted: bool | Column = True) -> DataFrame:
    """Typed rating rows with their line-local problem flags (all but repeated keys)."""
    raw = loaded_fields(lines, TITLE_RATINGS, null_tokens, quoted)
    c = F.col
    typed = raw.select(
        "file_name", "line_number", "tconst",
        strict_rating(c("averageRating")).alias("averageRating"),
        coerce_integer(c("numVotes")).alias("numVotes"),
        (strict_rating_violation(c("averageRating")) | coerce_integer_violation(c("numVotes"))).alias("_bad"),
        (c("tconst").isNull() | c("averageRating").isNull()
         | (coerce_integer(c("numVotes")).isNull() & ~coerce_integer_violation(c("numVotes")))).alias("_null"),
    )
    return _with_orphans(typed, "tconst", raw_titles)


RATINGS_ROW_COLUMNS = ("file_name", "line_number", "tconst", "averageRating", "numVotes")


def finish_ratings_rows(flagged: DataFrame) -> DataFrame:
    """Add repeated-key detection over all given rows and fold the flags into ``problems``."""
    c = F.col
    rows = _with_duplicates(flagged, "tconst")
    problems = _problems({"not_null": c("_null"), "bad_number": c("_bad"), "duplicate_key": c("_duplicate"),
                          "orphan": c("_orphan")})
    return rows.select(*RATINGS_ROW_COLUMNS, problems.alias("problems"))


def typed_ratings_rows(lines: DataFrame, raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS,
                       quoted: bool | Column = True) -> DataFrame:
    """Typed rating rows of a delivery, each with the data-quality problems it has."""
    return finish_ratings_rows(ratings_flags(lines, raw_titles, null_tokens, quoted))


def typed_name_rows(lines: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS,
                    quoted: bool | Column = True) -> DataFrame:
    """Typed people rows of a delivery, each with the data-quality problems it has."""
    raw = loaded_fields(lines, NAME_BASICS, null_tokens, quoted)
    c = F.col
    typed = raw.select(
        "file_name", "line_number", "nconst",
        F.coalesce(c("primaryName"), F.lit("Unknown")).alias("primaryName"),
        strict_integer(c("birthYear")).alias("birthYear"),
        strict_integer(c("deathYear")).alias("deathYear"),
        split_trim_list_or_empty(c("primaryProfession")).alias("primaryProfession"),
        split_trim_list_or_empty(c("knownForTitles")).alias("knownForTitles"),
        (strict_integer_violation(c("birthYear")) | strict_integer_violation(c("deathYear"))).alias("_bad"),
        c("nconst").isNull().alias("_null"),
    )
    flagged = _with_duplicates(typed, "nconst")
    problems = _problems({"not_null": c("_null"), "bad_number": c("_bad"), "duplicate_key": c("_duplicate")})
    return flagged.select("file_name", "line_number", "nconst", "primaryName", "birthYear", "deathYear",
                          "primaryProfession", "knownForTitles", problems.alias("problems"))


def typed_episode_rows(lines: DataFrame, raw_titles: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS,
                       quoted: bool | Column = True) -> DataFrame:
    """Typed episode rows of a delivery, each with the data-quality problems it has."""
    raw = loaded_fields(lines, TITLE_EPISODE, null_tokens, quoted)
    c = F.col
    typed = raw.select(
        "file_name", "line_number", "tconst", "parentTconst",
        coerce_integer(c("seasonNumber")).alias("seasonNumber"),
        coerce_integer(c("episodeNumber")).alias("episodeNumber"),
        (coerce_integer_violation(c("seasonNumber")) | coerce_integer_violation(c("episodeNumber"))).alias("_bad"),
        (c("tconst").isNull() | c("parentTconst").isNull()).alias("_null"),
    )
    flagged = _with_orphans(_with_duplicates(typed, "tconst"), "parentTconst", raw_titles)
    problems = _problems({"not_null": c("_null"), "bad_number": c("_bad"), "duplicate_key": c("_duplicate"),
                          "orphan": c("_orphan")})
    return flagged.select("file_name", "line_number", "tconst", "parentTconst", "seasonNumber", "episodeNumber",
                          problems.alias("problems"))


def quarantine_landing_lines(lines: DataFrame, quoted: bool | Column = True) -> DataFrame:
    """Every delivered line of a known table that cannot be loaded, with the reason."""
    return reduce(DataFrame.unionAll, [quarantine_lines(lines, spec, quoted) for spec in LANDING_TABLES.values()])
