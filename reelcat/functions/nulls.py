"""Null tokens of the raw dumps.

The dumps write a missing value as ``\\N``.  The historical loader also treated
the usual spreadsheet "not available" spellings as missing, so the same text in
a region or title column (the region code ``NA``, a title ``None``) becomes null.
Matching is on the whole field, case-sensitive, without trimming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that mean "missing": the dump's own token, then the default
# not-available spellings, in the order they are usually listed.
NULL_TOKENS: tuple[str, ...] = (
    "\\N",
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_tokens_to_null(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Return ``col`` with every null token replaced by a real null."""
    return F.when(~col.isin(list(tokens)), col)


def apply_null_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                      tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`null_tokens_to_null` to the given (default: all string) columns."""
    tokens = list(tokens)
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: null_tokens_to_null(F.col(c), tokens) for c in columns})
