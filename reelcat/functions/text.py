"""Text normalisation for name matching and search.

Names and titles are compared after Unicode compatibility composition (NFKC),
case folding, collapsing runs of white space into one space and trimming.
Spark has no NFKC function, so the normalisation runs as an Arrow-batched
pandas UDF; tokenisation into runs of letters, marks and digits then stays in
the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_SPACE_RUN = re.compile(r"\s+")


def normalise_value(value: str | None) -> str | None:
    """NFKC, case fold, collapse white space, trim; the scalar form of the rule."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return _SPACE_RUN.sub(" ", folded).strip()


def normalise_text(col: Column) -> Column:
    """Column form of :func:`normalise_value`.

    The UDF body is built here so that it is shipped to the Python workers by
    value and needs nothing but the standard library there.
    """
    space_run = _SPACE_RUN

    def normalise(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(v):
            return space_run.sub(" ", ud.normalize("NFKC", v).casefold()).strip()
        return values.map(one, na_action="ignore")

    return pandas_udf(normalise, T.StringType())(col)


# Maximal runs of Unicode letters, combining marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def word_tokens(col: Column) -> Column:
    """Array of the maximal letter, mark and digit runs of ``col``."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)
