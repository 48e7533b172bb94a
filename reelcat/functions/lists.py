"""Comma-separated list fields.

Lists are split on commas and each element is stripped of Unicode white space
at both ends, keeping order, repeats and empty elements.  A null or blank field
is a null list, except where a table asks for an empty list instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four ASCII separator controls that Python's
# str.strip() also removes.
_SPACE = r"[\s\x{1c}-\x{1f}]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"


def strip_unicode_space(col: Column) -> Column:
    """Strip Unicode white space from both ends of ``col``."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when ``col`` is null or holds only white space."""
    return F.coalesce(strip_unicode_space(col) == "", F.lit(True))


def split_trim_list(col: Column) -> Column:
    """Split on commas and strip each element; null or blank gives null."""
    parts = F.transform(F.split(col, ",", -1), strip_unicode_space)
    return F.when(~is_blank(col), parts)


def split_trim_list_or_empty(col: Column) -> Column:
    """As :func:`split_trim_list`, but null or blank gives an empty list."""
    return F.coalesce(split_trim_list(col), F.array().cast("array<string>"))
