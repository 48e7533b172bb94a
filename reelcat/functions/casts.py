"""Typing rules of the catalogue load.

Two families exist.  *Coerced* integers (years, runtimes, episode numbers,
vote counts) accept any whole number in decimal or exponent form (``12``,
``12.0``, ``1e3``) and turn other text into null; a fraction or a value beyond
32 bits is a violation.  *Strict* values (person years, orderings, ratings,
the original-title flag) must parse exactly or they are a violation.

Each rule comes as a pair: the typed value (null when it cannot be typed) and
a boolean violation flag (never null), so a job can type and check a column in
one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written in plain decimal or exponent form, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

# Accepted spellings of a strict boolean, compared after trimming and lower-casing.
TRUE_WORDS = ("1", "t", "true", "yes", "on")
FALSE_WORDS = ("0", "f", "false", "no", "off")


def _is_number(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN)


def _is_whole(col: Column) -> Column:
    """Whether a number's text has only zeros behind its decimal point once the exponent has moved it.

    Decided from the digits, as no numeric type holds every fraction that text can state.
    """
    before, behind = F.regexp_extract(col, "^[+-]?([0-9]*)", 1), F.regexp_extract(col, "[.]([0-9]*)", 1)
    exponent = F.coalesce(F.regexp_extract(col, "[eE]([+-]?[0-9]+)$", 1).try_cast("double"), F.lit(0.0))
    point = F.length(before) + F.least(F.greatest(exponent, F.lit(-1e6)), F.lit(1e6)).cast("int")
    fraction = F.substring(F.concat(before, behind), F.greatest(point, F.lit(0)) + 1, F.length(col))
    return F.when(col.rlike(INTEGER_PATTERN), True).otherwise(fraction.rlike("^0*$"))


def _coerced_parts(col: Column) -> tuple[Column, Column]:
    """Return (is a whole 32-bit number, numeric value as double) for ``col``."""
    approx = col.try_cast("double")
    in_range = (approx >= INT_MIN) & (approx <= INT_MAX)
    return _is_number(col) & _is_whole(col) & in_range, approx


def coerce_integer(col: Column) -> Column:
    """Whole numbers in decimal or exponent form become an int; anything else null."""
    ok, approx = _coerced_parts(col)
    return F.when(ok, approx.cast("int"))


def coerce_integer_violation(col: Column) -> Column:
    """True for a number that is not whole or does not fit in 32 bits."""
    ok, _ = _coerced_parts(col)
    return F.coalesce(_is_number(col) & ~ok, F.lit(False))


def strict_integer(col: Column) -> Column:
    """A plain optionally signed 32-bit integer; anything else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def strict_integer_violation(col: Column) -> Column:
    """True for non-null text that :func:`strict_integer` cannot type."""
    return col.isNotNull() & strict_integer(col).isNull()


def strict_rating(col: Column) -> Column:
    """A number rounded half away from zero to one decimal, as ``decimal(3,1)``."""
    exact = F.coalesce(col.try_cast("decimal(38,18)"), col.try_cast("double").try_cast("decimal(38,18)"))
    rounded = F.round(exact, 1)
    return F.when(_is_number(col) & (F.abs(rounded) < 100), rounded.cast("decimal(3,1)"))


def strict_rating_violation(col: Column) -> Column:
    """True for non-null text that is not a number or needs three integer digits."""
    return col.isNotNull() & strict_rating(col).isNull()


def strict_boolean(col: Column) -> Column:
    """``1/0``, ``t/f``, ``true/false``, ``yes/no``, ``on/off`` in any case, trimmed."""
    word = F.lower(F.trim(col))
    return F.when(word.isin(list(TRUE_WORDS)), F.lit(True)).when(word.isin(list(FALSE_WORDS)), F.lit(False))


def strict_boolean_violation(col: Column) -> Column:
    """True for non-null text that :func:`strict_boolean` cannot type."""
    return col.isNotNull() & strict_boolean(col).isNull()


def flag_is_one(col: Column) -> Column:
    """The lenient adult flag: true exactly when the field is ``1``, else false."""
    return col.eqNullSafe(F.lit("1"))
