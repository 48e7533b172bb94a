"""Typing, null-token and list rules on small rows built here, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F

from reelcat.functions import (
    coerce_integer,
    coerce_integer_violation,
    flag_is_one,
    null_tokens_to_null,
    split_trim_list,
    split_trim_list_or_empty,
    strict_boolean,
    strict_boolean_violation,
    strict_integer,
    strict_integer_violation,
    strict_rating,
    strict_rating_violation,
)
from reelcat.functions.text import normalise_value


# The values below are made up to exercise each rule, odd spellings included.


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_null_tokens_are_whole_field_and_case_sensitive(spark):
    values = ["\\N", "", "NA", "na", " NA", "None", "null", "NULL", "Null", "x", None]
    got = [r[0] for r in _one_col(spark, values).select(null_tokens_to_null(F.col("v"))).collect()]
    assert got == [None, None, None, "na", " NA", None, None, None, "Null", "x", None]


def test_coerced_integers(spark):
    values = ["12", "12.0", "1e3", "2e+03", "-7", "12.5", "3000000000", "abc", "Reality-TV", None, "1.", ".0"]
    rows = _one_col(spark, values).select(coerce_integer(F.col("v")), coerce_integer_violation(F.col("v"))).collect()
    assert [r[0] for r in rows] == [12, 12, 1000, 2000, -7, None, None, None, None, None, 1, 0]
    assert [r[1] for r in rows] == [False, False, False, False, False, True, True, False, False, False, False, False]


def test_whole_numbers_are_told_by_their_digits(spark):
    whole = ["12.000e0", "1.20e1", "1200e-2", "0.0e-99", "+0012.", "-.5e1", "0e99999999999"]
    broken = ["1e-30", "12.0000000000000000001", "1.25e1", "1e-99999999999", "1e99999999999", "2147483647.5", "-2147483649"]
    rows = _one_col(spark, whole + broken).select(coerce_integer(F.col("v")), coerce_integer_violation(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [(n, False) for n in (12, 12, 12, 0, 12, -5, 0)] + [(None, True)] * len(broken)


def test_strict_integers(spark):
    values = ["1999", "+3", "-4", "12.0", "1e3", "abc", "99999999999", None, " 7"]
    rows = _one_col(spark, values).select(strict_integer(F.col("v")), strict_integer_violation(F.col("v"))).collect()
    assert [r[0] for r in rows] == [1999, 3, -4, None, None, None, None, None, None]
    assert [r[1] for r in rows] == [False, False, False, True, True, True, True, False, True]


def test_ratings_round_half_away_from_zero(spark):
    values = ["7.25", "7.24", "10.0", "1", "99.94", "99.96", "abc", None]
    rows = _one_col(spark, values).select(strict_rating(F.col("v")), strict_rating_violation(F.col("v"))).collect()
    assert [r[0] for r in rows] == [Decimal("7.3"), Decimal("7.2"), Decimal("10.0"), Decimal("1.0"), Decimal("99.9"),
                                    None, None, None]
    assert [r[1] for r in rows] == [False, False, False, False, False, True, True, False]


def test_booleans(spark):
    values = ["1", "0", "t", "F", " TRUE ", "yes", "No", "on", "OFF", "2019", "", None]
    rows = _one_col(spark, values).select(strict_boolean(F.col("v")), strict_boolean_violation(F.col("v")),
                                          flag_is_one(F.col("v"))).collect()
    assert [r[0] for r in rows] == [True, False, True, False, True, True, False, True, False, None, None, None]
    assert [r[1] for r in rows][9:] == [True, True, False]
    assert [r[2] for r in rows] == [True] + [False] * 11


def test_lists_keep_order_repeats_and_empty_elements(spark):
    values = ["Drama", "Comedy, Drama", "Action,Crime,", " a ,a", " x　", "   ", "\t", None, ","]
    rows = _one_col(spark, values).select(split_trim_list(F.col("v")), split_trim_list_or_empty(F.col("v"))).collect()
    assert [r[0] for r in rows] == [["Drama"], ["Comedy", "Drama"], ["Action", "Crime", ""], ["a", "a"], ["x"],
                                    None, None, None, ["", ""]]
    assert [r[1] for r in rows][5:8] == [[], [], []]


def test_normalisation_ignores_case_accent_encoding_and_spacing():
    composed, decomposed = "Renée  Åsa", "renée Åsa "
    assert normalise_value(composed) == normalise_value(decomposed) == "renée åsa"
    assert normalise_value("Straße") == "strasse"
    assert normalise_value("Ana") != normalise_value("Ane")
