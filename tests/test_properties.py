"""Properties: typing rules agree with an exact formulation; results ignore order and partitioning."""

import re
from decimal import Decimal, ROUND_HALF_UP

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelcat.functions import coerce_integer, coerce_integer_violation, strict_rating
from reelcat.functions.casts import NUMBER_PATTERN
from reelcat.operators import cleaning, reports
from reelcat.sources.raw import read_raw_tables
from tests.compare import normalise
from tests.conftest import data_root

_NUMBER = re.compile(NUMBER_PATTERN)

number_text = st.builds(
    lambda sign, whole, frac, exp: f"{sign}{whole}{frac}{exp}",
    st.sampled_from(["", "-", "+"]),
    st.integers(0, 10 ** 11).map(str),
    st.one_of(st.just(""), st.just("."), st.integers(0, 10 ** 6).map(lambda f: f".{f}")),
    st.one_of(st.just(""), st.integers(-3, 4).map(lambda e: f"e{e}"), st.integers(0, 3).map(lambda e: f"E+{e}")),
)
texts = st.one_of(number_text, st.text(alphabet="0123456789.eE+- x", max_size=8))


def exact_coerce(v):
    if v is None or not _NUMBER.match(v):
        return None, False
    x = Decimal(v)
    if x != x.to_integral_value() or not -(2 ** 31) <= x <= 2 ** 31 - 1:
        return None, True
    return int(x), False


def exact_rating(v):
    if v is None or not _NUMBER.match(v):
        return None
    x = Decimal(v)
    if abs(x) >= 1000:
        return None
    x = x.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return x if abs(x) < 100 else None


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_number_rules_match_exact_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(coerce_integer(F.col("v")), coerce_integer_violation(F.col("v")), strict_rating(F.col("v"))).collect()
    for v, row in zip(values, got):
        value, bad = exact_coerce(v)
        assert (row[0], row[1]) == (value, bad), v
        assert row[2] == exact_rating(v), v


def test_reports_ignore_input_order_and_partitioning(spark):
    raw = read_raw_tables(spark, data_root("sf0.01"))
    shuffled = {name: df.orderBy(F.rand(7)).repartition(5) for name, df in raw.items()}

    def views(tables):
        cleaned = {name: c.accepted() for name, c in cleaning.clean_catalog(tables).items()}
        return {name: sorted(normalise(df.collect()), key=repr) for name, df in reports.all_views(cleaned).items()}

    assert views(raw) == views(shuffled)
