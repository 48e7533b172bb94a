"""Splitting of delivered lines into fields."""

import pytest
from pyspark.sql import functions as F

from reelcat.sources import landing


@pytest.mark.parametrize("line, fields", [
    ("\t7.5\t100", ["", "7.5", "100"]),
    ("tt1\t\t", ["tt1", "", ""]),
    ("\t\t", ["", "", ""]),
    ('tt1\t"a\tb"\t5', ["tt1", "a\tb", "5"]),
])
def test_empty_fields_keep_their_place(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(landing.fields_of(F.col("line"))).first()[0] == fields
