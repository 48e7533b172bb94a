"""Database delivery encoding (the delivery itself needs a database and is not run here)."""

from reelcat.schema import SPECS
from reelcat.sinks.jdbc import to_database_columns


def test_lists_become_quoted_array_literals(spark):
    # Made-up titles whose genre elements hold a quote, a backslash and an empty element.
    df = spark.createDataFrame([("t1", "movie", "A", "A", True, 2000, None, 90, ['Dra"ma', "a\\b", ""]),
                                ("t2", "movie", "B", "B", False, None, None, None, None),
                                ("t3", "movie", "C", "C", False, None, None, None, [])],
                               SPECS["title_basics"].schema)
    got = {r.tconst: r.genres for r in to_database_columns(df).collect()}
    assert got == {"t1": '{"Dra\\"ma","a\\\\b",""}', "t2": None, "t3": "{}"}
    assert dict(to_database_columns(df).dtypes)["isAdult"] == "boolean"
