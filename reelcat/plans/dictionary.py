"""Describe published tables and reports to the people who connect tools to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.plans.names import open_names

DESCRIBED = "object_name string, column_name string, position int, data_type string"


def describe_names(spark: SparkSession, names: list[str]) -> DataFrame:
    """Columns, types, rows and null rows of each named table or report, read by name in a new session."""
    open_names(spark)
    session = spark.newSession()  # without temporary views that hide a name
    tables = {name: session.table(name) for name in names}
    columns = [(name, field.name, at, field.dataType.simpleString())
               for name, table in tables.items() for at, field in enumerate(table.schema.fields, 1)]
    counts = []
    for name, table in tables.items():
        nulls = F.array(*(F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("null_rows")) for c in table.columns))
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("nulls")).select(
            F.lit(name).alias("object_name"), "row_count", F.inline("nulls")))
    described = session.createDataFrame(columns, DESCRIBED)
    return described.join(reduce(DataFrame.unionByName, counts), ["object_name", "column_name"]).select(
        "object_name", "column_name", "position", "data_type", "row_count", "null_rows")
