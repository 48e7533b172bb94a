"""Read raw catalogue tables stored as Parquet, one file or folder per table.

Raw tables hold the dump's fields as text.  They are read with an explicit
schema so no inference pass runs and the column order is the dump's.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelcat.schema import LANDING_LINES_SCHEMA, LOAD_ORDER, RATING_FEED_SCHEMA, SPECS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file only through a pattern."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw catalogue table as all-string columns."""
    return spark.read.schema(SPECS[name].raw_schema).parquet(table_path(root, name))


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All seven raw catalogue tables, keyed by table name."""
    return {s.name: read_raw_table(spark, root, s.name) for s in LOAD_ORDER}


def read_rating_feed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RATING_FEED_SCHEMA).parquet(table_path(root, "rating_feed"))


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(table_path(root, "landing_lines"))


def read_raw_tables_allowing_missing(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], set[str]]:
    """All seven raw tables; a table that cannot be read becomes empty and is named in the returned set."""
    tables, missing = {}, set()
    for spec in LOAD_ORDER:
        try:
            df = read_raw_table(spark, root, spec.name)
            df.schema  # resolves the path now
            tables[spec.name] = df
        except AnalysisException:
            tables[spec.name] = spark.createDataFrame([], spec.raw_schema)
            missing.add(spec.name)
    return tables, missing
