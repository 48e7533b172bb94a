"""Deliver published snapshot tables to an external relational database.

Spark's JDBC writer commits per partition, so a delivery is not atomic by
itself: export only published (checked) snapshots, and let the database side
swap tables if readers need an atomic switch.  Lists are sent as PostgreSQL
array literals and booleans as ``t``/``f`` text; with the ``stringtype=
unspecified`` connection property PostgreSQL casts them into ``TEXT[]`` and
``BOOLEAN`` columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.schema import LOAD_ORDER


def _array_literal(col):
    quoted = F.transform(col, lambda e: F.concat(
        F.lit('"'), F.regexp_replace(F.regexp_replace(e, r"\\", r"\\\\"), '"', r'\\"'), F.lit('"')))
    return F.when(col.isNotNull(), F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}")))


def to_database_columns(df: DataFrame) -> DataFrame:
    """Encode list columns as array literals so any JDBC driver can carry them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(_array_literal(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_to_database(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                       properties: dict[str, str], num_partitions: int | None = None) -> DataFrame:
    """Replace the rows of each target table, parents first; returns rows sent per table.

    Existing tables are truncated rather than dropped, so their constraints
    and grants stay in place.
    """
    counts = []
    for spec in LOAD_ORDER:
        obs = Observation(f"jdbc_{spec.name}_{uuid.uuid4().hex[:8]}")
        df = to_database_columns(tables[spec.name]).observe(obs, F.count(F.lit(1)).alias("rows"))
        if num_partitions:
            df = df.repartition(num_partitions)
        (df.write.mode("overwrite").option("truncate", "true").option("cascadeTruncate", "true")
         .jdbc(url, spec.name, properties=properties))
        counts.append((spec.name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")
