"""Headed tab-separated export that a bulk loader accepts, and its reader.

Nulls are written ``\\N``, booleans ``t``/``f`` and lists as ``{a,b}``;
fields holding a tab, quote or newline are quoted with doubled quotes and
white space is kept.  Reading an export back with :func:`read_tsv_export`
gives the cleaned rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.plans import snapshot
from reelcat.schema import LOAD_ORDER, SPECS, TableSpec

EXPORT_AREA = "export_tsv"

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.when(col.isNotNull(), F.concat(F.lit("{"), F.array_join(col, ","), F.lit("}")))
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("t")).when(~col, F.lit("f"))
    return col.cast("string")


def to_tsv_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A cleaned table as text columns in the export encoding."""
    return df.select(*[_as_text(F.col(f.name), f.dataType).alias(f.name) for f in spec.schema.fields])


def write_tsv(df: DataFrame, spec: TableSpec, path: str) -> int:
    """Write one cleaned table as headed TSV part files at a new ``path``."""
    obs = Observation(f"tsv_{spec.name}_{uuid.uuid4().hex[:8]}")
    text = to_tsv_columns(df, spec).observe(obs, F.count(F.lit(1)).alias("rows"))
    text.write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def _from_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        inner = F.regexp_replace(col, r"^\{|\}$", "")
        return F.when(col.isNull(), F.lit(None).cast(dtype)).when(col == "{}", F.array().cast(dtype)).otherwise(
            F.split(inner, ",", -1))
    if isinstance(dtype, T.BooleanType):
        return F.when(col == "t", F.lit(True)).when(col == "f", F.lit(False))
    return col.cast(dtype)


def read_tsv_export(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one exported table back into its typed schema."""
    text = spark.read.options(**TSV_OPTIONS).option("multiLine", "true").schema(spec.raw_schema).csv(path)
    return text.select(*[_from_text(F.col(f.name), f.dataType).alias(f.name) for f in spec.schema.fields])


def export_cleaned_tsv(spark: SparkSession, tables: dict[str, DataFrame], area: str = EXPORT_AREA) -> DataFrame:
    """Export every cleaned table, publish the export as a whole, return rows written per table."""
    run_id = snapshot.new_run_id()
    base = f"{snapshot.area_path(spark, area)}/runs/{run_id}"
    paths = {spec.name: f"{base}/{spec.file_stem}.tsv" for spec in LOAD_ORDER}
    counts = snapshot.run_concurrently({spec.name: (lambda spec=spec: write_tsv(tables[spec.name], spec, paths[spec.name]))
                                        for spec in LOAD_ORDER})
    snapshot.publish(spark, area, snapshot.Manifest(run_id, paths, {"rows": counts}))
    return snapshot.counts_frame(spark, counts, "table_name", "rows_written")


def latest_export(spark: SparkSession, area: str = EXPORT_AREA) -> dict[str, DataFrame]:
    """The newest published export, read back into typed tables."""
    manifest = snapshot.latest_manifest(spark, area)
    if manifest is None:
        return {}
    return {n: read_tsv_export(spark, p, SPECS[n]) for n, p in manifest.tables.items()}
