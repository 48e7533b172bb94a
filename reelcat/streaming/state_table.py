"""A published table maintained by a streaming query, exactly once.

Each micro-batch's changed rows are merged into the current version of the
table (rows with the same key are replaced) and written as a new version,
published by a manifest named after the batch id.  A batch that is replayed
after a restart finds its manifest already there and is skipped, so the table
never double counts.  The streaming checkpoint lives next to the table, so the
two always move together.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

import reelcat
from reelcat.plans import snapshot


def stream_area(name: str, source: str) -> str:
    """Snapshot area of one streaming job reading one source with this version of the code."""
    digest = hashlib.sha1(f"{reelcat.__version__}|{source}".encode("utf-8")).hexdigest()[:12]
    return f"streams/{name}-{digest}"


def checkpoint_location(spark: SparkSession, area: str) -> str:
    return f"{snapshot.area_path(spark, area)}/_checkpoint"


class UpsertSink:
    """``foreachBatch`` function that upserts each batch into a versioned table."""

    def __init__(self, spark: SparkSession, area: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.area = area
        self.keys = keys
        self.schema = schema

    def current(self) -> DataFrame:
        manifest = snapshot.latest_manifest(self.spark, self.area)
        if manifest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(manifest.tables["table"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_id = f"{batch_id:015d}"
        manifests = f"{snapshot.area_path(self.spark, self.area)}/{snapshot.MANIFESTS}"
        if snapshot.path_exists(self.spark, f"{manifests}/{run_id}.json"):
            return
        changed = batch.select(*self.schema.fieldNames())
        merged = self.current().join(changed.select(*self.keys), self.keys, "left_anti").unionByName(changed)
        path = f"{snapshot.area_path(self.spark, self.area)}/versions/{run_id}-{snapshot.new_run_id()}"
        rows = snapshot.write_table(merged, path, "state")
        snapshot.publish(self.spark, self.area, snapshot.Manifest(run_id, {"table": path}, {"rows": rows}))


def run_to_end(query_builder, checkpoint: str):
    """Start a streaming write that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
