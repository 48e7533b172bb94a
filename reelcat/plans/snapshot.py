"""Versioned table snapshots with an all-or-nothing publish step.

A snapshot is a folder of Parquet tables.  Each table is written once, to a
path no reader knows about; row counts are observed during that same write.
A snapshot becomes visible only when its manifest is created: a small JSON
file naming the table paths, written last, under ``<area>/_manifests/``.
Readers take the newest manifest, so they see the previous snapshot or the
complete new one, never a mix or a partial table.  Nothing is overwritten or
deleted; the file system calls go through Hadoop's FileSystem API, so the
same code runs on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelcat.session import warehouse_dir

MANIFESTS = "_manifests"
UNFINISHED = ".unfinished"


def area_path(spark: SparkSession, area: str) -> str:
    """Folder of a named snapshot area inside the session's warehouse."""
    return f"{warehouse_dir(spark)}/reelcat/{area}"


def new_run_id() -> str:
    """Sortable, unique id for one run: millisecond time, then a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _fill(out, text: str) -> None:
    out.write(bytearray(text.encode("utf-8")))


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small file; fails rather than overwrite an existing one.

    The text is written under an unfinished name first and renamed when
    complete, so no reader ever sees an empty or half-written file at ``path``.
    """
    if path_exists(spark, path):
        raise FileExistsError(path)
    fs, unfinished = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}{UNFINISHED}")
    out = fs.create(unfinished, False)
    try:
        _fill(out, text)
    finally:
        out.close()
    if not fs.rename(unfinished, _fs(spark, path)[1]):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_table(df: DataFrame, path: str, name: str = "rows") -> int:
    """Write ``df`` as Parquet at a fresh ``path`` and return its row count.

    The count is an observed metric of the write itself, so no second pass runs.
    """
    obs = Observation(f"write_{name}_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


# Rows of ids or hashes that every executor can hold, at some 100 bytes each.
BROADCAST_ROWS = 1_000_000


def keep_found(found: DataFrame, path: str) -> DataFrame:
    """Store what a search found and read it back; few rows are sent whole to whatever is joined with them."""
    rows = write_table(found, path, "found")
    kept = found.sparkSession.read.parquet(path)
    return F.broadcast(kept) if rows <= BROADCAST_ROWS else kept


@dataclass
class Manifest:
    run_id: str
    tables: dict[str, str]
    info: dict

    def to_json(self) -> str:
        return json.dumps({"run_id": self.run_id, "tables": self.tables, "info": self.info}, sort_keys=True)


def publish(spark: SparkSession, area: str, manifest: Manifest) -> str:
    """Make a snapshot visible by creating its manifest; returns the manifest path."""
    path = f"{area_path(spark, area)}/{MANIFESTS}/{manifest.run_id}.json"
    create_text(spark, path, manifest.to_json())
    return path


def _manifest_names(spark: SparkSession, area: str) -> list[str]:
    return [n for n in list_names(spark, f"{area_path(spark, area)}/{MANIFESTS}") if n.endswith(".json")]


def _read_manifest(spark: SparkSession, area: str, name: str) -> Manifest:
    body = json.loads(read_text(spark, f"{area_path(spark, area)}/{MANIFESTS}/{name}"))
    return Manifest(body["run_id"], body["tables"], body.get("info", {}))


def latest_manifest(spark: SparkSession, area: str) -> Manifest | None:
    """The newest published snapshot of ``area``, or None if none was published."""
    names = _manifest_names(spark, area)
    return _read_manifest(spark, area, names[-1]) if names else None


def manifests(spark: SparkSession, area: str) -> Iterator[Manifest]:
    """All published snapshots of ``area``, oldest first."""
    return (_read_manifest(spark, area, name) for name in _manifest_names(spark, area))


def read_published(spark: SparkSession, area: str) -> dict[str, DataFrame]:
    """Tables of the newest published snapshot of ``area``, keyed by name."""
    manifest = latest_manifest(spark, area)
    if manifest is None:
        return {}
    return {name: spark.read.parquet(path) for name, path in manifest.tables.items()}


# Independent table writes submitted at once; each is a distributed job.
CONCURRENT_WRITES = 4


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = CONCURRENT_WRITES) -> dict[str, object]:
    """Run independent Spark actions from a few driver threads; results keyed like ``tasks``."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_snapshot(spark: SparkSession, area: str, tables: dict[str, DataFrame],
                   info: dict | None = None) -> tuple[Manifest, dict[str, int]]:
    """Write every table to a new run folder, then publish them together."""
    run_id = new_run_id()
    base = f"{area_path(spark, area)}/runs/{run_id}"
    paths = {name: f"{base}/{name}" for name in tables}
    counts = run_concurrently({name: (lambda df=df, name=name: write_table(df, paths[name], name))
                               for name, df in tables.items()})
    manifest = Manifest(run_id, paths, {**(info or {}), "rows": counts})
    publish(spark, area, manifest)
    return manifest, counts


def counts_frame(spark: SparkSession, counts: dict[str, int], name_col: str, count_col: str) -> DataFrame:
    """A small result frame of per-table counts."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{name_col} string, {count_col} bigint")
