"""Full refresh of the catalogue: clean, check, stage, build views, publish.

A refresh turns one raw snapshot into seven cleaned tables and six rating
views and publishes them together, or not at all.

* Every table is cleaned and written once to a staging folder of this run,
  with a per-row violation flag; row counts and flagged rows are observed
  during that write.
* Keys and references are then checked on the staged Parquet, reading only
  the key columns.
* Only if every table passes are the views and the flat title table computed
  from the staged tables and a manifest naming all fourteen outputs created.
  Until then readers keep the previously published snapshot.  The lasting names
  of all outputs then move to the new copies (see ``reelcat.plans.names``).

Every output is kept under a fingerprint of the input files behind it (paths,
sizes and modification times): those of the table itself and of the tables it
refers to.  A small stats file, written after the data, marks it as complete.  A
refresh reuses complete outputs of the same input and writes the rest.  So a run
that was stopped ends like an uninterrupted one when it is started again, and a
new snapshot costs only the tables whose own or parents' files have changed.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

import reelcat
from reelcat.functions.nulls import NULL_TOKENS
from reelcat.operators import analyses, cleaning, reports
from reelcat.plans import names, snapshot
from reelcat.schema import LOAD_ORDER, SPECS

CATALOG_AREA = "catalog"
VIEWS_AREA = "views"
STATUS_SCHEMA = "table_name string, rows_in bigint, rows_out bigint, dropped bigint, passed boolean"


def path_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the code version and of every input file's path, size and modification time.

    Spark lists the files, nested ones included, and folds their facts into one
    row; no file is opened.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(sorted(paths))
             .select("path", "length", "modificationTime"))
    facts = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    parts = [reelcat.__version__, *sorted(paths), *map(str, facts.first())]
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:20]


def input_fingerprint(spark: SparkSession, frames: dict[str, DataFrame]) -> str:
    """Fingerprint of the files behind arbitrary DataFrames."""
    return path_fingerprint(spark, sorted({path for df in frames.values() for path in df.inputFiles()}))


def _completed_attempt(spark: SparkSession, folder: str) -> tuple[str, dict] | None:
    """An earlier attempt in ``folder`` whose data and stats were both written."""
    for attempt in snapshot.list_names(spark, folder):
        stats_path = f"{folder}/{attempt}/_stats.json"
        if snapshot.path_exists(spark, stats_path):
            return f"{folder}/{attempt}/data", json.loads(snapshot.read_text(spark, stats_path))
    return None


def _write_once(spark: SparkSession, folder: str, produce: Callable[[str], dict]) -> tuple[str, dict]:
    """Reuse a completed attempt in ``folder`` or write a new one with ``produce``."""
    done = _completed_attempt(spark, folder)
    if done is not None:
        return done
    attempt = f"{folder}/{uuid.uuid4().hex[:12]}"
    stats = produce(f"{attempt}/data")
    snapshot.create_text(spark, f"{attempt}/_stats.json", json.dumps(stats, sort_keys=True))
    return f"{attempt}/data", stats


def _stage_table(spark: SparkSession, cleaner: cleaning.CleanedTable, folder: str) -> tuple[str, dict]:
    def produce(path: str) -> dict:
        rows_in = cleaner.raw.count()
        obs = Observation(f"stage_{cleaner.spec.name}_{uuid.uuid4().hex[:8]}")
        rows = cleaner.flagged_by_absent(lambda column, absent: snapshot.keep_found(absent, f"{path}_without_parent/{column}"))
        flagged = rows.observe(obs, F.count(F.lit(1)).alias("rows_out"),
                               F.count_if(F.col(cleaning.VIOLATION)).alias("bad_rows"))
        flagged.write.mode("errorifexists").parquet(path)
        got = obs.get
        return {"rows_in": rows_in, "rows_out": int(got["rows_out"]),
                "violations": int(got["bad_rows"]) + _table_violations(spark, cleaner, path)}
    return _write_once(spark, folder, produce)


def _read_staged(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SPECS[name].columns)


def _table_violations(spark: SparkSession, cleaner: cleaning.CleanedTable, path: str) -> int:
    """Key and reference violations of a staged table (row faults were counted while staging)."""
    staged = spark.read.parquet(path)
    found = cleaner.violations(staged).where(F.col("rule") != "row")
    return found.count()


def catalog_reports(tables: dict[str, DataFrame], earlier: DataFrame | None = None) -> dict[str, DataFrame]:
    """What is published beside the cleaned tables: the six views and the flat title table.

    ``earlier`` is the flat title table of the same tables but for the ratings, if there is one.
    """
    return {**reports.all_views(tables), "title_overview": analyses.title_overview(tables, earlier)}


def full_refresh(spark: SparkSession, raw: dict[str, DataFrame], area: str = CATALOG_AREA,
                 after_step: Callable[[str], None] | None = None, fingerprint: str | None = None,
                 missing: set[str] | frozenset[str] = frozenset(), parts: dict[str, str] | None = None,
                 null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Clean, check and publish one raw snapshot and its six views; one status row per table.

    ``after_step`` is called with the name of each completed output; it lets a
    scheduler stop or observe the run between steps.  ``fingerprint`` names the
    input (see :func:`path_fingerprint`); without it the input files are listed.
    ``parts`` names each table's own input, so that tables are only written again if
    theirs or that of a table they refer to has changed; without it any change counts.
    Tables named in ``missing`` could not be read, or not by their columns: they
    are reported as failed and the other tables are still cleaned and checked.
    ``null_tokens`` are the field values that mean "missing".
    """
    null_tokens = tuple(null_tokens)
    cleaners = cleaning.clean_catalog(raw, null_tokens)
    fingerprint = fingerprint or input_fingerprint(spark, raw)
    if missing:
        fingerprint = f"{fingerprint}-without-{'-'.join(sorted(missing))}"
    tokens = "" if null_tokens == NULL_TOKENS else repr(null_tokens)

    def kept_under(name: str, inputs: list[str]) -> str:
        """Folder of an output made from the given raw tables."""
        facts = [(parts or {}).get(i, fingerprint) for i in sorted(set(inputs))]
        return f"{snapshot.area_path(spark, area)}/outputs/{name}/{hashlib.sha1(' '.join([*facts, tokens]).encode()).hexdigest()[:20]}"

    inputs = {spec.name: [spec.name, *(r.parent for r in spec.references)] for spec in LOAD_ORDER}

    def stage(spec):
        path, stats = _stage_table(spark, cleaners[spec.name], kept_under(spec.name, inputs[spec.name]))
        if after_step:
            after_step(spec.name)
        return path, stats

    staged = snapshot.run_concurrently({spec.name: (lambda spec=spec: stage(spec)) for spec in LOAD_ORDER})
    paths, status = {}, []
    for spec in LOAD_ORDER:
        path, stats = staged[spec.name]
        paths[spec.name] = path
        drops = any(r.drop_orphans for r in spec.references)
        status.append((spec.name, stats["rows_in"], stats["rows_out"],
                       stats["rows_in"] - stats["rows_out"] if drops else 0,
                       stats["violations"] == 0 and spec.name not in missing))
    result = spark.createDataFrame(status, STATUS_SCHEMA)
    if not all(row[4] for row in status):
        return result
    tables = {name: _read_staged(spark, name, p) for name, p in paths.items()}
    def build(name: str, view: DataFrame):
        def produce(target: str) -> dict:
            return {"rows": snapshot.write_table(view, target, name)}
        written = _write_once(spark, kept_under(name, [i for table in reports.VIEW_TABLES[name] for i in inputs[table]]), produce)
        if after_step:
            after_step(name)
        return written

    built = snapshot.run_concurrently({name: (lambda name=name, view=view: build(name, view))
                                       for name, view in catalog_reports(tables).items()})
    view_counts = {}
    for name, (path, stats) in built.items():
        paths[name] = path
        view_counts[name] = stats["rows"]
    manifest = snapshot.Manifest(f"{snapshot.new_run_id()}-{fingerprint}", paths,
                                 {"status": [list(s) for s in status], "views": view_counts,
                                  "fingerprint": fingerprint})
    snapshot.publish(spark, area, manifest)
    names.move_names(spark, paths)
    return result


def read_catalog(spark: SparkSession, area: str = CATALOG_AREA) -> dict[str, DataFrame]:
    """Tables and views of the newest published snapshot, with their documented columns."""
    manifest = snapshot.latest_manifest(spark, area)
    if manifest is None:
        return {}
    out = {}
    for name, path in manifest.tables.items():
        df = spark.read.parquet(path)
        out[name] = df.select(*SPECS[name].columns) if name in SPECS else df
    return out


def store_report(spark: SparkSession, name: str, report: DataFrame, area: str = VIEWS_AREA) -> DataFrame:
    """Write one report to a new folder, let its lasting name stand for it and return it by that name."""
    path = f"{snapshot.area_path(spark, area)}/runs/{snapshot.new_run_id()}/{name}"
    snapshot.write_table(report, path, name)
    names.move_names(spark, {name: path})
    return spark.table(name)


def refresh_views(spark: SparkSession, tables: dict[str, DataFrame], area: str = VIEWS_AREA) -> DataFrame:
    """Recompute and store the six views for ``tables``, replacing the previous copies.

    The views are written to new folders and published together, and their names
    move at once; returns one row per view with its row count.
    """
    manifest, counts = snapshot.write_snapshot(spark, area, reports.all_views(tables))
    names.move_names(spark, manifest.tables)
    return snapshot.counts_frame(spark, counts, "view_name", "row_count")


def republish(spark: SparkSession, replaced: dict[str, DataFrame], area: str = CATALOG_AREA) -> snapshot.Manifest:
    """Publish the newest catalogue snapshot with some tables replaced and all reports rebuilt.

    Readers see the old tables and reports until all new ones are complete.
    """
    manifest = snapshot.latest_manifest(spark, area)
    if manifest is None:
        raise RuntimeError(f"nothing published in {area!r}")
    run_id = snapshot.new_run_id()
    base = f"{snapshot.area_path(spark, area)}/views/{run_id}"
    write = lambda tables: snapshot.run_concurrently({
        name: (lambda name=name, df=df: snapshot.write_table(df, f"{base}/{name}", name)) for name, df in tables.items()})
    paths = {n: p for n, p in manifest.tables.items() if n in SPECS} | {name: f"{base}/{name}" for name in replaced}
    write(replaced)
    rated_anew = set(replaced) == {"title_ratings"} and "title_overview" in manifest.tables
    earlier = spark.read.parquet(manifest.tables["title_overview"]) if rated_anew else None
    built = catalog_reports({n: spark.read.parquet(p).select(*SPECS[n].columns) for n, p in paths.items()}, earlier)
    counts = write(built)
    published = snapshot.Manifest(run_id, paths | {name: f"{base}/{name}" for name in built}, {**manifest.info, "views": counts})
    snapshot.publish(spark, area, published)
    names.move_names(spark, published.tables)
    return published


def refresh_from_dump_folder(spark: SparkSession, folder: str, extension: str = ".gz",
                             partitions: int | None = None, area: str = CATALOG_AREA) -> DataFrame:
    """Full refresh straight from a landing folder of raw dumps (see ``reelcat.sources.dumps``).

    The dumps are unpacked once and split once, each table into Parquet of its own; everything
    after reads that.  Lines that cannot be loaded are published for review in the
    ``rejected_lines`` area.  A table whose dump lacks its header line, or names
    its columns otherwise, fails.
    """
    from reelcat.sources import dumps

    unpacked, _ = snapshot.write_snapshot(spark, "dump_text", dumps.lines_by_dataset(dumps.scan_dump_lines(spark, folder, extension, partitions)))
    delivered = dumps.route_dumps({name: spark.read.parquet(path) for name, path in unpacked.tables.items()})
    manifest, _ = snapshot.write_snapshot(spark, "dump_lines", {name: t.lines for name, t in delivered.items()})
    tables = {name: dumps.DumpTable(t.spec, spark.read.parquet(manifest.tables[name]))
              for name, t in delivered.items()}
    rejected = reduce(DataFrame.unionByName, [t.rejected.withColumn("table_name", F.lit(t.spec.name))
                                              for t in tables.values()])
    snapshot.write_snapshot(spark, "rejected_lines", {"lines": rejected})
    report = dumps.dump_load_report(tables).collect()
    headless = {r.table_name for r in report if r.files == 0 or r.files_without_header > 0}
    raw = {name: t.rows for name, t in tables.items()}
    return full_refresh(spark, raw, area=area, fingerprint=path_fingerprint(spark, [folder]), missing=headless)


def register_catalog_views(spark: SparkSession, area: str = CATALOG_AREA) -> list[str]:
    """Expose the newest published snapshot to SQL: one temporary view per table and report.

    Views resolve to the snapshot's files at the time of the call, so queries
    against them keep reading one consistent snapshot until they are registered again.
    """
    names = []
    for name, df in read_catalog(spark, area).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return sorted(names)
