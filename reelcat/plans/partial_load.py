"""Publish what can be loaded of a raw snapshot and set the rest aside for review."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.functions.nulls import NULL_TOKENS
from reelcat.operators.cleaning import RejectedTable
from reelcat.operators.loadable import mark_problems
from reelcat.plans import refresh, snapshot
from reelcat.schema import LOAD_ORDER

REVIEW_AREA = "rows_set_aside"


def publish_loadable_rows(spark: SparkSession, raw: dict[str, DataFrame], null_tokens: Iterable[str] = NULL_TOKENS,
                          area: str = refresh.CATALOG_AREA) -> DataFrame:
    """Publish the loadable rows of all tables with their reports; one row per raw row set aside.

    ``id`` is the raw first column, ``ordering`` and ``person`` tell rows of one title apart.
    All raw fields of the rows set aside are published for review, with their problems.
    """
    run = f"{snapshot.area_path(spark, REVIEW_AREA)}/marked/{snapshot.new_run_id()}"
    loadable, aside = {}, {}
    parents = {r.parent for spec in LOAD_ORDER for r in spec.references}

    def mark(spec) -> DataFrame:
        path = f"{run}/{spec.name}"
        keep = lambda name, found: snapshot.keep_found(found, f"{run}/found/{spec.name}/{name}")
        snapshot.write_table(mark_problems(raw[spec.name], spec, loadable, keep, null_tokens), path, spec.name)
        return spark.read.parquet(path)

    for group in ([s for s in LOAD_ORDER if s.name in parents], [s for s in LOAD_ORDER if s.name not in parents]):
        marked = snapshot.run_concurrently({spec.name: (lambda spec=spec: mark(spec)) for spec in group})
        loadable |= {name: df.where("size(problems) = 0").drop("problems") for name, df in marked.items()}
        aside |= {name: df.where("size(problems) > 0") for name, df in marked.items()}
    review, _ = snapshot.write_snapshot(spark, REVIEW_AREA, aside)
    status = refresh.full_refresh(spark, loadable, area, fingerprint=review.run_id, null_tokens=null_tokens).collect()
    if not all(r.passed for r in status):
        raise RejectedTable(f"rows without problems were rejected in {', '.join(r.table_name for r in status if not r.passed)}")

    def listed(spec) -> DataFrame:
        other = lambda name: (F.col(name) if name in spec.columns else F.lit(None)).cast("string")
        return spark.read.parquet(review.tables[spec.name]).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.columns[0]).alias("id"), other("ordering").alias("ordering"),
            (other("nconst") if spec.name == "title_principals" else F.lit(None).cast("string")).alias("person"), "problems")

    return reduce(DataFrame.unionByName, map(listed, LOAD_ORDER))
