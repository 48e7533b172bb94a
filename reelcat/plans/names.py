"""Lasting names of published tables and reports.

A register in the warehouse tells for every name which folder holds its newest
complete copy.  Moving names adds one small file, so several names move at once
and readers find all old copies or all new ones.  A session opens the names as
views: those made by :func:`reelcat.session.build_session` do so when they start,
any other session calls :func:`open_names`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelcat.operators import reports
from reelcat.plans import snapshot
from reelcat.schema import SPECS

NAMES_AREA = "names"


def _open(spark: SparkSession, name: str, path: str) -> None:
    columns = ", ".join(f"`{c}`" for c in SPECS[name].columns) if name in SPECS else "*"
    order = f" ORDER BY {reports.VIEW_ORDER[name]}" if name in reports.VIEW_ORDER else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`{order}")


def _open_all(spark: SparkSession, copies: dict[str, str]) -> None:
    if copies:
        snapshot.run_concurrently({name: (lambda name=name, path=path: _open(spark, name, path)) for name, path in copies.items()})


def move_names(spark: SparkSession, copies: dict[str, str]) -> None:
    """Let each name stand for the copy in the given folder, in this session and all later ones."""
    known = named_copies(spark)
    if any(known.get(name) != path for name, path in copies.items()):
        snapshot.publish(spark, NAMES_AREA, snapshot.Manifest(snapshot.new_run_id(), copies, {}))
    _open_all(spark, copies)


def named_copies(spark: SparkSession) -> dict[str, str]:
    """Folder of the newest copy of every name."""
    found: dict[str, str] = {}
    for moved in snapshot.manifests(spark, NAMES_AREA):
        found |= moved.tables
    return found


def open_names(spark: SparkSession) -> list[str]:
    """Make every name of the register readable in this session, each as its newest copy."""
    copies = named_copies(spark)
    _open_all(spark, copies)
    return sorted(copies)
