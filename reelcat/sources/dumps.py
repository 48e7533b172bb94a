"""Read a landing folder of raw catalogue dumps.

Each dataset arrives as headed tab-separated text named after the dataset
(``title.basics.tsv.gz``), either one file or a folder of part files.  Files
are picked by their extension and routed to a table by the dataset name in
their path.  Lines are split with the same splitter as deliveries, and double
quotes enclose fields or are plain text in a file, whichever gives more lines the
table's number of fields.  Over-long lines are set aside, short lines are padded
with nulls, blank lines are skipped and header lines are checked against the
table's columns.

Gzip files cannot be split, so one task decompresses each file; the lines are
then spread over ``partitions`` tasks before any parsing, so the rest of the
job is not bound to one task per file.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.schema import LOAD_ORDER, TableSpec
from reelcat.sources.landing import BLANK_PATTERN, fields_of, fits_by_quoting

REJECTED = ("too_many_fields", "bad_header")


@dataclass
class DumpTable:
    """One dataset's lines, classified, with its raw rows and rejected lines."""

    spec: TableSpec
    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Raw rows, all text, in the table's column order (short lines padded with nulls)."""
        return self.lines.where(F.col("kind") == "row").select(*self.spec.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.lines.where(F.col("kind").isin(*REJECTED)).select(
            "file_path", "line", F.col("kind").alias("reason"))


def scan_dump_lines(spark: SparkSession, folder: str, extension: str = ".gz",
                    partitions: int | None = None) -> DataFrame:
    """Every line of the dump files under ``folder`` whose name ends in ``extension``."""
    lines = (spark.read.option("pathGlobFilter", f"*{extension}").option("recursiveFileLookup", "true")
             .text(folder).select(F.col("_metadata.file_path").alias("file_path"),
                                  F.regexp_replace("value", "\r$", "").alias("line")))
    return lines.repartition(partitions) if partitions else lines


def lines_by_dataset(lines: DataFrame) -> dict[str, DataFrame]:
    """The lines of each dataset's files, keyed by table name."""
    return {spec.name: lines.where(F.col("file_path").contains(f"{spec.file_stem}.tsv")) for spec in LOAD_ORDER}


def route_dump(mine: DataFrame, spec: TableSpec) -> DumpTable:
    """Classify one dataset's lines as header, header in another column order, blank, row or over-long.

    Each field has its own column, so that later steps read only those they need; the text
    is kept of rejected lines alone.
    """
    header = "\t".join(spec.columns)
    data = (F.col("line") != header) & ~F.col("line").rlike(BLANK_PATTERN)
    quoting = fits_by_quoting(mine, "file_path", data, len(spec.columns)).select("file_path", "quoted")
    # One row for each dump file; the files were listed by a single process before.
    split = mine.join(F.broadcast(quoting), "file_path").select(
        "file_path", "line", fields_of(F.col("line"), F.col("quoted")).alias("fields"))
    kind = (F.when(F.col("line") == header, "header")
            .when(F.col("line").rlike(BLANK_PATTERN), "blank")
            .when(F.array_sort("fields") == F.array_sort(F.array(*[F.lit(c) for c in spec.columns])), "bad_header")
            .when(F.size("fields") > len(spec.columns), "too_many_fields")
            .otherwise("row"))
    return DumpTable(spec, split.withColumn("kind", kind).select(
        "file_path", "kind", F.when(F.col("kind").isin(*REJECTED), F.col("line")).alias("line"),
        *[F.when(F.col("kind") == "row", F.get("fields", i)).alias(c) for i, c in enumerate(spec.columns)]))


def read_dump_tables(spark: SparkSession, folder: str, extension: str = ".gz",
                     partitions: int | None = None) -> dict[str, DumpTable]:
    """All seven datasets of one landing folder, keyed by table name."""
    return route_dumps(lines_by_dataset(scan_dump_lines(spark, folder, extension, partitions)))


def route_dumps(lines: dict[str, DataFrame]) -> dict[str, DumpTable]:
    """All seven datasets from the lines of each, keyed by table name."""
    return {spec.name: route_dump(lines[spec.name], spec) for spec in LOAD_ORDER}


def dump_load_report(tables: dict[str, DumpTable]) -> DataFrame:
    """Per table: dump files, rows read, lines rejected and dumps without exactly one header line.

    A dump written as a folder of part files counts as one file.
    """
    parts = []
    for name, t in tables.items():
        dataset = F.regexp_extract("file_path", rf"^(.*?{t.spec.file_stem.replace('.', '[.]')}[.]tsv[^/]*)", 1)
        per_file = t.lines.groupBy(dataset.alias("dataset")).agg(
            F.count_if(F.col("kind") == "row").alias("rows"),
            F.count_if(F.col("kind").isin(*REJECTED)).alias("rejected_lines"),
            F.count_if(F.col("kind") == "header").alias("headers"))
        parts.append(per_file.agg(
            F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("rejected_lines"), F.lit(0)).alias("rejected_lines"),
            F.count_if(F.col("headers") != 1).alias("files_without_header"))
            .select(F.lit(name).alias("table_name"), "files", "rows", "rejected_lines", "files_without_header"))
    return reduce(DataFrame.unionByName, parts)
