"""Load delivered ratings files as they land, each file once.

Delivered lines arrive as files; a file's lines always arrive together, so a
micro-batch holds whole files with their header lines.  Each batch is parsed
like a batch delivery; rows are upserted by (file_name, line_number) and
over-long lines go to a quarantine table.  Repeated keys can only be judged
against everything that has arrived, so that problem is added when the table
is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcat.schema import LANDING_LINES_SCHEMA, TITLE_RATINGS
from reelcat.sources import landing
from reelcat.streaming.state_table import UpsertSink, checkpoint_location, run_to_end, stream_area

FLAGGED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("tconst", T.StringType()), T.StructField("averageRating", T.DecimalType(3, 1)),
    T.StructField("numVotes", T.IntegerType()), T.StructField("_bad", T.BooleanType()),
    T.StructField("_null", T.BooleanType()), T.StructField("_orphan", T.BooleanType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


class _LandingBatch:
    def __init__(self, rows: UpsertSink, quarantine: UpsertSink, raw_titles: DataFrame):
        self.rows, self.quarantine, self.raw_titles = rows, quarantine, raw_titles

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.rows(landing.ratings_flags(batch, self.raw_titles), batch_id)
            self.quarantine(landing.quarantine_lines(batch, TITLE_RATINGS), batch_id)
        finally:
            batch.unpersist()


def stream_landing_ratings(spark: SparkSession, folder: str, raw_titles: DataFrame,
                           file_glob: str = "*.parquet", max_files_per_trigger: int = 10) -> DataFrame:
    """Parse ratings lines from files landing in ``folder``; returns all rows so far."""
    area = stream_area("landing_ratings", f"{folder}|{file_glob}")
    rows = UpsertSink(spark, f"{area}/rows", ["file_name", "line_number"], FLAGGED_SCHEMA)
    quarantine = UpsertSink(spark, f"{area}/quarantine", ["file_name", "line_number"], QUARANTINE_SCHEMA)
    stream = (spark.readStream.schema(LANDING_LINES_SCHEMA).option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))
    run_to_end(stream.writeStream.foreachBatch(_LandingBatch(rows, quarantine, raw_titles)),
               checkpoint_location(spark, area))
    return landing.finish_ratings_rows(rows.current())


def landed_quarantine(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Quarantined lines of the landing stream so far."""
    area = stream_area("landing_ratings", f"{folder}|{file_glob}")
    return UpsertSink(spark, f"{area}/quarantine", ["file_name", "line_number"], QUARANTINE_SCHEMA).current()
