"""Intermediate tables of one run, kept in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelcat.session import checkpoint_dir


class Scratch:
    """Parquet tables under a new folder of ``spark.checkpoint.dir``.

    Writing a table cuts the lineage: a lost executor costs a re-read, not a
    recomputation.  ``drop`` removes tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path, compression=compression)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables written by this object that nothing reads any more."""
        for name in names:
            if name in self._written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(name)
