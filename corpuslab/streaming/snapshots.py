"""Upsert tables for exactly-once ``foreachBatch`` sinks.

Micro-batch ``k`` writes its changed rows, and nothing else, to the folder
``v=k``. A batch replayed after a failure writes the same folder again with the
same content, so restarts neither lose nor double-count anything. Readers take
the newest row of every key. A full copy every few batches bounds how many
folders they read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder or glob as given; a single file as a glob."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


class VersionedTable:
    """A Parquet table under ``root``: a folder of changed rows per batch, and a full copy now and then."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType,
                 batches_per_copy: int = 50):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), list(keys), schema
        self.batches_per_copy = batches_per_copy

    def versions(self, kind: str = "v") -> list[int]:
        """Batches whose changes (``v``) or full copy (``full``) are completely written."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        names = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith(f"{kind}=")]
        return sorted(int(path.getName().split("=")[1]) for path in names if fs.exists(path.suffix("/_SUCCESS")))

    def read(self, after: int | None = None) -> DataFrame:
        """The newest row of every key, or of those that changed ``after`` a batch; empty if there is none."""
        copy = max(self.versions("full"), default=None) if after is None else None
        parts = [] if copy is None else [(copy, f"{self.root}/full={copy}")]
        parts += [(v, f"{self.root}/v={v}") for v in self.versions() if v > max(-1 if x is None else x for x in (copy, after))]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        frames = [self.spark.read.schema(self.schema).parquet(path).withColumn("__v", F.lit(v)) for v, path in parts]
        if len(frames) == 1:
            return frames[0].drop("__v")
        newest = F.max_by(F.struct(*self.schema.fieldNames()), "__v").alias("row")
        return reduce(DataFrame.unionByName, frames).groupBy(*[F.col(k).alias(f"__{k}") for k in self.keys]).agg(newest).select("row.*")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Writes the batch's rows, one per key, which replace earlier rows of their keys."""
        updates.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        copied = max(self.versions("full"), default=-1)
        if sum(v > copied for v in self.versions()) >= self.batches_per_copy:
            self.read().write.mode("overwrite").parquet(f"{self.root}/full={batch_id}")
