"""Helpers shared by the training-data operators: reading, staging and drawing labelled rows."""

from __future__ import annotations

import os
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.session import output_dir


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table in the shared folder and reads it back.

    The result no longer depends on the executors that made it, and steps that
    use it several times do not compute it again.
    """
    path = output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``staged`` returned, once nothing that is still to run reads them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts and labels (0 or 1) to learn from: ``text``, ``label``.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are left
    out. Above ``max_rows`` labels, about that many are drawn by a hash of the
    id. The drawn labels are broadcast, so texts are filtered where they lie.
    """
    known = labels.dropna(subset=["doc_id", "label"])
    n = known.count()
    if n > max_rows:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double"))
