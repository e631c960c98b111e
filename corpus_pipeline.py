"""Prepares a document table for training: filters, removes copies and repeats, and packs tokens.

Each stage takes the documents its predecessor kept and returns what it keeps,
with the columns of ``documents``; the last returns training sequences.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm import exact_copies, ngram_join, packing, quality, repeats
from corpuslab.llm.common import read_columns, staged, tokenizer_file
from corpuslab.session import bounded_broadcast

MIN_QUALITY = 0.3
MAX_SENT_IDS = 1_000_000  # dropped ids that are sent to every executor; with more, rows are joined by a shuffle


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the rows of ``labels``."""
    labels = read_columns(spark, sf_dir, "labels", "doc_id", F.col("quality").alias("label"))
    return docs.filter(quality.fit(docs, labels).score(F.col("text")) >= MIN_QUALITY)


def numbered(docs: DataFrame, nulls_last: bool = True) -> tuple[DataFrame, str]:
    """``docs`` with a number that only one row has and that rises with ``doc_id``, and that column's name.

    Ids that are all there and differ are such numbers. Otherwise the rows are
    sorted, numbered and written, so that numbers stay with their rows.
    """
    row = next(name for i in count() if (name := f"row_{i}") not in docs.columns)
    odd = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    if odd.isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    order = F.asc_nulls_last("doc_id") if nulls_last else F.asc_nulls_first("doc_id")
    fixed = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    return staged(fixed.orderBy(order, row).withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def without(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """Removes the ``dropped`` numbers; while these are few, texts stay where they are."""
    return rows.join(bounded_broadcast(staged(dropped, "dropped"), MAX_SENT_IDS), row, "left_anti").drop(row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each group of equal texts, whether ids are missing, repeat or not."""
    rows, row = numbered(docs, nulls_last=False)
    found = exact_copies.find_exact_copies(rows.select(F.col(row).alias("doc_id"), "text"))
    return without(rows, found.filter("not kept").select(F.col("doc_id").alias(row)), row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group linked by shared word 5-grams.

    Documents without an id are compared, too, and give way to those with one.
    """
    rows, row = numbered(docs)
    found = ngram_join.similar_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    return without(rows, found.filter("doc_id != component_id").select(F.col("doc_id").alias(row)), row)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that an earlier document, or the text itself, already has.

    Documents are in order of their ids; those without one come last.
    """
    rows, row = numbered(docs)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    cut = repeats.cut_repeats(rows.select(F.col(row).alias("doc_id"), "text", others), keep_first=True)
    text = F.col("cut.kept").cast("string")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of 1,024."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
