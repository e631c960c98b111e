"""Streaming jobs: frequent words over arriving articles, page records over arriving index lines.

Both read new files of a table as micro-batches, keep their running state in
Spark's checkpointed state store (an aggregation in update mode) and upsert
the changed rows into a versioned output table. Run with the same
``checkpoint`` and ``out`` folders to resume after a stop; each call of the
``(spark, data_dir)`` form uses fresh folders and processes everything that
is available, then returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslab.functions.arrays import inline_rows
from corpuslab.functions.html import is_error_title, page_title
from corpuslab.functions.stoplist import WORD_LISTS, build_stoplist
from corpuslab.operators import frequencies as fq
from corpuslab.session import output_dir
from corpuslab.sources.capture_index import classify_lines, rejected_lines, typed_captures
from corpuslab.sources.tables import ARTICLES, CAPTURE_INDEX, read_table, table_path
from corpuslab.streaming.snapshots import VersionedTable, stream_path

TOTALS_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("n", T.LongType())])
PAGES_SCHEMA = T.StructType([
    T.StructField("surt_url", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("filename", T.StringType()), T.StructField("offset", T.LongType()),
    T.StructField("original_url", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])
CAPTURES_SCHEMA = T.StructType(PAGES_SCHEMA.fields[:5])
BATCH_BYTES = 1 << 30


def _arriving(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """New files under ``source`` as a stream, in batches of about ``BATCH_BYTES`` or of so many files.

    Every batch has costs of its own (tasks for each part of the state, copies of the state), so their number
    should follow the volume of the input and not how many files it came in.
    """
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*size).parquet(stream_path(spark, source))


def _run(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def frequent_words_stream(spark: SparkSession, source: str, stop: DataFrame, checkpoint: str,
                          out: str, min_count: int = 6, files_per_batch: int | None = None) -> VersionedTable:
    """Maintains frequent-word totals over article files arriving under ``source``.

    Each article is counted in its own row when it arrives (its per-document
    counts are final), so the state is one running sum per term.
    """
    articles = _arriving(spark, source, ARTICLES, files_per_batch)
    passing = fq.nonstop_term_counts(articles.select("doc_id", "text"), stop, min_count)
    totals = (inline_rows(passing, "counts").groupBy("term")
              .agg(F.sum("n").cast("long").alias("n")))
    table = VersionedTable(spark, out, ["term"], TOTALS_SCHEMA)
    _run(totals.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id)), checkpoint)
    return table


def stream_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent-word totals maintained over the articles table read as a stream."""
    stop = build_stoplist(read_table(spark, data_dir, "stop_terms"), WORD_LISTS)
    base = output_dir(spark, "stream-frequent-words")
    table = frequent_words_stream(spark, table_path(data_dir, "articles"), stop,
                                  f"{base}/checkpoint", f"{base}/totals")
    return table.read()


def archive_pages_stream(spark: SparkSession, source: str, records: DataFrame, checkpoint: str,
                         out: str, quarantine: str, files_per_batch: int | None = None) -> VersionedTable:
    """Maintains one page record per SURT key over index-line files arriving under ``source``.

    The state keeps the earliest valid HTML capture per key (ties: file name,
    offset), so a late line with an earlier time replaces the earlier choice.
    Batches note the choices that changed. Once all lines are read, these are
    joined to the static archive records and upserted, so a run reads the
    records once, however many batches it has; what a stopped run left over is
    made up for by the next. Unparseable lines stream to ``quarantine``.
    """
    lines = _arriving(spark, source, CAPTURE_INDEX, files_per_batch)
    classified = classify_lines(lines)
    captures = typed_captures(classified).filter(
        (F.col("mime") == "text/html") & (F.col("status_text") == "200"))
    best = captures.groupBy("surt_url").agg(
        F.min(F.struct("ts", "filename", "offset", "original_url")).alias("c"))
    choices = VersionedTable(spark, f"{checkpoint}/choices", ["surt_url"], CAPTURES_SCHEMA)
    table = VersionedTable(spark, out, ["surt_url"], PAGES_SCHEMA)

    _run(rejected_lines(classified).writeStream.format("parquet").option("path", quarantine),
         f"{checkpoint}/quarantine")
    _run(best.select("surt_url", "c.*").writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: choices.upsert(df, batch_id)), f"{checkpoint}/pages")
    done, last = (max(t.versions(), default=-1) for t in (table, choices))
    if last > done:
        recs = records.select("filename", "offset", "body")
        table.upsert(choices.read(after=done).join(recs, ["filename", "offset"], "left").select(
            "surt_url", "ts", "filename", "offset", "original_url",
            page_title("body").alias("title"), F.coalesce("body", F.lit("")).alias("text")), last)
    return table


def final_pages(table: VersionedTable) -> DataFrame:
    """Current page records without error-titled pages: ``surt_url, original_url, title, text``."""
    return (table.read().filter(~is_error_title("title"))
            .select("surt_url", "original_url", "title", "text"))


def stream_archive_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records maintained over the capture index read as a stream."""
    base = output_dir(spark, "stream-archive-pages")
    table = archive_pages_stream(spark, table_path(data_dir, "capture_index"),
                                 read_table(spark, data_dir, "warc_records"),
                                 f"{base}/checkpoint", f"{base}/pages", f"{base}/quarantine")
    return final_pages(table)
