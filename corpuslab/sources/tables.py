"""Explicit schemas and readers for the corpus tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers pass
an explicit schema, so no inference scan runs and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURE_INDEX = T.StructType([
    T.StructField("cdx_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

WARC_RECORDS = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_length", T.LongType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("warc_date", T.TimestampType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("http_headers", T.StringType()),
    T.StructField("body", T.StringType()),
])

PAGE_DUMPS = T.StructType([
    T.StructField("original_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

DOC_TOPICS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
])

CLUSTER_RUNS = T.StructType([
    T.StructField("run_path", T.ArrayType(T.StringType())),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("members", T.ArrayType(T.LongType())),
])

STOP_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

POS_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("freq", T.LongType()),
])

SENSE_INVENTORY = T.StructType([
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("sense_id", T.StringType()),
    T.StructField("gloss", T.StringType()),
])

CORPUS_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

CRAWL_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

EXPERIMENT_FILES = CORPUS_FILES

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("surt_url", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "capture_index": CAPTURE_INDEX,
    "warc_records": WARC_RECORDS,
    "page_dumps": PAGE_DUMPS,
    "articles": ARTICLES,
    "doc_topics": DOC_TOPICS,
    "cluster_runs": CLUSTER_RUNS,
    "stop_terms": STOP_TERMS,
    "pos_lexicon": POS_LEXICON,
    "sense_inventory": SENSE_INVENTORY,
    "corpus_files": CORPUS_FILES,
    "crawl_files": CRAWL_FILES,
    "experiment_files": EXPERIMENT_FILES,
    "page_snapshots": PAGE_SNAPSHOTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def data_version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """Path, size and modification time of every file of the named tables; changes when their data does."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spreads a table read as fewer than half as many partitions as the cluster has cores.

    Large inputs split into many partitions on their own and pass through
    unchanged. A small input stored as one block (one Parquet row group)
    would otherwise run every later text step in a single task; it is hash
    partitioned on ``keys`` (so later per-key steps need no new shuffle).
    Where that would not even double the tasks, it is not worth a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, cores), *keys) if keys else df.repartition(max(n, cores))
