"""JSON-lines datasets: the exchange format at the edges of the pipeline."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from corpuslab.sources.stories import qualified

SLICE_LINES = 500

PARSED = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("original_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists",
                keep_nulls: bool = True) -> None:
    """Writes ``df`` as JSON lines under the folder ``path``.

    ``mode='overwrite'`` replaces earlier output (Spark commits the new files
    as one job, so a rerun after a failure gives the same result);
    ``'errorifexists'`` refuses to touch an existing folder. Null values are
    written as ``null`` unless ``keep_nulls`` is false.
    """
    (df.write.mode(mode)
     .option("ignoreNullFields", str(not keep_nulls).lower())
     .json(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON lines with an explicit schema; malformed lines fail the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def numbered_lines(files: DataFrame) -> DataFrame:
    """Lines of text files with their number in the whole collection: ``collection, path, doc_id, line``.

    ``files`` has ``path`` and ``content``. A file's collection is its folder;
    files follow each other in code-point order of their paths. A final line
    feed starts no further line.
    """
    lines = F.split(F.regexp_replace("content", r"\n\z", ""), "\n", -1)
    cut = files.select(F.regexp_extract("path", r"(?s)^(.*)/", 1).alias("collection"), "path",
                       F.when(F.length("content") > 0, lines).otherwise(F.array().cast("array<string>")).alias("lines"))
    before = Window.partitionBy("collection").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.select("collection", "path", F.size("lines").cast("long").alias("n")).select(
        "path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # one small row per file
    return cut.join(starts, "path").select("collection", "path", "start", F.posexplode("lines").alias("i", "line")).select(
        "collection", "path", (F.col("start") + F.col("i")).alias("doc_id"), "line")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same for text files in storage, which are read in splits: no task holds a whole file.

    Splits number their lines on their own; a table with the line count of each
    split, its only use of a second reading, tells where each begins.
    """
    base = qualified(spark, folder).rstrip("/") + "/"
    split = ["path", "block"]
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder).select(
        F.replace("_metadata.file_path", F.lit(base), F.lit("")).alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    lines = lines.withColumn("collection", F.regexp_extract("path", r"(?s)^(.*)/", 1))
    before = Window.partitionBy("collection").orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("collection", *split).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        *split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, split).select("collection", "path", (F.col("row") + F.col("shift")).alias("doc_id"), "line")


@F.arrow_udf(PARSED)
def parsed_articles(lines: pa.Array) -> pa.Array:
    """URL, title and text of JSON objects, whatever their keys' case; ``readable`` is false for anything else.

    Only ``SLICE_LINES`` lines at a time become Python objects.
    """

    def as_text(value: object) -> str | None:
        if value is None:
            return None
        return (value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)).encode("utf-8", "replace").decode()

    def parsed(line: str) -> dict[str, object]:
        try:
            record = json.loads(line)
        except (ValueError, RecursionError):
            record = None
        found = {key.lower(): value for key, value in record.items()} if isinstance(record, dict) else {}
        return {"readable": isinstance(record, dict), "original_url": as_text(found.get("originalurl")),
                "title": as_text(found.get("title")), "text": as_text(found.get("text"))}

    kind = to_arrow_type(PARSED)
    return pa.concat_arrays([pa.array(map(parsed, lines[i:i + SLICE_LINES].to_pylist()), kind)
                             for i in range(0, max(len(lines), 1), SLICE_LINES)])
