"""Corpus and crawl summaries: repeated articles and daily capture volume.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators import archive as ar
from corpuslab.plans.archive import CAPTURE_CTES_SQL
from corpuslab.sources.capture_index import parse_capture_index
from corpuslab.sources.tables import read_table


def content_key(*cols: str):
    """SHA-256 of the columns, null-aware (a null and an empty string differ)."""
    parts = [F.concat(F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.lit("1")),
                      F.coalesce(F.col(c), F.lit(""))) for c in cols]
    lengths = [F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in cols]
    return F.sha2(F.concat_ws("\u0001", *lengths, *parts), 256)


def duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that repeat an earlier article's URL, title and text: ``doc_id, canonical_doc_id``.

    The earliest copy is the one with the smallest doc_id. Only a 256-bit
    content hash and the doc_id are shuffled, and the minimum is combined
    map-side, so a text repeated many times costs little.
    """
    articles = read_table(spark, data_dir, "articles").select(
        "doc_id", content_key("original_url", "title", "text").alias("key"))
    first = articles.groupBy("key").agg(F.min("doc_id").alias("canonical_doc_id"))
    return (articles.join(first, "key")
            .filter(F.col("doc_id") != F.col("canonical_doc_id"))
            .select("doc_id", "canonical_doc_id"))


def captures_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid HTML captures per site and UTC day: ``site, day, n_captures, n_urls``.

    Repeated index lines count once; ``n_urls`` counts distinct SURT keys.
    """
    captures, _ = parse_capture_index(read_table(spark, data_dir, "capture_index"))
    valid = ar.valid_captures(captures)
    return (valid.select(F.substring_index("surt_url", ")", 1).alias("site"),
                         F.to_date("ts").alias("day"), "surt_url")
            .groupBy("site", "day")
            .agg(F.count(F.lit(1)).alias("n_captures"), F.count_distinct("surt_url").alias("n_urls")))


DUPLICATE_ARTICLES_SQL = """
WITH a AS (SELECT doc_id, min(doc_id) OVER (PARTITION BY original_url, title, text) AS canonical_doc_id
           FROM articles)
SELECT doc_id, canonical_doc_id FROM a WHERE doc_id <> canonical_doc_id"""

CAPTURES_PER_DAY_SQL = f"""WITH {CAPTURE_CTES_SQL}
SELECT split_part(surt_url, ')', 1) AS site, CAST(ts AS DATE) AS day,
       count(*) AS n_captures, count(DISTINCT surt_url) AS n_urls
FROM valid GROUP BY 1, 2"""
