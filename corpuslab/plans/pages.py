"""Jobs that strip boilerplate from raw pages.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.stoplist import BOILERPLATE_LISTS, build_stoplist
from corpuslab.functions.html import page_title
from corpuslab.operators import archive
from corpuslab.operators import boilerplate as bp
from corpuslab.operators.frequencies import collect_stop_set
from corpuslab.functions.arrays import posexplode_rows
from corpuslab.session import as_table
from corpuslab.sources.tables import read_table, spread


def boilerplate_stop_list(spark: SparkSession, data_dir: str) -> list[str]:
    return collect_stop_set(build_stoplist(read_table(spark, data_dir, "stop_terms"), BOILERPLATE_LISTS))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = spread(read_table(spark, data_dir, "page_dumps"))
    return bp.with_blocks(pages, boilerplate_stop_list(spark, data_dir))


def clean_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page with its HTML replaced by its main text (``''`` when nothing is kept).

    One row per input row, repeats included: ``original_url, title, text``.
    """
    return _classified(spark, data_dir).select(
        "original_url", "title", bp.main_text(F.col("blocks")).alias("text"))


def classify_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per block of each page with its features and class.

    ``page_key`` is a hash of the page row (identical repeated rows share it);
    ``block`` is the 0-based block position; ``is_boilerplate`` is true unless
    the final class is ``good``.
    """
    c = _classified(spark, data_dir).select(
        "original_url", F.xxhash64("original_url", "title", "text").alias("page_key"), "blocks")
    x = posexplode_rows(c, "blocks", ("original_url", "page_key"), "block", "x")
    b = F.col("x.b")
    return x.select(
        "original_url", "page_key", F.col("block").cast("int"), b["tag"].alias("tag"),
        b["text"].alias("text"), b["length"].alias("length"),
        F.when(b["length"] > 0, b["link_chars"] / b["length"]).otherwise(F.lit(0.0)).alias("link_density"),
        b["stop_share"].alias("stopword_share"), b["heading"].alias("heading"),
        F.col("x.cf_class").alias("initial_class"), F.col("x.class").alias("final_class"),
        (F.col("x.class") != "good").alias("is_boilerplate"))


def page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the main text of each page changed from fetch to fetch: one row per version.

    Fetches without HTML and error pages neither start nor end a version.
    """
    fetches = spread(read_table(spark, data_dir, "page_snapshots")).withColumn("title", page_title("html"))
    texts = bp.with_blocks(archive.drop_error_pages(fetches), boilerplate_stop_list(spark, data_dir), "html")
    return archive.page_versions(as_table(
        texts.select("surt_url", "ts", "snapshot_id", bp.main_text(F.col("blocks")).alias("text")), "page-texts"))
