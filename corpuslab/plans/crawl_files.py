"""Jobs over a crawl's raw files: index files and gzip archives as they lie in its folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.html import page_title
from corpuslab.operators import archive as ar
from corpuslab.operators import boilerplate as bp
from corpuslab.plans.pages import boilerplate_stop_list
from corpuslab.session import cut_lineage, output_dir
from corpuslab.sources.capture_index import parse_capture_index
from corpuslab.sources.jsonl import write_jsonl
from corpuslab.sources.tables import read_table
from corpuslab.sources.warc_files import attach_pages, index_archives, index_lines


def crawl_files_to_corpus(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw index and archive files → one titled article with its main text per URL, also written as JSON lines.

    The earliest valid HTML capture of each URL counts. Bad index lines are set
    aside with their file name, and captures whose record is missing or cut off
    are reported; they have no title, so no article comes of them. The corpus
    replaces any earlier output at ``out``.
    """
    files = read_table(spark, data_dir, "crawl_files")
    lines = files.filter(F.col("path").endswith(".cdx")).select(
        F.col("path").alias("cdx_file"), F.explode(F.split(F.col("content").cast("string"), "\n")).alias("line"))
    captures, rejects = parse_capture_index(lines)
    rejects.filter("line <> ''").write.parquet(output_dir(spark, "capture-index-quarantine"))
    chosen = ar.one_capture_per_url(ar.valid_captures(captures))
    pages = attach_pages(chosen, files.filter(~F.col("path").endswith(".cdx")))
    articles = bp.with_blocks(pages.withColumn("title", page_title("html")), boilerplate_stop_list(spark, data_dir), "html")
    articles = cut_lineage(articles.select(
        "surt_url", "original_url", "title", bp.main_text(F.col("blocks")).alias("text"), "filename", "offset",
        F.col("html").isNull().alias("missing")))
    articles.filter("missing").select("surt_url", "filename", "offset").write.parquet(output_dir(spark, "missing-records"))
    corpus = ar.drop_error_pages(articles).select("surt_url", "original_url", "title", "text")
    write_jsonl(corpus, out or output_dir(spark, "corpus"), mode="overwrite")
    return corpus


def index_archive_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The capture index of archive files that came without one, also written as index text."""
    files = read_table(spark, data_dir, "crawl_files").filter(F.col("path").endswith(".warc.gz"))
    index = cut_lineage(index_archives(files))
    index_lines(index).write.text(out or output_dir(spark, "capture-index"))
    return index
