"""Finds documents with equal texts by comparing lists of chunk identifiers.

A text is cut where its content says so: after line feeds, and within long
lines every ``MAX_CHUNK`` characters. The corpus's distinct chunks form a table
that shows which digests stand for one chunk only. Such a digest identifies its
chunk; where chunks share a digest, their own bytes are added to it. Documents
are equal when their ordered identifier lists (recipes) are.

Each distinct chunk moves between executors once per task that holds it, to be
compared; after that only recipes move, however long the documents are.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.arrays import explode_rows
from corpuslab.llm.common import staged
from corpuslab.operators.joins import attach_groups

MAX_CHUNK = 4096


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only; null counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def sha256(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def chunks(text: Column) -> Column:
    """The chunks of ``text`` in order; joined, they give the text."""
    return F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{MAX_CHUNK}}}\n?|\n"), F.lit(0))


def shared_digests(texts: DataFrame, digest: Callable[[Column], Column] = sha256) -> list[bytes]:
    """Digests that different chunks of ``texts`` have in common, from the table of distinct chunks.

    No two chunks with one SHA-256 digest are known, so the list is empty unless ``digest`` is weak.
    """
    table = explode_rows(texts, chunks(F.col("text")), value="chunk").distinct()
    seen = table.groupBy(digest(F.col("chunk")).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return [bytes(row["digest"]) for row in seen.filter("n > 1").select("digest").collect()]


def recipe(text: Column, shared: list[bytes], digest: Callable[[Column], Column] = sha256) -> Column:
    """The chunk identifiers of ``text`` in order."""

    def identifier(chunk: Column) -> Column:
        own = digest(chunk)
        return F.when(own.isin(shared), F.concat(own, chunk.cast("binary"))).otherwise(own) if shared else own

    return F.transform(chunks(text), identifier)


def find_exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups documents whose texts are equal but for the case of A-Z.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts are equal. Of each group, the row with the largest ``doc_id``
    stays; where rows repeat an id, exactly one of them stays. ``digest`` turns
    a chunk into bytes; results are right with any.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    """
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    own = recipe(F.col("text"), shared_digests(texts, digest), digest)
    rows = staged(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), own.alias("recipe"),
                               F.monotonically_increasing_id().alias("row_id")), "recipes")
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row_id")).alias("keep"),
                                        F.count(F.lit(1)).alias("group_size"))
    found = attach_groups(rows, groups, "recipe", "group_size", rows.count())
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                        (F.col("keep.row_id") == F.col("row_id")).alias("kept"), "text_sha256")
