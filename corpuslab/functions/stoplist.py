"""Stop lists built from the ``stop_terms`` table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.text import strip_space

# Lists used by word counting, part-of-speech and sense jobs.
WORD_LISTS = ("english", "punctuation", "custom")
# The topic model also drops "..." and "mr.".
TOPIC_LISTS = ("english", "punctuation", "custom", "topic_extra")
# List used to measure stopword density when judging boilerplate paragraphs.
BOILERPLATE_LISTS = ("boilerplate_english",)


def build_stoplist(stop_terms: DataFrame, lists: Iterable[str] = WORD_LISTS) -> DataFrame:
    """Union of the chosen lists: terms trimmed and lowercased, distinct, non-empty.

    Returns one column, ``term``.
    """
    chosen = list(lists)
    return (
        stop_terms.filter(F.col("list_name").isin(chosen))
        .select(F.lower(strip_space("term")).alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )
