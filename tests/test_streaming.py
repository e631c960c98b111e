"""Streaming jobs: final results equal the batch jobs, and restarts neither lose nor repeat input."""

from __future__ import annotations

import os

from conftest import assert_same_rows
from corpuslab.functions.stoplist import WORD_LISTS, build_stoplist
from corpuslab.plans import words
from corpuslab.sources.tables import read_table
from corpuslab.streaming import jobs


def test_stream_frequent_words_matches_batch(spark, sf01):
    assert_same_rows(jobs.stream_frequent_words(spark, sf01), words.FREQUENT_WORDS_SQL, sf01)


def _totals(table):
    return {r.term: r.n for r in table.read().collect()}


def test_frequent_words_restart(spark, sf01, tmp_path):
    src, ckpt, out = (str(tmp_path / x) for x in ("src", "ckpt", "out"))
    articles = read_table(spark, sf01, "articles")
    parts = articles.randomSplit([1.0, 1.0, 1.0], seed=3)
    stop = build_stoplist(read_table(spark, sf01, "stop_terms"), WORD_LISTS)
    parts[0].write.parquet(os.path.join(src, "a"))
    parts[1].write.parquet(os.path.join(src, "b"))
    first = jobs.frequent_words_stream(spark, src + "/*/*.parquet", stop, ckpt, out, files_per_batch=1)
    again = jobs.frequent_words_stream(spark, src + "/*/*.parquet", stop, ckpt, out, files_per_batch=1)
    assert _totals(first) == _totals(again)
    parts[2].write.parquet(os.path.join(src, "c"))
    final = _totals(jobs.frequent_words_stream(spark, src + "/*/*.parquet", stop, ckpt, out, files_per_batch=1))
    expected = {r.term: r.n for r in words.frequent_words(spark, sf01).collect()}
    assert final == expected


def test_many_small_files_make_one_batch(spark, sf01, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path / "run")
    read_table(spark, sf01, "articles").repartition(5).write.parquet(src)
    stop = build_stoplist(read_table(spark, sf01, "stop_terms"), WORD_LISTS)
    assert jobs.frequent_words_stream(spark, src, stop, base + "/ckpt", base + "/out").versions() == [0]
