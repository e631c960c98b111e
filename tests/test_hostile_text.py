"""Texts that once stopped a job or were read wrongly; all are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpuslab.functions.html import decode_entities
from corpuslab.functions.porter import _is_consonant
from corpuslab.functions.text import tokens
from corpuslab.operators.language import sentence_array


def one(spark, column, text):
    return spark.createDataFrame([(text,)], "text string").select(column).first()[0]


def test_long_joined_word_is_one_token(spark):
    text = "-".join("a" * 50_000)
    assert one(spark, tokens(F.col("text")), text) == [text]


def test_no_break_space_is_no_token(spark):
    assert one(spark, tokens(F.col("text")), "a b") == ["a", "b"]


def test_long_run_of_y():
    assert [_is_consonant("y" * 5_000, i) for i in (0, 1, 4_998, 4_999)] == [True, False, True, False]
    assert [_is_consonant("toy", 2), _is_consonant("syzygy", 1)] == [True, False]


def test_apostrophe_entity(spark):
    assert one(spark, decode_entities("text"), "it&apos;s &amp;apos;") == "it's &apos;"


def test_abbreviations_guard_periods_only(spark):
    text = "In the U.S? Yes. At 9p.m. Monday it ended."
    assert one(spark, sentence_array(F.col("text")), text) == ["In the U.S?", "Yes.", "At 9p.m. Monday it ended."]
