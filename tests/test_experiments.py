"""Saved experiments, summaries and versions on small inputs. All texts and results are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest
from corpuslab.operators import clusters as cl
from corpuslab.operators import language as lg
from corpuslab.operators import summaries as sm
from corpuslab.sources import jsonl


def test_lines_of_split_files_are_numbered(spark, tmp_path):
    # Made up for this test: blank and damaged lines.
    files = {"c/b.json": "{}\n\nx\n", "c/a.json": "".join('{"text": "%d"}\n' % i for i in range(5_000)), "d.json": "\nlast", "c/e.json": ""}
    (tmp_path / "c").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    table = spark.createDataFrame(list(files.items()), "path string, content string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = jsonl.read_numbered_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, jsonl.numbered_lines(table).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_bundle_parts_join_to_whole_bundles(spark):
    rows = spark.createDataFrame([("r", i % 2, i, f"u{i}", None, f"t{i}") for i in range(23)],
                                 "run string, cluster_id int, doc_id long, url string, title string, text string")
    whole = {r["clusterid"]: r["text"] for r in cl.bundles(rows).collect()}
    parts = sorted(cl.bundles(rows, max_docs=4).collect(), key=lambda r: (r["clusterid"], r["part"]))
    assert max(len(r["text"]) for r in parts) == 4
    assert {c: [t for r in parts if r["clusterid"] == c for t in r["text"]] for c in whole} == whole


def test_summaries_count_equal_sentences_once_and_ties_by_place(spark):
    texts = ["Zebra river. Apple pear.", "ZEBRA RIVER. Lemon grape.", "Zebra river. The of."]
    articles = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(9, "Other words.")], "doc_id long, text string")
    stop = spark.createDataFrame([("the",), ("of",)], "term string")
    members = spark.createDataFrame([(7, 0), (7, 1), (7, 2)], "cluster_id int, doc_id long")
    bag = sm.bag_of_words(sm.topic_token_arrays(articles, stop))
    weights = spark.createDataFrame([(d, t, 1.0) for d in range(3) for t in ("zebra", "river")] + [
        (0, "appl", 0.5), (0, "pear", 0.5), (1, "lemon", 0.5), (1, "grape", 0.5)], "doc_id long, term string, weight double")
    found = sm.summarize(members, articles, stop, weights, sm.term_rarity(bag, 4), 3).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"], r["sent_idx"], r["sentence"]) for r in found] == [
        (1, 0, 0, "Zebra river."), (2, 0, 1, "Apple pear."), (3, 1, 1, "Lemon grape.")]
    assert found[0]["score"] == pytest.approx(18 ** 0.5 / 19 ** 0.5, abs=1e-9)
    new = spark.createDataFrame([("x", "zebra zebra"), ("y", "unknown"), ("z", None)], "doc_id string, text string")
    assert sorted(map(tuple, sm.assign(new, members, stop, weights, sm.term_rarity(bag, 4)).collect())) == [
        ("x", 7, pytest.approx(3 / 19 ** 0.5, abs=1e-9)), ("y", None, 0.0), ("z", None, 0.0)]


def test_neighbours_change_tags(spark):
    lexicon = spark.createDataFrame([("to", "TO", 3), ("run", "NN", 2), ("can", "MD", 1), ("the", "DT", 9), ("go", "VB", 1), ("has", "VBZ", 1),
                                     ("told", "VBD", 1), ("are", "VBP", 1)], "word string, tag string, freq long")
    texts = {"to run": "TO VB", "can not run": "MD VB VB", "The big go": "DT NN NN", "has not told": "VBZ NN VBN", "can they ever are": "MD VB VB VB",
             "Paris likes Rome 4x quickly walked walking cats": "NNS NNS NNP CD RB VBD VBG NNS"}
    sentences = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc_id long, sent_idx int, sentence string")
    rows = lg.context_tags(sentences, lexicon).orderBy("doc_id", "pos").collect()
    assert [" ".join(r["tag"] for r in rows if r["doc_id"] == i) for i in range(len(texts))] == list(texts.values())
