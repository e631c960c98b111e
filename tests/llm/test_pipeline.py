"""The pipeline's stages keep every document that is no copy, whatever its id."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpuslab.llm.common import tokenizer_file

RNG = np.random.default_rng(11)


def prose(n: int) -> str:
    return " ".join("".join(RNG.choice(list("abcdefgh"), 6)) for _ in range(n))


# Made up for these tests: texts under missing and repeated ids.
A, B, C, D, E, PASSAGE = (prose(80) for _ in range(6))


def run(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t), 0) for i, t in rows],
                                 "doc_id long, text string, cut string, row_0 string, n_chars long, __row int")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies,
                                   corpus_pipeline.cut_repeated_passages])
def test_different_texts_stay_under_missing_and_repeated_ids(spark, stage):
    rows = [(None, A), (None, B), (7, C), (7, D), (8, E)]
    assert run(spark, stage, rows) == sorted(rows, key=repr)


def test_one_of_each_group_of_equal_texts_stays(spark):
    rows = [(None, A), (None, A), (7, B), (7, B), (7, C), (None, C), (3, D), (9, D)]
    assert run(spark, corpus_pipeline.drop_exact_copies, rows) == sorted([(None, A), (7, B), (7, C), (9, D)], key=repr)


def test_one_of_each_group_of_near_copies_stays(spark):
    rows = [(None, A + " end"), (9, A), (7, B), (7, B + " end"), (7, C), (3, C + " end"), (7, D), (None, E), (None, E + " end")]
    found = run(spark, corpus_pipeline.drop_near_copies, rows)
    assert [i for i, _ in found] == [3, 7, 7, 9, None]
    assert {t.removesuffix(" end") for _, t in found} == {A, B, C, D, E}


def test_passages_are_cut_from_later_documents_only(spark):
    rows = [(None, A + PASSAGE), (7, B + PASSAGE), (7, C), (3, D + PASSAGE)]
    assert run(spark, corpus_pipeline.cut_repeated_passages, rows) == sorted([(None, A), (7, B), (7, C), (3, D + PASSAGE)], key=repr)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies,
                                   corpus_pipeline.cut_repeated_passages])
def test_stages_keep_documents_with_distinct_ids(spark, stage):
    assert run(spark, stage, []) == []
    rows = [(5, A), (1, ""), (4, B), (3, C + PASSAGE)]
    assert run(spark, stage, rows) == sorted(rows, key=repr)


def test_packing_keeps_all_tokens(spark):
    docs = spark.createDataFrame([(1, A), (2, None), (3, E * 9)], "doc_id long, text string")
    pieces = corpus_pipeline.pack(spark, docs, "").toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in [(1, A), (2, ""), (3, E * 9)]:
        ids = np.frombuffer(b"".join(pieces["ids"][pieces["doc_id"] == doc_id]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert (pieces["offset"] + pieces["length"]).max() <= 1024


def test_rejected_documents_go_and_the_run_ends_with_sequences(spark, tmp_path):
    good = [prose(60) + ". " + prose(50) + "." for _ in range(60)]
    junk = ["$$$ ### " * int(RNG.integers(20, 60)) for _ in range(60)]
    rows = [(i, t, len(t)) for i, t in enumerate(good + junk)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()} == set(range(60))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces["doc_id"]) == set(range(60))
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 1024
