"""Word-counting jobs against their reference SQL and small hand-made cases."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from corpuslab.functions.stoplist import build_stoplist
from corpuslab.operators import frequencies as fq
from corpuslab.plans import words


@pytest.mark.parametrize("job,sql", [
    (words.frequent_words, words.FREQUENT_WORDS_SQL),
    (words.build_stoplist_job, words.STOPLIST_SQL),
    (words.tokenize_text, words.TOKENS_SQL),
    (words.remove_stopwords, words.NONSTOP_TOKENS_SQL),
    (words.term_counts, words.TERM_COUNTS_SQL),
    (words.repeated_terms_per_doc, words.REPEATED_TERMS_SQL),
    (words.collection_term_counts, words.COLLECTION_TERM_COUNTS_SQL),
    (words.most_common_terms, words.MOST_COMMON_TERMS_SQL),
    (words.lowercase_records, words.LOWERCASE_RECORDS_SQL),
])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, collection string, text string")


def _stop(spark, terms):
    return build_stoplist(spark.createDataFrame([(t, "english") for t in terms],
                                                "term string, list_name string"))


def test_threshold_is_per_document(spark):
    docs = _docs(spark, [
        (1, "big", " ".join(["data"] * 6 + ["user"] * 5)),
        (2, "big", " ".join(["Data"] * 5 + ["user"] * 5)),
        (3, "small", " ".join(["DATA"] * 7 + ["user"] * 5 + ["the"] * 9)),
        (4, "small", None),
        (5, "big", ""),
    ])
    out = {r.term: r.n for r in fq.frequent_terms(docs, _stop(spark, ["the"])).collect()}
    assert out == {"data": 13}
    coll = fq.collection_term_counts(docs, _stop(spark, ["the"])).collect()
    assert [(r.term, r.n_big, r.n_small, r.n) for r in coll] == [("data", 6, 7, 13)]


def test_tokens_keep_prices_and_contractions(spark):
    docs = _docs(spark, [(1, "big", "Don't pay $3.50... U.S. a.m. -- x")])
    toks = [r.token for r in fq.tokenize(docs).orderBy("pos").collect()]
    assert toks == ["Don't", "pay", "$", "3.50", "...", "U.S", ".", "a.m", ".", "--", "x"]


def test_most_common_ties_by_term(spark):
    docs = _docs(spark, [(1, "big", "b a c b a c d the the the")])
    out = [(r.rank, r.term, r.n) for r in fq.most_common(docs, _stop(spark, ["the"]), n=3)
           .orderBy("rank").collect()]
    assert out == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_approx_jobs_within_bounds(spark, sf01):
    heavy = {r.term: r.n for r in words.approx_frequent_words(spark, sf01).collect()}
    exact = fq.term_counts(words._articles(spark, sf01))
    stop = {r.term for r in words.build_stoplist_job(spark, sf01).collect()}
    totals = {}
    for r in exact.collect():
        if r.term not in stop:
            totals[r.term] = totals.get(r.term, 0) + r.n
    t = sum(totals.values())
    for term, n in totals.items():
        if n >= 0.001 * t:
            assert abs(heavy[term] - n) <= 0.01 * n
        if n < 0.0005 * t:
            assert term not in heavy
    per_coll = {r.collection: r.n_terms for r in words.approx_distinct_terms(spark, sf01).collect()}
    docs = words._articles(spark, sf01)
    for coll, est in per_coll.items():
        vocab = {r.term for r in fq.term_counts(docs.filter(docs.collection == coll)).collect()} - stop
        assert abs(est - len(vocab)) <= 0.03 * len(vocab)
