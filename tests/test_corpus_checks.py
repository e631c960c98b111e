"""Repeated-article and daily-capture jobs against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from corpuslab.plans import corpus_checks


@pytest.mark.parametrize("job,sql", [
    (corpus_checks.duplicate_articles, corpus_checks.DUPLICATE_ARTICLES_SQL),
    (corpus_checks.captures_per_day, corpus_checks.CAPTURES_PER_DAY_SQL),
])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, d), sql, d)
    assert n > 0


def test_null_and_empty_text_differ(spark):
    from corpuslab.plans.corpus_checks import content_key
    df = spark.createDataFrame([(1, None), (2, ""), (3, None)], "doc_id long, t string")
    keys = {r.doc_id: r.k for r in df.select("doc_id", content_key("t").alias("k")).collect()}
    assert keys[1] == keys[3] != keys[2]
