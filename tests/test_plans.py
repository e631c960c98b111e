"""Plan checks: corpus-scale jobs use no row-at-a-time Python and never funnel data into one partition."""

from __future__ import annotations

import pytest

from corpuslab.plans import  words


def test_frequent_words_shuffles_once_after_counting(spark, sf01):
    plan = words.frequent_words(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(term") == 1
    assert "partial_sum" in plan


def test_headline_sample_limits_before_shuffle(spark, sf01):
    from corpuslab.operators import clusters as cl
    from corpuslab.sources.tables import read_table

    rows = cl.export_rows(cl.memberships(read_table(spark, sf01, "cluster_runs")),
                          read_table(spark, sf01, "articles"))
    plan = cl.headline_sample(rows)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
