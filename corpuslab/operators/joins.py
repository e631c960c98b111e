"""Joins that stay balanced when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key counts as hot when it holds more than this share of all rows, so there
# can never be more than HOT_SHARE hot keys: a table of them is safe to broadcast.
HOT_SHARE = 1000


def attach_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key``, whatever share of rows a key holds.

    ``key`` is one column or several. ``size`` is the column of ``groups`` with
    the number of rows of the key, or less.
    Keys above ``total / HOT_SHARE`` rows, of which there are at most
    ``HOT_SHARE``, are broadcast so that their rows stay where they are; the
    others are joined by a shuffle. ``rows`` is read twice: write it first.
    """
    limit = max(1, total // HOT_SHARE)
    hot = groups.filter(F.col(size) > limit)
    cold = groups.filter(F.col(size) <= limit)
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)))
