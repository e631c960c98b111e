"""Turning in-row arrays into rows.

The plain generators (``explode``, ``posexplode``, ``inline``) make Spark add
a ``size(array) > 0`` filter below the generator, which evaluates the whole
array expression a second time. For arrays computed in the same query (token
lists, per-document counts, page blocks) that doubles the work, so these
helpers use the ``_outer`` forms and drop the single all-null row that an
empty array yields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def posexplode_rows(df: DataFrame, array: Column | str, keep=(), pos: str = "pos",
                    value: str = "value") -> DataFrame:
    """One row per element with its 0-based position; empty or null arrays give no rows."""
    out = df.select(*keep, F.posexplode_outer(_col(array)).alias(pos, value))
    return out.filter(F.col(pos).isNotNull())


def explode_rows(df: DataFrame, array: Column | str, keep=(), value: str = "value") -> DataFrame:
    """One row per element (null elements kept); empty or null arrays give no rows."""
    return posexplode_rows(df, array, keep, "__pos", value).drop("__pos")


def inline_rows(df: DataFrame, array: Column | str, keep=(), key: str = "term") -> DataFrame:
    """One row per struct element, fields as columns; rows whose ``key`` field is null are dropped."""
    out = df.select(*keep, F.inline_outer(_col(array)))
    return out.filter(F.col(key).isNotNull())
