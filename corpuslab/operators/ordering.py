"""Exact positions within ordered groups, without gathering a group in one task.

A ``row_number()`` window sends each whole group to one task, which breaks
down when one group holds a large share of all rows. Here rows are range
partitioned on (group, order) keys, so a large group spans many partitions;
each partition numbers its rows locally, and a small table of per-partition
counts gives every partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.session import cut_lineage


def with_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   out: str = "position") -> DataFrame:
    """Adds ``out``: the 0-based rank of each row within its group by ``order_cols``.

    ``order_cols`` must order rows totally within a group. With no
    ``group_cols`` the result is a dense id from 0 to N-1 over all rows.
    """
    keys = [*group_cols, *order_cols]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    staged = cut_lineage(ordered.withColumn("__pid", F.spark_partition_id())
                         .withColumn("__mid", F.monotonically_increasing_id()))
    bounds = staged.groupBy("__pid", *group_cols).agg(
        F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__cnt"))
    w = Window.orderBy("__pid") if not group_cols else \
        Window.partitionBy(*group_cols).orderBy("__pid")
    bounds = bounds.withColumn(
        "__before",
        F.coalesce(F.sum("__cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per (partition, group) pair: adaptive execution broadcasts it.
    joined = staged.join(bounds.drop("__cnt"), ["__pid", *group_cols])
    return joined.withColumn(out, (F.col("__before") + F.col("__mid") - F.col("__first")).cast("long")) \
        .drop("__pid", "__mid", "__first", "__before")
