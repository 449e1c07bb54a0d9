"""Running totals over a whole table or a hot group, without sorting either in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.joins import sized_broadcast

BITS = 12


def running_total(rows: DataFrame, group: str, value: str, order: str, tie: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``order`` holds 64-bit hashes, so their leading ``BITS`` bits cut every
    group into even slices.  Slice totals are summed first, and only the rows
    inside a slice are sorted together.  A null group is a group.
    """
    rows = rows.withColumn("_slice", F.shiftright(order, 64 - BITS))
    slices = rows.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_slice").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at"))
    return (
        rows.join(sized_broadcast(slices), same)
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_slice", "_group", "_at", "_offset", "_inside")
    )
