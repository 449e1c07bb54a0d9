"""Join helpers.

A side is broadcast only after its row count has been checked against a
bound, which is lowered for wide rows so that the estimated bytes of one
copy stay within a budget.  Beyond the bound the join stays a shuffle join,
where adaptive query execution splits skewed partitions (a hot movie or a
heavy user).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows a dimension may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 500_000
# Estimated bytes a broadcast side may take.  A wide side (a key and many
# numbers) gets a lower row bound than a narrow one.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Scan partitions (128 MB each by default) below which an input is small enough to reshuffle.
SMALL_PARTITIONS = 16


# Bytes assumed for a variable-length value beyond its 8-byte slot: Spark's
# default size estimate of a string, and a larger guess for nested values.
STRING_BYTES = 20
NESTED_BYTES = 100


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row: an 8-byte slot per field plus the assumed size of variable-length values."""
    width = 8
    for f in df.schema.fields:
        width += 8
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            width += STRING_BYTES
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            width += NESTED_BYTES
    return width


def broadcast_row_bound(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> int:
    """The most rows ``df`` may have to be broadcast: the row bound, lowered for wide rows."""
    return max(1, min(max_rows, max_bytes // row_width(df)))


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is within the row and byte bounds, else ``df`` itself."""
    bound = broadcast_row_bound(df, max_rows)
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df


def null_safe_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    columns: list[str],
    max_rows: int = BROADCAST_MAX_ROWS,
    checked: bool = False,
) -> DataFrame:
    """Left join ``table`` on ``key`` with NULL matching NULL (a NULL level is a level).

    ``table`` has one row per key.  Its key is renamed before the join so the
    result keeps ``rows``' own key column unchanged.  ``checked`` says the
    table already went through ``sized_broadcast``, so it is not counted again.
    """
    side_key = f"_lk_{key}"
    side = table.select(F.col(key).alias(side_key), *columns)
    if not checked:
        side = sized_broadcast(side, max_rows)
    cond: Column = rows[key].eqNullSafe(side[side_key])
    return rows.join(side, cond, "left").drop(side_key)


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least the session's default parallelism.

    A small input file with one or two row groups is scanned by one or two
    tasks; before CPU-heavy per-row work (hashing, parsing) its rows are
    redistributed round-robin.  An input of ``SMALL_PARTITIONS`` or more passes
    through without a shuffle, however many cores there are.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < min(want, SMALL_PARTITIONS) else df
