"""Size-checked broadcasts and null-safe lookups."""

from cinerank.operators.joins import broadcast_row_bound, null_safe_lookup, row_width, sized_broadcast


def _is_broadcast(df) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_wide_rows_lower_the_row_bound(spark):
    narrow = spark.createDataFrame([], "k bigint, v double")
    wide = spark.createDataFrame([], "k bigint, " + ", ".join(f"v{i} double" for i in range(40)))
    text = spark.createDataFrame([], "k bigint, name string")
    assert row_width(narrow) == 24 and row_width(text) == 44
    assert broadcast_row_bound(wide, max_bytes=10_000) == 10_000 // row_width(wide)
    assert broadcast_row_bound(narrow, max_rows=50, max_bytes=10_000) == 50


def test_sized_broadcast_hints_only_within_the_bound(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert _is_broadcast(sized_broadcast(df, max_rows=100))
    assert not _is_broadcast(sized_broadcast(df, max_rows=99))


def test_null_safe_lookup_matches_null_keys_and_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "id int, key string")
    table = spark.createDataFrame([("a", 1.5), (None, -2.0)], "key string, effect double")
    got = sorted(tuple(r) for r in null_safe_lookup(rows, table, "key", ["effect"]).collect())
    assert got == [(1, "a", 1.5), (2, None, -2.0), (3, "z", None)]
