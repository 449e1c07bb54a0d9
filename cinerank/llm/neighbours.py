"""Approximate nearest neighbours by cosine, with a hash-prefix forest.

Each tree turns a vector into a long hash string, one bit per random
hyperplane, and keeps the strings sorted.  Vectors near each other tend to share
long prefixes.  A query finds its longest match in every tree; then all trees
ascend together, one bit at a time, until the ranges under the shared prefixes
hold enough candidates, which are compared exactly.

Vectors are spread over shards of bounded size with a forest each.  The queries
visit every shard, in blocks, so recall does not depend on the size of the
table.  Equal vectors are one entry, so large groups of copies do not crowd
others out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import materialize

TREES = 48
DEPTH = 32
REACH = 0.8
SHARD_ROWS = 16384
QUERY_ROWS = 4096


class Forest:
    """Sorted hash strings of the distinct rows of a matrix of unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 1) -> None:
        planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * DEPTH))
        self.planes = planes
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as a number."""
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, DEPTH)
        return bits @ (1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, reach: float = REACH):
        """For each query the rows under the longest common depth at which the trees' ranges hold ``reach`` times all rows."""
        strings = self.strings(queries)
        low = np.zeros((len(queries), TREES), dtype=np.int64)
        high = np.full_like(low, len(self.order))
        open_ = np.ones(len(queries), dtype=bool)
        for depth in range(DEPTH, 0, -1):
            rest = (1 << (DEPTH - depth)) - 1
            at = np.flatnonzero(open_)
            if not len(at):
                break
            first = np.stack([np.searchsorted(self.sorted[:, t], strings[at, t] & ~rest) for t in range(TREES)], 1)
            last = np.stack([np.searchsorted(self.sorted[:, t], strings[at, t] | rest, "right") for t in range(TREES)], 1)
            enough = (last - first).sum(1) >= reach * len(self.order)
            low[at[enough]], high[at[enough]] = first[enough], last[enough]
            open_[at[enough]] = False
        for a, b in zip(low, high):
            seen = np.zeros(len(self.order), dtype=bool)
            for t in range(TREES):
                seen[self.order[a[t] : b[t], t]] = True
            yield np.flatnonzero(seen)


def _search(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(rows) and len(queries):
            ids = rows["id"].to_numpy()
            matrix, wanted = (np.array(t["vector"].to_pylist(), dtype=np.float64) for t in (rows, queries))
            order = np.argsort(ids, kind="stable")
            ids, matrix = ids[order], matrix[order]
            keys = np.ascontiguousarray(matrix + 0.0).view(np.dtype((np.void, matrix.shape[1] * 8))).ravel()
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            members = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[members], np.arange(len(first) + 1))
            distinct = matrix[first]
            norms = np.linalg.norm(distinct, axis=1)
            lengths = np.linalg.norm(wanted, axis=1)
            forest = Forest(distinct / norms[:, None])
            for query, vector, length, found in zip(
                queries["id"].to_pylist(), wanted, lengths, forest.candidates(wanted / lengths[:, None])
            ):
                scores = distinct[found] @ vector / (norms[found] * length)
                if len(found) > k + 1:
                    kept = scores >= np.partition(scores, -k - 1)[-k - 1]
                    found, scores = found[kept], scores[kept]
                near = []
                for entry, value in zip(found, scores):
                    # Of equal vectors only the first ids can be among the nearest.
                    same = ids[members[bounds[entry] : bounds[entry + 1]][: k + 1]]
                    near += [(-value, i) for i in same.tolist() if i != query]
                for value, i in sorted(near)[:k]:
                    out["query_id"].append(query)
                    out["id"].append(i)
                    out["score"].append(-value)
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows found for each row where ``is_query`` holds.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, and only vectors of equal length are compared.  Of rows that repeat
    an id the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    rows = materialize(rows.withColumn("size", F.size("vector")), "vectors")
    n, wanted = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-wanted // QUERY_ROWS) or 1
    shard, block = (F.pmod(F.xxhash64("id"), F.lit(x)) for x in (shards, blocks))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    index = rows.select("id", "vector", "size", shard.alias("shard"), every(blocks).alias("block"))
    queries = rows.filter("query").select("id", "vector", "size", every(shards).alias("shard"), block.alias("block"))
    keys = ["size", "shard", "block"]
    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
