"""Near-duplicate groups of documents: MinHash with tensored banding.

A table key of plain banding needs its own minhashes.  Here two small
collections of half keys are made per document, each of ``ROWS`` minhashes,
and every pair of a half key from the first and one from the second collection
is a table key: ``HALVES ** 2`` tables for ``2 * HALVES * ROWS`` minhashes.
Two documents meet in a table when they agree on one half key of each
collection, which at a similarity of 0.8 fails for about 3 pairs in 1,000.

Documents that meet are candidates; every link is confirmed on the full sets.
Inside a table bucket each member is compared with the ``PIVOTS`` first
members of a random order, so a bucket costs in proportion to its size.  A
bucket of up to ``PIVOTS + 1`` documents is thereby compared in full.  Where a
larger bucket still spans several components, it makes them a family.  The
documents outside a family's main component are compared with the whole rest of
it, in blocks, so that no link is lost and no row is made per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.words import mix, text_parts, word_hashes
from cinerank.operators.joins import sized_broadcast
from cinerank.session import materialize

HALVES = 9
ROWS = 3
PIVOTS = 4
BLOCK = 128
SIMILARITY = 0.8

_FACTORS = mix(np.arange(1, 2 * HALVES * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text as sorted 64-bit hashes, one after another, and where each text begins.

    A text with fewer words than ``size`` has its whole word sequence as one
    shingle; a text without words, or a null, has none.
    """
    words, bounds = word_hashes(column)
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(n)])
    rows = np.repeat(np.arange(len(n)), n)
    at = bounds[:-1][rows] + np.arange(starts[-1]) - starts[:-1][rows]
    width = np.minimum(counts, size)[rows]
    hashes = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        more = width > k
        hashes[more] = mix(hashes[more] * np.uint64(0x9E3779B97F4A7C15) + words[at[more] + k] + np.uint64(1))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[first], rows[first]
    return hashes, np.searchsorted(rows, np.arange(len(n) + 1))


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            digests = [b""] * len(n)
            halves = np.zeros((len(n), 2 * HALVES), dtype=np.uint64)
            for i in some:
                digests[i] = hashlib.blake2b(hashes[bounds[i] : bounds[i + 1]].tobytes(), digest_size=16).digest()
            if len(some):
                for k, factor in enumerate(_FACTORS):
                    x = hashes * factor
                    least = np.minimum.reduceat(x ^ (x >> np.uint64(32)), bounds[some])
                    halves[some, k // ROWS] = mix(halves[some, k // ROWS] + least)
            flat = pa.array(halves.view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * 2 * HALVES), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), lists],
                names=["id", "n", "digest", "halves"],
            )

    return sketch


def _similar(size: int, percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text_a", "text_b"):
            x, at = shingle_sets(batch.column("text_a"), size)
            y, by = shingle_sets(batch.column("text_b"), size)
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                a, b = x[at[i] : at[i + 1]], y[by[i] : by[i + 1]]
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep[i] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return similar


def _table_keys(classes: DataFrame) -> DataFrame:
    """One row per document and table: every pair of a half key from either collection."""
    left = classes.select("id", "n", F.posexplode(F.slice("halves", 1, HALVES)).alias("i", "x"), "halves")
    right = left.select("id", "n", "i", "x", F.posexplode(F.slice("halves", HALVES + 1, HALVES)).alias("j", "y"))
    return right.select("id", "n", F.xxhash64("i", "x", "j", "y").alias("key"))


def _confirm(pairs: DataFrame, suspects: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = suspects.join(sized_broadcast(ids), "id", "left_semi")
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _similar(size, percent), "a long, b long"
    )


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of each bucket member with the bucket's first members in a random order.

    The first members travel as one short list per bucket, so the join makes
    one row per member, however many of them it is compared with.
    """
    order = Window.partitionBy("key").orderBy(F.xxhash64("id"), "id")
    first = members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PIVOTS)
    pivots = first.groupBy("key").agg(F.collect_list(F.struct("id", "n")).alias("pivots"))
    return (
        members.join(pivots, "key")
        .select("id", "n", F.explode("pivots").alias("pivot"))
        .filter("id <> pivot.id")
        .select(
            F.least("id", "pivot.id").alias("a"),
            F.greatest("id", "pivot.id").alias("b"),
            "n",
            F.col("pivot.n").alias("pivot_n"),
        )
    )


def _cross_links(size: int, percent: int):
    def cross_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = (batch.column(c)[row].values for c in ("queries", "others"))
                x, at = shingle_sets(left.field("text"), size)
                y, by = shingle_sets(right.field("text"), size)
                roots = right.field("root").to_numpy()
                n = np.diff(by)
                a, b = [], []
                for i, root in enumerate(left.field("root").to_pylist()):
                    mine = x[at[i] : at[i + 1]]
                    place = np.minimum(np.searchsorted(mine, y), len(mine) - 1)
                    both = np.add.reduceat(mine[place] == y, by[:-1], dtype=np.int64)
                    near = np.flatnonzero((100 * both >= percent * (len(mine) + n - both)) & (roots != root))
                    others = np.unique(roots[near]).tolist()
                    a += [root] * len(others)
                    b += others
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return cross_links


def _rest_of_families(members: DataFrame, roots: DataFrame, suspects: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): components, by their roots, that a link joins which comparing with pivots did not find.

    A bucket is open when its documents belong to several components, and a family
    is a set of components that open buckets connect.  In each, all documents
    outside the component with the most members are compared with every member
    of another component.
    """
    # One row per document, not per bucket and document, meets the components.
    named = members.filter(F.col("size") > PIVOTS + 1).groupBy("id").agg(F.collect_list("key").alias("keys"))
    named = named.join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = named.select(F.explode("keys").alias("key"), "id", F.coalesce("component", "id").alias("root"))
    open_keys = named.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    left = materialize(named.join(open_keys, "key").select("id", "root", "low").distinct(), "open")
    apart = left.select(F.col("root").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
    families = connected_components(materialize(apart, "apart"))
    left = left.select("id", "root").distinct()
    left = left.join(families.select(F.col("node").alias("root"), F.col("component").alias("family")), "root")
    sizes = left.groupBy("family", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"))
    rows = materialize(left.join(main, "family").join(suspects, "id"), "families")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK).cast("long"))
        return rows.groupBy("family", block.alias(f"{name}_block")).agg(
            F.collect_list(F.struct("root", "text")).alias(name)
        )

    both = blocks(rows.filter("root <> main"), "queries").join(blocks(rows, "others"), "family")
    more = both.repartition("family", "queries_block", "others_block").select("queries", "others")
    return more.mapInArrow(_cross_links(size, percent), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: float = SIMILARITY
) -> DataFrame:
    """(id, n_shingles, component_id, kept): the group of near copies that each document belongs to.

    Documents are linked when the Jaccard similarity of their sets of distinct
    word shingles (A to Z lower-cased) is at least ``similarity``, in whole
    percent.  ``component_id`` is the smallest id reachable over links, and the
    document with that id is ``kept``.

    Null and empty texts have no shingles and stay alone.  Rows that repeat an
    id count as one document, that with the smallest text; a null id stays
    null.  Other columns are ignored.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(
        texts.mapInArrow(_sketch(shingle), "id long, n long, digest binary, halves array<long>"), "sketches"
    )
    # Documents with equal sets are one class, compared once.  Written, so that the join back can split a large class.
    classes = sketches.filter("n > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("halves").alias("halves")
    )
    classes = materialize(classes, "classes")
    keys = _table_keys(classes)
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    members = materialize(keys.join(shared, "key"), "members")
    suspects = materialize(
        texts.join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")),
        "suspects",
    )
    pairs = _candidates(members).filter(f"100 * least(n, pivot_n) >= {percent} * greatest(n, pivot_n)")
    pairs = materialize(pairs.select("a", "b").distinct(), "pairs")
    links = materialize(_confirm(pairs, suspects, shingle, percent), "links")
    roots = connected_components(links)
    more = materialize(_rest_of_families(members, roots, suspects, shingle, percent), "more")
    merged = connected_components(more).select(F.col("node").alias("root"), F.col("component").alias("merged"))
    grouped = sketches.select("id", "n", "digest").join(
        classes.select("digest", F.col("id").alias("head")), "digest", "left"
    )
    grouped = grouped.join(roots.withColumnRenamed("node", "head"), "head", "left")
    grouped = grouped.withColumn("root", F.coalesce("component", "head")).join(merged, "root", "left")
    component = F.coalesce("merged", "root", "id")
    return grouped.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
