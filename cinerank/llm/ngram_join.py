"""Similarity join of documents by their word n-grams, as a blocked sparse matrix product.

Documents are the rows and n-grams the columns of a 0/1 matrix; the product
with its transpose holds how many n-grams two documents share.  Most of it is
never computed:

* Columns are ordered from rare to frequent.  Two sets that are similar enough
  share a column among the first few of each, so only those columns are
  multiplied at first.
* What the columns after a shared one can still add is bounded by the sizes of
  both sets.  A pair that cannot reach the threshold is discarded there.
* Inside a column every document is multiplied with the ``PIVOTS`` first ones of
  a random order.  Near copies are connected by that already.  Where a column still
  holds documents of several components, those outside the largest are
  multiplied with the rest in blocks of rows and columns.
* A short parity sketch of each set bounds how many n-grams two of them share,
  and what can still be similar is confirmed on whole sets.

No row is made per pair of a large group, and no link between components is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.near_dedup import shingle_sets
from cinerank.llm.phrases import BitTable
from cinerank.llm.words import text_parts
from cinerank.operators.joins import sized_broadcast
from cinerank.session import materialize

SIMILARITY = 0.85
PIVOTS = 4
BUCKETS = 1 << 18
BLOCK_GRAMS = 1 << 17
BLOCK_ROWS = 1 << 11
BLOCK_COLUMNS = 1 << 12
SKETCH_BYTES = 1 << 20


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype(np.int64)


def _prefix(n: np.ndarray, percent: int) -> np.ndarray:
    """How many columns of sets of these sizes hold one that any similar enough set shares."""
    return np.where(n > 0, n + 1 - (percent * n + 99) // 100, 0)


def _column_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the n-grams of each hash bucket are, as the logarithm of their number in all sets.

    Any order of the columns gives right results; this one keeps frequent passages out of the first columns.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in text_parts(batches, "text"):
            counts += np.bincount(_bucket(shingle_sets(batch.column("text"), size)[0]), minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = counts.select("bucket", F.log2("n").cast("int").alias("level")).toArrow()
    levels = np.zeros(BUCKETS, dtype=np.uint8)
    levels[counts["bucket"].to_numpy()] = counts["level"].to_numpy()
    return levels


def parity_sketches(hashes: np.ndarray, at: np.ndarray) -> pa.Array:
    """One bit for every place ``hash % m``: whether an odd number of the set's hashes falls there.

    Sets follow one another in ``hashes`` and begin at ``at``; ``m`` is the power of two from the set's size on.
    """
    n = np.diff(at)
    width = 1 << np.ceil(np.log2(np.maximum(n, 64))).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(width)])
    rows = np.repeat(np.arange(len(n)), n)
    places = begin[rows] + (hashes & (width[rows] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(places, minlength=begin[-1]) & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(bits)])


def least_differences(one: pa.Array, i: np.ndarray, other: pa.Array, j: np.ndarray) -> np.ndarray:
    """For each pair of sets ``one[i]`` and ``other[j]``, how many n-grams one of them has alone, at least, by their sketches.

    An n-gram of both sets flips the same place of both sketches, so every place that differs needs one of its own.
    A longer sketch is folded to the length of the shorter one.
    """
    out = np.zeros(len(i), dtype=np.int64)
    if not len(i):
        return out
    sides = []
    for sketches in (one, other):
        begin = np.frombuffer(sketches.buffers()[1], dtype=np.int32)[sketches.offset :][: len(sketches) + 1]
        data = sketches.buffers()[2]
        sides.append((begin[:-1], np.diff(begin), np.frombuffer(data, dtype=np.uint8)))
    (x_begin, x_width, x), (y_begin, y_width, y) = sides
    widths = x_width[i].astype(np.int64) << 32 | y_width[j]
    for both in np.unique(widths):
        pairs = np.flatnonzero(widths == both)
        wide = (int(both) >> 32, int(both) & (2**32 - 1))
        step = max(1, SKETCH_BYTES // max(wide))
        for low in range(0, len(pairs), step):
            part = pairs[low : low + step]
            folded = [
                np.bitwise_xor.reduce(data[begin[:, None] + np.arange(width)].reshape(len(part), -1, min(wide)), axis=1)
                for data, begin, width in ((x, x_begin[i[part]], wide[0]), (y, y_begin[j[part]], wide[1]))
            ]
            out[part] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1)
    return out


def _first_columns(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, n, digest, sketch, grams): size and digests of each set, and those n-grams of which similar sets share one."""
    shared = texts.sparkSession.sparkContext.broadcast(_column_levels(texts, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            hashes, at = shingle_sets(batch.column("text"), size)
            n = np.diff(at)
            digests = [
                hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(at[:-1], at[1:])
            ]
            sketches = parity_sketches(hashes, at)
            rows = np.repeat(np.arange(len(n)), n)
            hashes = hashes[np.lexsort((hashes, shared.value[_bucket(hashes)], rows))]
            length = _prefix(n, percent)
            keep = np.arange(len(hashes)) - at[:-1][rows] < length[rows]
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(hashes[keep].view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.array(digests, pa.binary()), sketches, lists],
                names=["id", "n", "digest", "sketch", "grams"],
            )

    return texts.mapInArrow(run, "id long, n long, digest binary, sketch binary, grams array<long>")


def _shared_cells(classes: DataFrame) -> DataFrame:
    """(gram, id, n, place, size): the first columns that two or more documents have, with their number of documents.

    Most columns belong to one document.  A bit table keeps nearly all of those from being sent to the join.
    """
    counts = classes.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("size"))
    shared = materialize(counts.filter("size > 1"), "shared_columns")
    table = classes.sparkSession.sparkContext.broadcast(BitTable.of(shared.select(F.col("gram").alias("print"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("grams")
            grams, length = lists.flatten(), lists.value_lengths().to_numpy()
            keep = np.flatnonzero(table.value.holds(grams.to_numpy().view(np.uint64)))
            rows = np.repeat(np.arange(len(length)), length)[keep]
            place = keep - (np.cumsum(length) - length)[rows]
            columns = [batch.column("id").take(pa.array(rows)), batch.column("n").take(pa.array(rows)), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, grams.take(pa.array(keep))], names=["id", "n", "place", "gram"])

    cells = classes.select("id", "n", "grams").mapInArrow(run, "id long, n long, place int, gram long")
    return cells.join(shared, "gram")


def _reaches(overlap: Column, n: Column, other: Column, percent: int) -> Column:
    """Whether an overlap makes two sets of these sizes similar enough."""
    return overlap * (100 + percent) >= percent * (n + other)


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): documents that share one of their first columns and may reach the threshold."""
    order = Window.partitionBy("gram").orderBy(F.xxhash64("id"), "id")
    first = members.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= PIVOTS)
    pivots = first.groupBy("gram").agg(F.collect_list(F.struct("id", "n", "place")).alias("pivots"))
    pairs = members.join(materialize(pivots, "pivots"), "gram").select("id", "n", "place", F.explode("pivots").alias("p"))
    # Columns before the first shared one add nothing, and those after it at most what is left of the smaller rest.
    most = F.least(F.col("n") - F.col("place"), F.col("p.n") - F.col("p.place"))
    pairs = pairs.filter("id <> p.id").filter(_reaches(most, F.col("n"), F.col("p.n"), percent))
    return pairs.select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct()


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that, by their sketches, have too many n-grams of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column("n").to_numpy()
            rows = np.arange(batch.num_rows)
            apart = least_differences(batch.column("sketch_a"), rows, batch.column("sketch_b"), rows)
            keep = (both - apart) * (100 + percent) >= 2 * percent * both
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    one = classes.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    two = classes.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "sketch_a", "sketch_b")
    return both.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text_a", "text_b"):
            x, at = shingle_sets(batch.column("text_a"), size)
            y, by = shingle_sets(batch.column("text_b"), size)
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                a, b = x[at[i] : at[i + 1]], y[by[i] : by[i + 1]]
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = both > 0 and both * (100 + percent) >= percent * (len(a) + len(b))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(sized_broadcast(ids), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    texts = materialize(texts, "paired_texts")
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a long, b long")


def overlaps(x: np.ndarray, at: np.ndarray, y: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The number of n-grams that each set of one block shares with each of the other.

    Sets follow one another in ``x`` and begin at ``at``.  Only columns that both
    blocks have are multiplied, ``BLOCK_COLUMNS`` at a time.
    """
    out = np.zeros((len(at) - 1, len(by) - 1), dtype=np.int64)
    columns = np.intersect1d(x, y)
    for low in range(0, len(columns), BLOCK_COLUMNS):
        part = columns[low : low + BLOCK_COLUMNS]
        sides = []
        for grams, starts in ((x, at), (y, by)):
            place = np.minimum(np.searchsorted(part, grams), len(part) - 1)
            found = np.flatnonzero(part[place] == grams)
            side = np.zeros((len(starts) - 1, len(part)), dtype=np.float32)
            side[np.searchsorted(starts, found, "right") - 1, place[found]] = 1
            sides.append(side)
        out += np.rint(sides[0] @ sides[1].T).astype(np.int64)
    return out


def spanning_links(i: np.ndarray, j: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connect the same nodes as the links (i, j) do."""
    root = np.arange(nodes)
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if np.array_equal(least, root):
            break
        root = least
    some = np.flatnonzero(root != np.arange(nodes))
    return some, root[some]


def _product(rows: DataFrame, select: Callable[[pa.StructArray, pa.StructArray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """The result of ``select`` for each two blocks of rows and the overlaps of their ``grams``.

    The first block holds documents outside the main component of their open
    columns, the second any documents there whose sizes allow a link.
    Overlaps within a component are 0.

    Open columns with few documents, as most have, are one block, sent once and
    multiplied with itself.  Only larger ones are cut, by sizes and then at random.
    """
    blocks_for = F.greatest(F.sum(F.size("grams")) / BLOCK_GRAMS, F.count("*") / BLOCK_ROWS)
    content = F.struct([c for c in rows.columns if c not in ("low", "class", "main")])

    def product(one: pa.StructArray, other: pa.StructArray) -> pa.RecordBatch:
        sides = []
        for side in (one, other):
            grams = side.field("grams")
            sides += [grams.flatten().to_numpy(), np.concatenate([[0], np.cumsum(grams.value_lengths().to_numpy())])]
        apart = np.not_equal.outer(one.field("root").to_numpy(), other.field("root").to_numpy())
        return select(one, other, overlaps(*sides) * apart)

    def run_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, main in enumerate(batch.column("main").to_pylist()):
                rows = batch.column("rows")[row].values
                yield product(rows.filter(pa.array(rows.field("root").to_numpy() != main)), rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield product(*(batch.column(c)[row].values for c in ("outside", "others")))

    large = sized_broadcast(materialize(rows.groupBy("low").agg(blocks_for.alias("blocks")).filter("blocks > 1").select("low"), "large"))
    small = rows.join(large, "low", "left_anti").groupBy("low", "main").agg(F.collect_list(content).alias("rows"))
    small = small.select("main", "rows").mapInArrow(run_small, schema)

    rows = rows.join(large, "low", "left_semi")
    cells = rows.groupBy("low", "class").agg(F.ceil(blocks_for).alias("blocks"))
    rows = rows.join(sized_broadcast(cells), ["low", "class"])

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias(f"{name}_block")
        return rows.groupBy("low", "class", block).agg(F.collect_list(content).alias(name))

    outside = blocks(rows.filter("root <> main"), "outside").withColumn(
        "class", F.explode(F.array(F.col("class") - 1, "class", F.col("class") + 1))
    )
    both = outside.join(blocks(rows, "others"), ["low", "class"])
    both = both.repartition("low", "class", "outside_block", "others_block").select("outside", "others")
    return small.unionByName(both.mapInArrow(run, schema))


def _rest_of_columns(members: DataFrame, classes: DataFrame, roots: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that connect all similar documents of different components, which multiplying with pivots left out.

    A column is open when its documents belong to several components.  Open
    columns with the same smallest component are taken together.  There, the
    documents outside the component with the most members are multiplied with
    those of other components whose sizes allow a link: first by their first
    columns and sketches, to find the documents that may have a link at all,
    then those by their whole sets.  A block of the second product returns no more links than it has documents.
    """
    named = members.filter(F.col("size") > PIVOTS + 1).join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = materialize(named.select("gram", "id", F.coalesce("component", "id").alias("root")), "columns")
    open_columns = named.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    open_columns = materialize(open_columns.select("gram", "low"), "open_columns")
    rows = materialize(named.join(open_columns, "gram").select("id", "root", "low").distinct(), "open_rows")
    sizes = rows.groupBy("low", "root").agg(F.count("*").alias("members"))
    main = sizes.groupBy("low").agg(F.max_by("root", F.struct("members", "root")).alias("main"))
    # Sets that are similar enough have sizes of the same class or of classes next to each other.
    size_class = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / min(percent, 99)) + 1e-9).cast("int")
    # Columns that one document has alone add to no product.
    lists = members.groupBy("id").agg(F.first("n").alias("n"), F.collect_list("gram").alias("grams"))
    rows = rows.join(sized_broadcast(main), "low").join(lists, "id").join(classes.select("id", "sketch"), "id")
    rows = materialize(rows.withColumn("class", size_class), "block_rows")

    def possible(one: pa.StructArray, other: pa.StructArray, shared: np.ndarray) -> pa.RecordBatch:
        n, other_n = one.field("n").to_numpy(), other.field("n").to_numpy()
        # All columns up to the earlier end of both are in here; later ones add at most the rest of that set.
        most = shared + np.maximum.outer(n - _prefix(n, percent), other_n - _prefix(other_n, percent))
        most = np.minimum(most, np.minimum.outer(n, other_n))
        i, j = np.nonzero((shared > 0) & (most * (100 + percent) >= percent * np.add.outer(n, other_n)))
        both = n[i] + other_n[j]
        near = (both - least_differences(one.field("sketch"), i, other.field("sketch"), j)) * (100 + percent) >= 2 * percent * both
        ids = np.union1d(one.field("id").to_numpy()[i[near]], other.field("id").to_numpy()[j[near]])
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64())], names=["id"])

    def linked(one: pa.StructArray, other: pa.StructArray, shared: np.ndarray) -> pa.RecordBatch:
        n, other_n = (side.field("grams").value_lengths().to_numpy().astype(np.int64) for side in (one, other))
        i, j = np.nonzero((shared > 0) & (shared * (100 + percent) >= percent * np.add.outer(n, other_n)))
        ids = np.concatenate([one.field("id").to_numpy(), other.field("id").to_numpy()])
        a, b = spanning_links(i, j + len(one), len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, "text"):
            hashes, at = shingle_sets(batch.column("text"), size)
            grams = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), grams], names=["id", "grams"])

    some = sized_broadcast(materialize(_product(rows, possible, "id long").distinct(), "possible"))
    texts = texts.join(some, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    sets = texts.mapInArrow(whole_sets, "id long, grams array<long>")
    rows = materialize(rows.select("id", "root", "low", "main", "class").distinct().join(sets, "id"), "whole_rows")
    return _product(rows, linked, "a long, b long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, similarity: float = SIMILARITY
) -> DataFrame:
    """(id, n_shingles, component_id): the documents that links between similar texts connect.

    Two documents are linked when the Jaccard similarity of their sets of
    distinct runs of ``words`` words (A to Z lower-cased) is at least
    ``similarity``, in whole percent.  ``component_id`` is the smallest id
    reachable over links.

    Null and empty texts have no n-grams and stay alone; a text of fewer words
    has one, all of them.  Rows that repeat an id count as one document, that
    with the smallest text; a null id stays null.  Other columns are ignored.
    """
    percent = round(100 * similarity)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(_first_columns(rows, words, percent), "first_columns")
    # Documents with equal sets are one row of the matrix.
    classes = sets.filter("n > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "sketch", "grams"))
    )
    classes = materialize(classes, "matrix_rows")
    members = materialize(_shared_cells(classes), "cells")
    pairs = materialize(_possible(_candidates(members, percent), classes, percent), "pairs")
    links = materialize(_confirmed(pairs, rows, words, percent), "links")
    more = _rest_of_columns(members, classes, connected_components(links), rows, words, percent)
    roots = connected_components(links.unionByName(more))
    grouped = sets.select("id", "n", "digest").join(classes.select("digest", F.col("id").alias("head")), "digest", "left")
    grouped = grouped.join(roots.withColumnRenamed("node", "head"), "head", "left")
    return grouped.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "head", "id").alias("component_id")
    )
