"""Ranked search of all documents for the terms of many items, without an index of the documents.

The terms of all items form one Aho-Corasick automaton.  Each has a guard at
both ends, and texts are searched with every run of other characters as
such a guard, so only whole terms match.  One scan of the texts finds how often
each document has each term; a second pass over these counts scores documents,
keeping the best of each item in every task.

Items are taken in blocks of bounded size.  Only their terms travel to the
workers, and each block scans the documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.words import _LOWER, utf8_of
from cinerank.session import materialize

TOP = 10
BLOCK_TERMS = 200_000
CELLS = 1 << 21

_GUARD = 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_TERMS = np.where(_LETTER, _LOWER, np.uint8(_GUARD)).astype(np.uint8)


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order: runs of ASCII letters, digits and all characters beyond ASCII, A to Z lower-cased.

    Terms are strings of their UTF-8 bytes, as the automaton has them.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    return _TERMS[data].tobytes().decode("latin-1").split(" ") if len(data) else []


def _blocks(items: DataFrame) -> Iterator[dict]:
    """Items as {id: counts of its terms}, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = {}, 0
    for row in items.toLocalIterator():
        terms = Counter(filter(None, terms_of(row["text"])))
        if not terms:
            continue
        if size and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = {}, 0
        block[row["id"]] = terms
        size += len(terms)
    if block:
        yield block


def _term_counts(texts: DataFrame, terms: list[str]) -> DataFrame:
    """(id, n, term, times) per text: the number of its terms, and which of ``terms`` it has how often."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(shared.value):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        for batch in batches:
            data, rows = utf8_of(batch.column("text"))
            data = _TERMS[data]
            inside = data != _GUARD
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            edges = rows[:-1][rows[:-1] < rows[1:]]
            begins[edges] = inside[edges]
            before = np.concatenate([[0], np.cumsum(begins)])
            counts = []
            for a, b in zip(rows[:-1], rows[1:]):
                text = data[a:b].tobytes().decode("latin-1")
                counts.append(Counter(map(itemgetter(1), automaton.iter(f" {text} "))))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(c) for c in counts])]).astype(np.int32))
            which = pa.array([t for c in counts for t in c], pa.int32())
            times = pa.array([n for c in counts for n in c.values()], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(before[rows[1:]] - before[rows[:-1]]),
                    pa.ListArray.from_arrays(offsets, which), pa.ListArray.from_arrays(offsets, times),
                ],
                names=["id", "n", "term", "times"],
            )

    return texts.mapInArrow(scan, "id long, n long, term array<int>, times array<int>")


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """Of rows (item, score, id), the ``top`` first of each item by falling score, then by id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < top]


def _search_block(counts: DataFrame, block: dict, vocabulary: dict[str, int], total: tuple[int, int], top: int) -> DataFrame:
    """(item, id, score): the best documents that each task has for each item of a block."""
    docs, words = total
    known = counts.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    df[known["term"].to_numpy()] = known["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in df], dtype=np.int64)
    # For each term, the items that have it and how often.
    cells = sorted((vocabulary[t], i, n) for i, terms in enumerate(block.values()) for t, n in terms.items())
    term, item, repeats = np.array(cells, dtype=np.int64).T
    shared = counts.sparkSession.sparkContext.broadcast(
        (weight, np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, repeats, len(block))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, at, item, repeats, n_items = shared.value
        best = np.zeros((3, 0), dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, max(1, CELLS // n_items)):
                part = batch.slice(first, max(1, CELLS // n_items))
                hits = part.column("term")
                term, times = hits.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(part)), hits.value_lengths().to_numpy())
                length = 25 + (75 * part.column("n").to_numpy() * docs) // words
                points = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))
                n = np.diff(at)[term]
                cell = np.arange(n.sum()) + np.repeat(at[:-1][term] - np.cumsum(n) + n, n)
                scores = np.zeros(len(part) * n_items, dtype=np.int64)
                np.add.at(scores, np.repeat(doc, n) * n_items + item[cell], np.repeat(points, n) * repeats[cell])
                # The last place of each item so far is the least that still counts.
                least = np.ones(n_items, dtype=np.int64)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == top)
                least[full] = best[1, np.searchsorted(best[0], full, "right") - 1]
                some = np.flatnonzero(scores.reshape(-1, n_items) >= least)
                new = np.stack([some % n_items, scores[some], part.column("id").to_numpy()[some // n_items]])
                best = _best(np.concatenate([best, new], axis=1), top)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["item", "score", "id"])

    return counts.filter("id IS NOT NULL").mapInArrow(score, "item long, score long, id long")


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """(item, rank, document, score): the ``top`` documents of each item with a score above 0.

    A term of ``df`` documents weighs ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.  One that
    a document has ``tf`` times adds ``w * ((10**9 * tf) // (1000 * tf + 8 * m))`` for each time the
    item has it, where ``m`` grows with the document's length, and is 100 at the mean.  N counts the documents with terms.
    Equal scores go to the smaller document id.

    Null and empty texts have no terms.  Rows that repeat an item id count once, with the smallest text; null items have
    no result.  Repeated documents are ranked each; those with a null id count in all
    figures but are never found.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).filter("id IS NOT NULL")
    kind = items.schema["id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item {kind}, id long, score long")
    for block in _blocks(items.groupBy("id").agg(F.min("text").alias("text")).orderBy("id")):
        vocabulary = {t: i for i, t in enumerate(sorted({t for terms in block.values() for t in terms}))}
        counts = materialize(_term_counts(texts, list(vocabulary)), "term_counts")
        n, words = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n:
            break
        names = docs.sparkSession.createDataFrame(list(enumerate(block)), f"item long, name {kind}")
        best = _search_block(counts, block, vocabulary, (n, words), top).join(F.broadcast(names), "item")
        found = found.unionByName(best.select(F.col("name").alias("item"), "id", "score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
