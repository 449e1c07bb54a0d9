"""Removing passages that repeat, by matching short runs of words and extending them.

Words are normalised (A to Z lower-cased, white space ignored) and hashed.  Of every
``LEAST_WORDS // 2`` or so runs of words that follow each other, the one with the
smallest hash is an anchor.  The choice depends on nothing but the words, so two
places that share ``LEAST_WORDS`` words share an anchor.  Of all anchors with one
digest the first by document id and position stays.  A later one is extended word by
word against the first, in both directions.  What these matches cover goes from the
text where it has at least ``LEAST_WORDS`` words in a row.

Characters of scripts written without spaces count as a word each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import _LOWER, mix, span_hashes, utf8_of, word_spans
from cinerank.session import materialize

LEAST_WORDS = 25
_ROWS = 1000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_spans``, with no-break and wide spaces between words and unspaced characters as words of their own."""
    lead = np.flatnonzero(data >= 0xC2)
    if not len(lead):
        return word_spans(data, rows)
    size = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int64) & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    blank = (code == 0xA0) | (code == 0x202F) | (code == 0x3000)
    if blank.any():
        data = data.copy()
        for k in range(3):
            data[lead[blank & (size > k)] + k] = ord(" ")
    alone = np.zeros(len(code), dtype=bool)
    for low, high in _UNSPACED:
        alone |= (code >= low) & (code <= high)
    starts, ends, bounds = word_spans(data, rows)
    if alone.any():
        cuts = np.concatenate([lead[alone], lead[alone] + size[alone]])
        word = np.searchsorted(starts, cuts, "right") - 1
        cuts = np.unique(cuts[(cuts > starts[word]) & (cuts < ends[word])])
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        bounds = np.searchsorted(starts, rows)
    return starts, ends, bounds


class Words:
    """The words of a column of texts, and their runs of ``run`` words; ``reach`` runs in a row have an anchor."""

    def __init__(self, column: pa.Array, least_words: int) -> None:
        self.run = least_words // 2 + 1
        self.reach = least_words + 1 - self.run
        self.data, self.rows = utf8_of(column)
        self.starts, self.ends, self.bounds = _spans(self.data, self.rows)
        self.hashes = span_hashes(_LOWER[self.data], self.starts, self.ends)
        n = max(0, len(self.hashes) - self.run + 1)
        digests = np.zeros(n, dtype=np.uint64)
        for k in range(self.run):
            digests = digests * _FACTOR + self.hashes[k : k + n]
        self.digests = mix(digests)

    def anchors(self) -> np.ndarray:
        """The words at which an anchor begins."""
        n = max(0, len(self.digests) - self.reach + 1)
        least = self.digests[:n].copy()
        for k in range(1, self.reach):
            np.minimum(least, self.digests[k : k + n], out=least)
        # Only runs within one text.
        text = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n]
        whole = np.arange(n) + self.reach + self.run - 1 <= text
        chosen = np.zeros(len(self.digests), dtype=bool)
        for k in range(self.reach):
            chosen[k : k + n] |= whole & (self.digests[k : k + n] == least)
        return np.flatnonzero(chosen)

    def around(self, at: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Short hashes of the words before and after the anchors at ``at``, nearest first; 0 outside their texts.

        A shared passage goes on for fewer than ``reach`` words after its last anchor and before its first.
        """
        steps = np.arange(1, self.reach)
        place = at[:, None] + np.concatenate([-steps, self.run - 1 + steps])
        inside = (place >= self.bounds[text][:, None]) & (place < self.bounds[text + 1][:, None])
        near = (self.hashes[np.where(inside, place, 0)] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        return np.where(inside, near, np.uint32(0))

    def found(self, wanted: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of lists of (unit, digest) per text, those that the text has: index in the flat list, word and text."""
        text = np.repeat(np.arange(len(wanted)), wanted.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = wanted.flatten()
        at = flat.field("unit").to_numpy(zero_copy_only=False).astype(np.int64) + self.bounds[text]
        digest = flat.field("digest").to_numpy(zero_copy_only=False).view(np.uint64)
        index = np.flatnonzero(at + self.run <= self.bounds[text + 1])
        index = index[self.digests[at[index]] == digest[index]]
        return index, at[index], text[index]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def _anchors(least_words: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words = Words(part.column("text"), least_words)
            at = words.anchors()
            text = np.searchsorted(words.bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(text)),
                    pa.array((at - words.bounds[text]).astype(np.int32)),
                    pa.array(words.digests[at].view(np.int64)),
                ],
                names=["id", "unit", "digest"],
            )

    return anchors


def _surroundings(least_words: int):
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words = Words(part.column("text"), least_words)
            _, at, text = words.found(part.column("firsts"))
            near = words.around(at, text)
            size = near.shape[1] * 4
            offsets = pa.py_buffer(np.arange(len(at) + 1, dtype=np.int32) * np.int32(size))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.digests[at].view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(near.tobytes())]),
                ],
                names=["digest", "near"],
            )

    return surroundings


def _covered(words: Words, later: pa.Array) -> np.ndarray:
    """Whether each word is part of a match with an earlier place."""
    index, at, text = words.found(later)
    theirs = later.flatten().field("near").take(pa.array(index)).to_pylist()
    theirs = np.frombuffer(b"".join(theirs), dtype=np.uint32).reshape(len(at), 2 * (words.reach - 1))
    same = (words.around(at, text) == theirs) & (theirs != 0)
    before, after = (np.logical_and.accumulate(side, axis=1).sum(axis=1) for side in np.split(same, 2, axis=1))
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(edges, at - before, 1)
    np.add.at(edges, at + words.run + after, -1)
    return np.cumsum(edges)[:-1] > 0


def _remove(least_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words = Words(part.column("text"), least_words)
            covered = _covered(words, part.column("later"))
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            opens = np.zeros(len(covered) + 1, dtype=bool)
            opens[words.bounds] = True
            first = np.flatnonzero(covered & (opens[:-1] | ~np.append(False, covered[:-1])))
            last = np.flatnonzero(covered & (opens[1:] | ~np.append(covered[1:], False)))
            long = last - first + 1 >= least_words
            first, last = first[long], last[long]
            text = np.searchsorted(words.bounds, first, "right") - 1
            start = chars[words.starts[first]] - chars[words.rows[text]]
            end = chars[words.ends[last]] - chars[words.rows[text]]
            texts, spans = part.column("text").to_pylist(), [[] for _ in range(part.num_rows)]
            for i, a, b in zip(text.tolist(), start.tolist(), end.tolist()):
                spans[i].append({"start": a, "end": b})
            for i in np.unique(text).tolist():
                for span in reversed(spans[i]):
                    texts[i] = texts[i][: span["start"]].rstrip(" ") + texts[i][span["end"] :]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(texts, pa.string()), pa.array(spans, kind)], names=["id", "text", "removed"]
            )

    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(id, text, removed): each text without the passages that an earlier place already has.

    ``removed`` lists the passages as character offsets (start, end) in the
    original text.  A text that is wholly repeated becomes empty; a null text
    stays null.  Rows with a null id are returned unchanged.  Rows that repeat
    an id lose what each of them shares with an earlier place of any of them.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.filter("id IS NOT NULL").mapInArrow(_anchors(least_words), "id long, unit int, digest long")
    found = materialize(found, "anchors")
    firsts = found.groupBy("digest").agg(F.min(F.struct("id", "unit")).alias("first"), F.count("*").alias("n"))
    firsts = materialize(firsts.filter("n > 1").select("digest", "first"), "firsts")
    wanted = firsts.groupBy("first.id").agg(F.collect_list(F.struct("first.unit", "digest")).alias("firsts"))
    near = texts.join(wanted, "id").mapInArrow(_surroundings(least_words), "digest long, near binary")
    # Written first, so that the join can split the rows of a very frequent anchor.
    near = materialize(near.groupBy("digest").agg(F.max("near").alias("near")).join(firsts, "digest"), "surroundings")
    later = found.join(near, "digest").filter(F.struct("id", "unit") != F.col("first"))
    later = later.groupBy("id").agg(F.collect_list(F.struct("unit", "digest", "near")).alias("later"))
    return (
        texts.join(later, "id", "left")
        .mapInArrow(_remove(least_words), "id long, text string, removed array<struct<start: long, end: long>>")
        .withColumnRenamed("id", id_col)
        .withColumnRenamed("text", text_col)
    )
