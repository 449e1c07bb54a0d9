"""Collocations: phrases whose words occur together more often than their parts let expect.

Every run of words has a fingerprint, made from running sums of a polynomial
over word hashes, so that all runs of a length are hashed at once.  Phrases are
found in three passes over the texts:

1. Fingerprints of all word pairs are counted.
2. Runs of three words are counted where both pairs in them are frequent.
3. Runs of up to five words are counted where all their triples are frequent,
   each with a pointer to an occurrence.

A frequent phrase has only frequent parts, so no pass loses one.  Between
passes travels one bit table of fixed size; bits set by chance let a rare run
through to be counted, and it is dropped by its count.  Only frequent phrases are
read from the texts.  Runs that share a fingerprint by chance differ in a second
one over other byte values, and are counted apart; runs with the same text are one phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.words import _LOWER, mix, span_hashes, utf8_of, word_spans
from cinerank.operators.joins import sized_broadcast
from cinerank.session import materialize

LEAST = 100
LONGEST = 5
TOP = 2000
PART_BYTES = 1 << 20
_TABLE_WORDS = 21

_BASE = 0xA0761D6478BD642F
_INVERSE = pow(_BASE, -1, 2**64)
_ONE = np.uint64(1)

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
# Another value for every byte, for the second fingerprint.
_OTHER = np.random.default_rng(1).permutation(256).astype(np.uint8)


class Runs:
    """The words of texts, with fingerprints of runs of them that no piece boundary cuts."""

    def __init__(self, texts: pa.Array, groups: np.ndarray) -> None:
        self.data, self.rows = utf8_of(texts)
        breaks = _BREAK[self.data]
        self.data = np.where(breaks, np.uint8(10), _LOWER[self.data])
        self.starts, self.ends, bounds = word_spans(self.data, self.rows)
        self.text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        # Neither part of the sum ever falls, so equal sums mean the same piece of the same text.
        self.piece = np.concatenate([[0], np.cumsum(breaks)])[self.starts] + self.text
        self.groups = groups
        powers = np.full((2, len(self.starts) + 1), [[_BASE], [_INVERSE]], dtype=np.uint64)
        powers[:, 0] = 1
        self.up, self.down = np.multiply.accumulate(powers, axis=1)
        self.sums = self._sums(self.data)

    def _sums(self, data: np.ndarray) -> np.ndarray:
        words = span_hashes(data, self.starts, self.ends)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.up[:-1])])

    def starting(self, length: int) -> np.ndarray:
        """The first word of every run of ``length`` words inside a piece."""
        at = np.arange(len(self.starts) - length + 1)
        return at[self.piece[at] == self.piece[at + length - 1]]

    def fingerprints(self, at: np.ndarray, length: int, sums: np.ndarray | None = None) -> np.ndarray:
        """One hash per run and group of texts."""
        sums = self.sums if sums is None else sums
        run = (sums[at + length] - sums[at]) * self.down[at]
        return mix(mix(run + np.uint64(length)) + self.groups[self.text[at]])

    def second_fingerprints(self) -> np.ndarray:
        """Running sums for another fingerprint of the same runs."""
        return self._sums(_OTHER[self.data])


class BitTable:
    """A set of fingerprints as bits: never misses one, and seldom holds another."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @classmethod
    def of(cls, prints: DataFrame) -> BitTable:
        """From a table with a column ``print``.  At most ``2 ** _TABLE_WORDS`` rows reach the driver."""
        place = F.shiftrightunsigned("print", 64 - _TABLE_WORDS).alias("place")
        bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(print, {58 - _TABLE_WORDS}) & 63L))")
        rows = prints.groupBy(place).agg(F.bit_or(bit).alias("bits")).toArrow()
        words = np.zeros(1 << _TABLE_WORDS, dtype=np.uint64)
        words[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def holds(self, prints: np.ndarray) -> np.ndarray:
        found = self.words[(prints >> np.uint64(64 - _TABLE_WORDS)).astype(np.int64)]
        return (found >> ((prints >> np.uint64(58 - _TABLE_WORDS)) & np.uint64(63))) & _ONE == _ONE

    def runs(self, runs: Runs, length: int, part: int) -> np.ndarray:
        """First words of the runs whose every part of ``part`` words is in the table."""
        at = runs.starting(length)
        for k in range(length - part + 1):
            at = at[self.holds(runs.fingerprints(at + k, part))]
        return at


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    """Batches cut to a bounded number of bytes, as far as whole texts allow."""
    for batch in batches:
        step = max(1, PART_BYTES * batch.num_rows // max(1, batch.column("text").nbytes))
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            yield part, Runs(part.column("text"), part.column("lang_hash").to_numpy().view(np.uint64))


def _frequent_runs(texts: DataFrame, find: Callable[[Runs], np.ndarray], length: int, least: int) -> DataFrame:
    """Fingerprints of the runs that ``find`` selects and that occur at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in _parts(batches):
            prints, n = np.unique(runs.fingerprints(find(runs), length), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(n)], names=["print", "n"])

    counts = texts.select("text", "lang_hash").mapInArrow(count, "print long, n long")
    return counts.groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("print")


def _count_phrases(texts: DataFrame, triples: BitTable, longest: int, least: int) -> DataFrame:
    """(length, n, at): frequent runs of up to ``longest`` words, each with the place of an occurrence.

    The run of no words stands for all words of its language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(triples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, runs in _parts(batches):
            row = part.column("row").to_numpy()
            second = runs.second_fingerprints()
            for length in range(longest + 1):
                at = runs.starting(length or 1) if length < 2 else shared.value.runs(runs, length, min(length, 3))
                all_prints, others = runs.fingerprints(at, length), runs.fingerprints(at, length, second)
                prints, first, where, n = np.unique(all_prints, return_index=True, return_inverse=True, return_counts=True)
                if (others != others[first][where]).any():
                    both = np.stack([all_prints, others])
                    (prints, _), first, n = np.unique(both, axis=1, return_index=True, return_counts=True)
                begin = at[first]
                start = runs.starts[begin]
                end = runs.ends[begin + length - 1] if length else start
                columns = [
                    prints.view(np.int64), others[first].view(np.int64), np.full(len(first), length, np.int32), n,
                    row[runs.text[begin]], (start - runs.rows[runs.text[begin]]).astype(np.int32), (end - start).astype(np.int32),
                ]
                names = ["print", "other", "length", "n", "row", "start", "bytes"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    schema = "print long, other long, length int, n long, row long, start int, bytes int"
    counted = texts.select("row", "text", "lang_hash").mapInArrow(count, schema)
    # Any occurrence will do.  Plain numbers are aggregated by hashing, a struct would need all rows sorted.
    found = counted.groupBy("print", "other").agg(
        F.sum("n").alias("n"), *(F.first(c).alias(c) for c in ("length", "row", "start", "bytes"))
    )
    return found.filter(F.col("n") >= least).select("length", "n", F.struct("row", "start", "bytes").alias("at"))


def _read_phrases(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(lang, phrase, length, n): the phrases at the places found, words one space apart."""
    wanted = found.groupBy("at.row").agg(F.collect_list(F.struct("length", "n", "at")).alias("found"))
    places = texts.join(sized_broadcast(materialize(wanted, "phrase_places")), "row").select("lang", "text", F.explode("found").alias("f"))
    raw = F.substring(F.col("text").cast("binary"), F.col("f.at.start") + 1, F.col("f.at.bytes")).cast("string")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    phrase = F.regexp_replace(F.translate(raw, upper, upper.lower()), "[ \t]+", " ")
    # A repeated row gives the same phrase again, with the same fingerprints and count.
    read = places.select("lang", phrase.alias("phrase"), "f.length", "f.n", "f.at").distinct()
    return read.groupBy("lang", "phrase").agg(F.first("length").alias("length"), F.sum("n").alias("n"))


def collocations(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = LEAST,
    longest: int = LONGEST,
    top: int = TOP,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Texts are cut at punctuation and line ends into pieces and those at spaces
    and tabs into words (A to Z lower-cased).  A phrase has 2 to ``longest`` words
    and occurs ``a >= least`` times inside pieces, overlaps included.  Cut into two
    parts that occur ``l`` and ``r`` times, it scores ``1000 * a * n / (l * r)``, rounded down,
    where ``n`` counts the words of the language; the lowest cut counts, the first of equals.
    A phrase is left out if a longer one that holds it occurs as often.

    A null language is ``und``.  Null and empty texts have no words.  Repeated rows
    count each; rows that repeat an id with other texts are texts of their own.  Other columns are ignored.
    """
    if longest < 3:
        raise ValueError("longest must be 3 or more")
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, lang_col, text_col).alias("row"))
    texts = texts.withColumn("lang_hash", F.xxhash64("lang")).filter("text IS NOT NULL")
    sc = docs.sparkSession.sparkContext
    frequent = materialize(_frequent_runs(texts, lambda runs: runs.starting(2), 2, least), "frequent_pairs")
    pairs = sc.broadcast(BitTable.of(frequent))
    triples = _frequent_runs(texts, lambda runs: pairs.value.runs(runs, 3, 2), 3, least)
    frequent = frequent.unionByName(materialize(triples, "frequent_triples"))
    found = materialize(_count_phrases(texts, BitTable.of(frequent), longest, least), "phrase_counts")
    phrases = materialize(_read_phrases(texts, found), "phrases")

    known = sized_broadcast(phrases.filter("length > 0").select("lang", "phrase", "n"))
    words = F.split("phrase", " ")
    candidates = phrases.filter("length > 1").withColumnRenamed("n", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ").alias("right"),
    )
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    totals = phrases.filter("length = 0").select("lang", "n")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a", "n").agg(lowest)

    # A phrase inside a longer one that is as frequent also lies in one that is a word longer.
    parts = F.array(F.slice(words, F.lit(1), F.col("length") - 1), F.slice(words, F.lit(2), F.col("length") - 1))
    inside = candidates.filter("length > 2").select("lang", "a", F.explode(parts).alias("part"))
    inside = inside.select("lang", "a", F.array_join("part", " ").alias("phrase")).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inside, ["lang", "phrase", "a"], "left_anti")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
