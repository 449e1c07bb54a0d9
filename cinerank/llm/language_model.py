"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs are kept as levels of a geometric scale.  An
n-gram of level ``q`` enters a Bloom filter ``q`` times, with the numbers 1 to
``q``; its level is read back by asking for 1, 2, 3 ... until one is missing.  The
filter has no keys and about ``BITS`` bits per entry, so it is a fraction of the
table of counts.  It is built in slices by hash, each by one task that also adds
up the counts, and broadcast to the workers in rounds of at most ``ROUND_BYTES``.  A
word pair lies in one slice, so the scores of all rounds add up to that of the text.

The probability of a word after another mixes the pair's share of the first
word with the word's own share.  Rounding counts down in numerators and up in
denominators keeps the sum over all words at 1 or less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import mix, word_hashes
from cinerank.session import materialize

BITS = 14
SLICE_TOKENS = 1 << 20
ROUND_BYTES = 1 << 27
HEAD_WORDS = 1 << 19
PAIR_WEIGHT = 0.5
LEVELS = np.unique(np.ceil(2 ** (np.arange(0, 120) / 2))).astype(np.float64)
_END = np.uint64(0x5E4D)
_ONE = np.uint64(1)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (A to Z lower-cased) of each text and one end after them, and where each text begins."""
    words, bounds = word_hashes(column)
    ends = bounds[1:] + np.arange(len(column))
    out = np.empty(len(words) + len(column), dtype=np.uint64)
    inner = np.ones(len(out), dtype=bool)
    inner[ends] = False
    out[ends], out[inner] = _END, words
    return out, np.concatenate([[0], ends + 1]).astype(np.int64)


def pairs_of(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, an end before the first, and the hash of both."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[starts[:-1]] = _END
    return before, mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])


def _slice_of(grams: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each n-gram; it never falls as hashes rise."""
    return ((grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _lists_by_slice(grams: np.ndarray, n: np.ndarray, slices: int) -> pa.RecordBatch:
    """Sorted n-grams and their counts as one row of lists per slice."""
    bounds = np.searchsorted(_slice_of(grams, slices), np.arange(slices + 1))
    some = np.flatnonzero(np.diff(bounds))
    offsets = pa.array(np.append(bounds[some], len(grams)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (grams.view(np.int64), n.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(some), *lists], names=["slice", "grams", "n"])


def _entries(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash that gives the place, and the bits there, for the entries of n-grams at levels."""
    entry = mix(grams + np.asarray(level).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    bits = np.zeros(len(grams), dtype=np.uint64)
    for k in range(5):
        bits |= _ONE << ((entry >> np.uint64(6 * k)) & np.uint64(63))
    return entry >> np.uint64(32), bits


def _build(table: pa.Table) -> pa.Table:
    """Add up the counts of a slice and store them in a filter of the size they need."""
    grams = table["grams"].combine_chunks().flatten().to_numpy().view(np.uint64)
    n = table["n"].combine_chunks().flatten().to_numpy()
    grams, which = np.unique(grams, return_inverse=True)
    top = np.searchsorted(LEVELS, np.bincount(which, n), "right")
    words = np.zeros(int(top.sum()) * BITS // 64 + 1, dtype=np.uint64)
    for level in range(1, int(top.max()) + 1):
        at, bits = _entries(grams[top >= level], level)
        np.bitwise_or.at(words, (at % np.uint64(len(words))).astype(np.int64), bits)
    return pa.table({"slice": [table["slice"][0].as_py()], "bits": pa.array([words.tobytes()], pa.binary())})


class CountFilter:
    """Counts of n-grams, rounded down to ``LEVELS``; rarely too high, as in any Bloom filter.

    Holds the slices from ``low`` on, of ``slices`` in all.
    """

    def __init__(self, parts: list[np.ndarray], low: int, slices: int) -> None:
        self.words, self.low, self.slices = np.concatenate(parts), low, slices
        self.sizes = np.array([len(p) for p in parts], dtype=np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def rounds(cls, lists: DataFrame, slices: int, most: int) -> Iterator[CountFilter]:
        """Filters of at most about ``most`` bytes that together hold all (slice, grams, n)."""
        built = materialize(lists.groupBy("slice").applyInArrow(_build, "slice long, bits binary"), "filter")
        sizes = dict(built.select("slice", F.octet_length("bits")).toArrow().to_pandas().itertuples(index=False))
        low = 0
        while low < slices:
            high, held = low, 0
            while high < slices and (high == low or held + sizes.get(high, 8) <= most):
                held += sizes.get(high, 8)
                high += 1
            parts = [np.zeros(1, np.uint64)] * (high - low)
            for row in built.filter(F.col("slice").between(low, high - 1)).toLocalIterator():
                parts[row["slice"] - low] = np.frombuffer(row["bits"], dtype=np.uint64)
            yield cls(parts, low, slices)
            low = high

    def holds_slice_of(self, grams: np.ndarray) -> np.ndarray:
        """Whether the slice of each n-gram is in this filter."""
        at = _slice_of(grams, self.slices) - self.low
        return (at >= 0) & (at < len(self.sizes))

    def counts(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each n-gram the count it has at least, and the one it stays below (0 and 1 if not stored)."""
        top = np.zeros(len(grams), dtype=np.int64)
        left = np.arange(len(grams))
        part = _slice_of(grams, self.slices) - self.low
        sizes, starts = self.sizes[part], self.starts[part]
        while len(left):
            at, bits = _entries(grams[left], top[left] + 1)
            found = (self.words[(starts[left] + at % sizes[left]).astype(np.int64)] & bits) == bits
            left = left[found]
            top[left] += 1
            left = left[top[left] < len(LEVELS) - 1]
        return np.concatenate([[0.0], LEVELS])[top], LEVELS[top]


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", round_bytes: int = ROUND_BYTES
) -> DataFrame:
    """Score whole texts with a model of the rows where ``training`` holds.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score) per row.
    Tokens are words and one end per text.  ``base_score`` is the log10
    probability under exact word counts with one added to each; ``score`` the
    log10 probability under the Bloom-filter model of words and pairs.

    Null and empty texts are a single end.  Repeated rows count and are scored
    one by one.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.filter("training").select("text")
    words = learned.mapInArrow(_count_words, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    words = materialize(words, "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    slices = total // SLICE_TOKENS + 1
    few = distinct // SLICE_TOKENS + 1

    def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("gram").to_numpy().view(np.uint64)
            order = np.argsort(grams)
            yield _lists_by_slice(grams[order], np.minimum(batch.column("n").to_numpy()[order], 2**31 - 1), few)

    def pair_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _lists_by_slice(*np.unique(pairs_of(*tokens(batch.column("text")))[1], return_counts=True), slices)

    lists = "slice long, grams array<long>, n array<int>"
    (of_words,) = CountFilter.rounds(words.mapInArrow(word_lists, lists), few, most=2**62)
    # The most frequent words are looked up in the task, so that only rare ones are shuffled.
    head = words.orderBy(F.desc("n"), "gram").limit(HEAD_WORDS).toArrow()
    grams = head["gram"].to_numpy().view(np.uint64) if len(head) else np.empty(0, np.uint64)
    order = np.argsort(grams)
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((of_words, grams[order], (head["n"].to_numpy() if len(head) else np.empty(0, np.int64))[order]))
    size = float(total + distinct + 1)
    sums = lambda x, starts: np.add.reduceat(x, starts[:-1])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                yield part, *tokens(part.column("text"))

    def pair_scores(of_pairs: CountFilter, tokens_: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The part of each text's score that comes from pairs in this filter."""
        before, pairs = pairs_of(tokens_, starts)
        distinct_, word = np.unique(tokens_, return_inverse=True)
        low, high = shared.value[0].counts(distinct_)
        context = high[np.minimum(np.searchsorted(distinct_, before), len(distinct_) - 1)]
        weight = PAIR_WEIGHT * context / (context + 20)
        here = np.flatnonzero(of_pairs.holds_slice_of(pairs))
        pair, which = np.unique(pairs[here], return_inverse=True)
        context, weight, word = context[here], weight[here], word[here]
        both = np.minimum(of_pairs.counts(pair)[0][which], context)
        chance = np.zeros(len(tokens_))
        chance[here] = np.log10(weight * both / context + (1 - weight) * ((low[word] + 1) / size))
        return sums(chance, starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, common, common_n = shared.value
        for part, tokens_, starts in parts(batches):
            distinct_, word = np.unique(tokens_, return_inverse=True)
            at = np.minimum(np.searchsorted(common, distinct_), max(0, len(common) - 1))
            known = common[at] == distinct_ if len(common) else np.zeros(len(distinct_), dtype=bool)
            n = np.where(known, common_n[at], 0)[word] if len(common) else np.zeros(len(word), dtype=np.int64)
            rare = ~known[word]
            offsets = np.concatenate([[0], np.cumsum(sums(rare.astype(np.int64), starts))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("key"),
                    pa.array(np.diff(starts)),
                    pa.array(sums((~rare).astype(np.int64), starts)),
                    pa.array(sums(np.where(rare, 0.0, np.log10((n + 1) / size)), starts)),
                    pa.array(pair_scores(first_pairs.value, tokens_, starts)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens_[rare].view(np.int64))),
                ],
                names=["id", "key", "n_tokens", "n_known", "base", "score", "rare"],
            )

    def more_scores(of_pairs) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, tokens_, starts in parts(batches):
                scores = pair_scores(of_pairs.value, tokens_, starts)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores)], names=["key", "more"])

        return run

    kind = texts.schema["id"].dataType.simpleString()
    texts = texts.select("id", "text", F.xxhash64("id", "text").alias("key"))
    rounds = CountFilter.rounds(learned.mapInArrow(pair_lists, lists), slices, round_bytes)
    first_pairs = sc.broadcast(next(rounds))
    scored = texts.mapInArrow(
        run, f"id {kind}, key long, n_tokens long, n_known long, base double, score double, rare array<long>"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    for of_pairs in rounds:
        # Equal rows have equal scores.
        more = texts.mapInArrow(more_scores(sc.broadcast(of_pairs)), "key long, more double")
        more = materialize(more.groupBy("key").agg(F.first("more").alias("more")), "more_scores")
        scored = scored.join(more, "key").withColumn("score", F.col("score") + F.col("more")).drop("more")
        scored = materialize(scored, "scores")
    rare = scored.select("row", F.explode("rare").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
    tail = rare.join(words, "gram", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("tail_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(size))).alias("tail_base"),
    )
    return scored.join(tail, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("tail_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
