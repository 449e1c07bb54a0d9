"""Toxicity of texts from subword-bag embeddings.

A word is the set of its character n-grams, with ``<`` and ``>`` at its ends, and
itself.  Each has a vector; a word is the mean of its vectors, a text the mean
of its distinct words, and a linear softmax over that gives the probability of
the toxic class.  Vectors and softmax are trained together, in numpy.  A
misspelling never seen in training shares most n-grams, and so most of its
vector, with the word it comes from.

With two classes every gradient of a vector points along the difference of the
class weights, so a training step needs one number per n-gram and text, and a
trained model one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import _LOWER, mix, span_hashes, utf8_of, word_spans

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4, 5)
SAMPLE = 5000
THRESHOLD = 0.3
_CHUNK = 1 << 20
_PART_BYTES = 1 << 22


class Bag(NamedTuple):
    """Distinct words of texts: for each text its words, for each word its n-gram buckets."""

    words: np.ndarray
    texts: np.ndarray
    grams: np.ndarray
    gram_words: np.ndarray
    sizes: np.ndarray
    n_words: int


def bag(column: pa.Array) -> Bag:
    """The distinct words (A to Z lower-cased) of each text and their n-grams; nulls have none."""
    data, rows = utf8_of(column)
    data = _LOWER[data]
    starts, ends, bounds = word_spans(data, rows)
    hashes = span_hashes(data, starts, ends)
    distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    pairs = np.unique(text * max(1, len(distinct)) + word)
    texts, words = pairs // max(1, len(distinct)), pairs % max(1, len(distinct))
    sizes = np.maximum(np.bincount(texts, minlength=len(column)), 1)
    # The words one after another, each as <word>, in chunks; a gram may end in the next chunk.
    a = starts[first]
    size = ends[first] - a + 2
    begin = np.concatenate([[0], np.cumsum(size)])
    grams = [distinct % np.uint64(BUCKETS)]
    gram_words = [np.arange(len(distinct))]
    for low in range(0, begin[-1], _CHUNK):
        at = np.arange(low, min(low + _CHUNK + max(GRAMS) - 1, begin[-1]))
        owner = np.searchsorted(begin, at, "right") - 1
        place = at - begin[owner]
        left = size[owner] - place
        letters = data[np.clip(a[owner] + place - 1, 0, len(data) - 1)].astype(np.uint64)
        letters[place == 0], letters[left == 1] = ord("<"), ord(">")
        for n in GRAMS:
            at = np.flatnonzero(left[:_CHUNK] >= n)
            gram = np.full(len(at), n, dtype=np.uint64)
            for k in range(n):
                gram = gram * np.uint64(257) + letters[at + k]
            grams.append(mix(gram) % np.uint64(BUCKETS))
            gram_words.append(owner[at])
    return Bag(words, texts, np.concatenate(grams).astype(np.int64), np.concatenate(gram_words), sizes, len(distinct))


class Model(NamedTuple):
    """One number per n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float


def _means(bag: Bag, values: np.ndarray) -> np.ndarray:
    """Mean over a text's words of the mean over a word's n-grams."""
    word = np.bincount(bag.gram_words, values[bag.grams], bag.n_words) / np.maximum(
        np.bincount(bag.gram_words, minlength=bag.n_words), 1
    )
    return np.bincount(bag.texts, word[bag.words], len(bag.sizes)) / bag.sizes


def score(bag: Bag, model: Model) -> np.ndarray:
    """The probability of the toxic class for each text."""
    return 1 / (1 + np.exp(-np.clip(_means(bag, model.weights) + model.bias, -30, 30)))


def fit(bag: Bag, labels: np.ndarray, steps: int = 150, rate: float = 3000.0, momentum: float = 0.9, seed: int = 1) -> Model:
    """Train vectors and softmax together by gradient descent on the cross-entropy of 0/1 ``labels``."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS))
    classes = rng.normal(0, 1, DIMENSIONS)
    classes /= np.linalg.norm(classes)
    share = min(max(labels.mean() if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    bias = np.log(share / (1 - share))
    per_word = np.maximum(np.bincount(bag.gram_words, minlength=bag.n_words), 1)
    moved, moved_classes = np.zeros(BUCKETS), np.zeros(DIMENSIONS)
    for _ in range(steps):
        error = score(bag, Model(vectors @ classes, bias)) - labels
        by_word = np.bincount(bag.words, (error / bag.sizes)[bag.texts], bag.n_words) / per_word
        by_gram = np.bincount(bag.grams, by_word[bag.gram_words], BUCKETS) / max(1, len(labels))
        moved = momentum * moved - rate * by_gram
        moved_classes = momentum * moved_classes - by_gram @ vectors
        vectors += np.outer(moved, classes)
        classes += moved_classes
        bias -= 0.5 * error.mean() if len(labels) else 0.0
    return Model((vectors @ classes).astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> Model:
    """Fit on the documents with a 0/1 label.

    At most about ``sample`` of them are used, drawn by a hash of the id, and
    one task trains on them; only the weights return to the driver.  Rows with
    a null id, a null label or another label are not used.  Without rows every
    text scores the same.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    known = known.filter("id IS NOT NULL").groupBy("id").agg(F.max("label").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.float64())]))
        model = fit(bag(table["text"].combine_chunks()), table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    one = rows.repartition(1).sortWithinPartitions("id", "text").select("text", F.col("label").cast("double"))
    trained = one.mapInArrow(learn, "weights binary, bias double").first()
    if trained is None:
        return fit(bag(pa.array([], pa.string())), np.empty(0))
    return Model(np.frombuffer(trained["weights"], dtype=np.float32), trained["bias"])


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row: the toxic class's probability, and 1 where it reaches ``THRESHOLD``.

    Null and empty texts get the score of the bias alone.  Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Without spaces the n-grams take far more memory than the text.
            step = max(1, min(1000, _PART_BYTES * batch.num_rows // max(1, batch.column("text").nbytes)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                scores = score(bag(part.column("text")), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                    names=["id", "score", "predicted"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, score double, predicted int").withColumnRenamed("id", id_col)
