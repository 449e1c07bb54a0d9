"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents and gaps are kept sorted by length.  A sweep goes from the longest
documents to the shortest; each takes its successor among the gaps, the
smallest one that holds it.  Where more documents want a gap size than there
are gaps of it, the first by rank get them and the others go on to the next
successor, or open new sequences.  The gaps are updated and the sweep repeats.

Lengths are whole numbers up to the capacity, so documents of equal length and
gaps of equal size move together as runs.  The sweeps need the number of
documents per length, at most one number per possible length, however many
documents there are.  Ranks inside a length, and the place of each document,
are computed by Spark.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.ordering import running_total
from cinerank.llm.tokens import Encoder
from cinerank.session import materialize

CAPACITY = 2048


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where documents of each length go: (length, rank, documents, sequence, offset, documents per sequence).

    A run places ``documents`` of one length, from ``rank`` on, into
    consecutive sequences from ``sequence`` on, at ``offset``.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: (first sequence, sequences)
    sizes: list[int] = []
    opened = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, full * each, first, capacity - gap, each))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:
                runs.append((length, rank, left, first + full, capacity - gap, left))
                leave(gap - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(gap, first + full, n - full)
    return runs


def _cut(tokenizer: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids, pieces, starts, lengths, sums = [], [], [], [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                tokens = encode(text.as_py() or "") + end
                n = len(tokens) // 4
                at, stop = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    ids.append(doc)
                    pieces.append(piece)
                    starts.append(at)
                    lengths.append(stop - at)
                    sums.append(zlib.crc32(tokens[4 * at : 4 * stop]))
                    at, stop = stop, stop + capacity
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, batch.schema.field("id").type),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): the place of each document's tokens.

    A document is its token ids and ``end_id``.  Only one longer than
    ``capacity`` is cut, into pieces of ``capacity`` with the first one shorter.
    Piece ``piece`` holds the ids from ``start`` on and lies at ``offset`` of its
    sequence, without gaps.  ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers.  ``tokenizer`` is a byte-level BPE file,
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` by default.

    Null and empty texts are a single ``end_id``.  Repeated rows are packed one
    by one.  Other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long"
    pieces = materialize(texts.mapInArrow(_cut(tokenizer, capacity, end_id), schema), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit_runs(counts, capacity),
        "_length long, _rank long, _n long, _sequence long, _offset long, _each long",
    )
    ranked = running_total(
        pieces.withColumn("one", F.lit(1)).withColumn("order", F.xxhash64("id", "piece")),
        "length", "one", "order", "id", "rank",
    )
    inside = F.col("rank") - F.col("_rank")
    placed = (F.col("length") == F.col("_length")) & (inside >= 0) & (inside < F.col("_n"))
    return ranked.join(F.broadcast(runs), placed).select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + inside % F.col("_each") * F.col("length")).alias("offset"),
    )
