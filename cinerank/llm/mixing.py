"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a random but repeatable order,
up to ``repeats`` times over.  A document's virtual finish time is the number
of words its queue has sent when half of it is through, divided by the source's
target.  All queues are merged by that time and cut where the budget is used up,
at which point every source has sent close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.ordering import running_total
from cinerank.llm.words import WORD
from cinerank.operators.joins import sized_broadcast
from cinerank.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
REPEATS = 3
SLOTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, target): words to take of each source, together all words of the table.

    Sources in code point order, null last, take the ``weights`` in turn.  No
    target exceeds ``repeats`` times its source; what that leaves over goes to
    the other sources by weight.  The table has one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    # Sources fill up in the order of most / weight; the first that does not fill up sets the level of the rest.
    fills = every.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(every) - full) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    level = F.min(fits).over(every)["level"]
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    repeats: int = REPEATS,
    seed: int = 7,
) -> DataFrame:
    """(id, size, source_size, target, taken) per document: its words, its source's, and the words the mix takes.

    ``taken`` is a multiple of ``size``, up to ``repeats`` times.  Null and
    empty texts have size 0 and are never taken.  A null source is a source.
    Repeated rows are mixed one by one.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    rows = materialize(rows.withColumn("shuffle", F.xxhash64(F.lit(seed), "id")), "sizes")
    targets = materialize(source_targets(rows, weights, repeats), "targets")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    lookup = sized_broadcast(targets.withColumnRenamed("source", "_source"))
    queue = running_total(rows, "source", "size", "shuffle", "id", "sent")
    queue = materialize(queue.join(lookup, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "queue")

    def finish(turn) -> F.Column:
        return (turn * F.col("source_size") + F.col("sent") + F.col("size") / 2) / F.col("target")

    turns = queue.filter("size > 0 AND target > 0").withColumn(
        "turn", F.explode(F.array(*(F.lit(k) for k in range(repeats))))
    )
    turns = turns.select("size", F.struct(finish(F.col("turn")).alias("time"), "shuffle", "id", "turn").alias("at"))
    # Between times 0 and 2 the slots hold about equal numbers of words.
    turns = turns.withColumn("slot", F.least(F.floor(F.col("at.time") * SLOTS), F.lit(2 * SLOTS)))
    so_far = Window.partitionBy(F.lit(0)).orderBy("slot")
    slots = turns.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("end", F.sum("words").over(so_far))
    last = slots.filter(F.col("end") > budget).orderBy("slot").first()
    if last is None:
        taken = F.when(F.col("target") > 0, F.lit(repeats)).otherwise(0)
    else:
        inside = turns.filter(F.col("slot") == last["slot"])
        end = F.sum("size").over(Window.partitionBy("slot").orderBy("at")) + F.lit(last["end"] - last["words"])
        cut = inside.withColumn("end", end).filter(F.col("end") > budget).agg(F.min("at").alias("at")).first()["at"]
        place = turns.schema["at"].dataType
        end = F.struct(*(F.lit(cut[f.name]).cast(f.dataType).alias(f.name) for f in place))

        def before_end(turn: int) -> F.Column:
            at = (finish(F.lit(turn)).alias("time"), "shuffle", "id", F.lit(turn).alias("turn"))
            return F.when(F.struct(*at) < end, 1).otherwise(0)

        taken = sum(before_end(k) for k in range(repeats))
        taken = F.when(F.col("target") > 0, taken).otherwise(0)
    return queue.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * taken).cast("long").alias("taken")
    )
