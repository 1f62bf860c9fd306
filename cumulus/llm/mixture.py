"""Mixes the sources of a corpus to target weights along a low-discrepancy schedule.

The mix is a sequence of slots of equal length in words. The golden-ratio
sequence gives every slot a point between 0 and 1, and the cumulative target
shares say whose turn that point is, so every stretch of the mix is near its
targets, not only the whole. The n-th slot of a source takes the n-th block of
its documents in a fixed shuffled order, from the start again once all are used.

The number of slots is fixed, so the schedule stays small at any corpus size;
documents join it by the slots that their words fall into. A source with a
target of few slots could miss its turns, so its words are counted out to the
target and spread evenly over the mix, beside the slots of the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots of the mix, at most; a source's share is met to about one slot.
SLOTS = 1 << 18
#: Sources with a target of fewer slots than this are counted out by words.
FEW = 64
#: A source is used this many times over at most.
REPEATS = 3
#: Parts of a source whose running totals are taken side by side.
PARTS = 1024
#: Cells of [0, 1) that lead slots to sources.
CELLS = 1024
GOLDEN = 0.6180339887498949


def word_count(text: str) -> Column:
    """Number of runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Column, least: int = 0) -> DataFrame:
    """Target words of every source: columns source, source_size, target, low, high (its part of [0, 1)).

    Sources with a target below `least` words have no part: low equals high.

    The sources share all words by weight. A target stops at REPEATS times the
    source's size, and what is left over is shared by the others by weight. So
    all open sources stand at one multiple of their weights, found by going
    through the sources in the order in which they fill up. `weights` is read
    with `place`, the source's place by code point (from 0, NULL last).
    """
    everything = Window.partitionBy()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).withColumn("weight", weights.cast("double"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    levels = (
        placed.withColumn("cap", (REPEATS * F.col("source_size")).cast("double"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("filled", F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("filled")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    share = F.when(F.col("target") >= least, F.col("target")).otherwise(0.0)
    high = F.sum(share).over(Window.orderBy("place")) / F.greatest(F.sum(share).over(everything), F.lit(1e-300))
    return levels.withColumn("target", target).withColumn("high", high).withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("place")), F.lit(0.0))).select("source", "place", "source_size", "target", "low", "high")


def slot_schedule(sources: DataFrame, slots: int, block: int) -> DataFrame:
    """Slot of every turn (from 0, per source) of `block` words, and `until`, where a source counted out by words ends."""
    large = sources.where("high > low")
    used = min(math.ceil((large.agg(F.sum("target")).first()[0] or 0) / block), slots)
    point = (F.col("id") + 1) * F.lit(GOLDEN)
    points = sources.sparkSession.range(used).withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * CELLS))
    reach = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS)))
    cells = large.select("place", "low", "high", F.explode(reach).alias("cell"))
    turns = points.join(cells, "cell").where("point >= low AND point < high")
    turn = (F.row_number().over(Window.partitionBy("place").orderBy("id")) - 1).cast("long")
    turns = turns.select(F.floor(F.col("id") * slots / max(used, 1)).alias("slot"), "place", turn.alias("turn"), F.lit(None).cast("long").alias("until"))
    small = sources.where("high <= low").withColumn("until", F.round("target").cast("long")).where("until > 0").withColumn("turns", F.ceil(F.col("until") / block))
    small = small.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
    # Every small source begins at another point of the mix.
    at = F.col("place") * F.lit(GOLDEN) + F.col("turn") / F.col("turns")
    return turns.unionByName(small.select(F.floor((at - F.floor(at)) * slots).alias("slot"), "place", "turn", "until"))


def _laid_out(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Every document's first word within its source, in shuffled order."""
    order = F.xxhash64("doc_id")
    parted = sized.join(F.broadcast(sources) if sources.count() <= 100_000 else sources, sized.source.eqNullSafe(sources.source)).select("doc_id", "size", "place", "source_size", "target", order.alias("order"), F.pmod(order, F.lit(PARTS)).alias("part"))
    parts = parted.groupBy("place", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("place").orderBy("part")) - F.col("words")
    parts = parts.select("place", "part", before.alias("before"))
    inside = F.sum("size").over(Window.partitionBy("place", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return parted.withColumn("inside", inside).join(parts, ["place", "part"]).withColumn("first", F.col("before") + F.col("inside")).drop("before", "inside", "part", "order")


def mix(documents: DataFrame, weights: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix as two tables.

    documents: doc_id, size (words), source_size, target and place of its source.
    pieces: slot, doc_id, start and words, the part of a document that a slot takes.

    `weights` is an expression over `place`; unset, sources weigh 1, 2, 3 in
    turn. Reruns give the same mix. NULL sources form one source; texts without
    words are in no slot. Rows that repeat a doc_id count as separate documents
    of their own size, but their pieces cannot be told apart.
    """
    weights = F.col("place") % 3 + 1 if weights is None else weights
    sized = documents.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 0
    block = max(-(-total // SLOTS), 1)
    sources = source_targets(sized, weights, FEW * block).checkpoint()
    schedule = slot_schedule(sources, -(-total // block), block)
    placed = _laid_out(sized, sources).checkpoint()
    # Words of the repeated sequence of the source, one pass after the other.
    begin = F.col("first") + F.col("pass") * F.col("source_size")
    passes = placed.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(REPEATS - 1)))).withColumn("begin", begin)
    # A source's last turns lie at most a few slots beyond its target.
    needed = passes.where(F.col("begin") < F.col("target") + F.lit(64 * block))
    turns = needed.withColumn("turn", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))))
    start = F.greatest("begin", F.col("turn") * block)
    end = F.least(F.col("begin") + F.col("size"), (F.col("turn") + 1) * block, "until")
    pieces = turns.join(schedule, ["place", "turn"]).where(end > start).select("slot", "doc_id", (start - F.col("begin")).alias("start"), (end - start).alias("words"))
    return placed.select("doc_id", "size", "source_size", "target", "place"), pieces


def taken_words(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, and taken, the words the mix takes of it with repeats."""
    placed, pieces = mix(documents)
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return placed.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, with their first slot and the words taken of each.

    Sorting by `first_slot` gives the order of the mix; `taken` beyond a
    document's size means that it is used more than once.
    """
    _, pieces = mix(documents)
    taken = pieces.groupBy("doc_id").agg(F.min("slot").alias("first_slot"), F.sum("words").alias("taken"))
    return documents.drop("first_slot", "taken").join(taken, "doc_id")
