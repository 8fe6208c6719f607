"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the running total of its source's words divided by the source's target,
so all queues advance in step and reach their targets together.  The mix is the
front of all documents in order of finish time, cut where the total budget is
spent.  A source whose target exceeds its size is read a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annolytics.llm.text import word_count
from annolytics.operators.ranking import rank_within_groups
from annolytics.session import checkpoint_root

#: Documents in one slice of a queue; a slice is the largest group sorted in one task.
SLICE_ROWS = 10_000

#: Rows above which the sources are ranked by range partitions, not in one sort.
SMALL_TABLE = 100_000


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """Words that each source gives to the mix.

    ``sources`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, get ``weights`` in turn.  The budget, ``share``
    of all words, is divided by weight; no target exceeds ``epochs`` times the
    source's size, and what is cut off is divided among the others.
    """
    named = sources.withColumn("_null", F.col("source").isNull())
    if sources.count() > SMALL_TABLE:
        ranked = rank_within_groups(
            named.withColumn("_all", F.lit(0)), ["_all"], ["_null", "source"], [False, False], "_rank").drop("_all")
    else:
        ranked = named.withColumn("_rank", F.row_number().over(Window.orderBy("_null", "source")))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.select(
        "source", "source_size",
        F.element_at(turns, (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(epochs)).alias("_most")).checkpoint()
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)

    # Water level: words per unit of weight.  It only rises, and each pass fills at least one more source.
    level, filled = 0.0, -1
    while True:
        full = F.col("_most") <= F.lit(level) * F.col("weight")
        fixed, open_weight, n = weighted.agg(
            F.sum(F.when(full, F.col("_most")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.count_if(full)).first()
        if not open_weight or n == filled:
            break
        level, filled = (budget - fixed) / open_weight, n
    return weighted.select(
        "source", "source_size", F.least(F.col("_most"), F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    epochs: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
) -> DataFrame:
    """How often the mix reads each document: one row per row of ``docs``.

    Returns ``id_col, source, size, source_size, target, copies, taken``, where
    ``copies`` counts how often the document is read and ``taken`` is ``copies``
    times its words.  Null or blank texts have no words and are never taken.
    Rows with equal id, source and size are interchangeable and stand next to
    each other in the queue.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col("size"))
    sized = docs.select(F.col(id_col), F.col("source"), word_count(F.col("text")).alias("size")).groupBy(
        id_col, "source", "size").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_key", key).checkpoint()
    n = sized.count()
    targets = source_targets(
        sized.groupBy("source").agg(F.sum(F.col("size") * F.col("_rows")).alias("source_size")), weights, share, epochs)

    # Position in the source's shuffled queue: words of earlier slices, then of earlier documents in the slice.
    slices = max(1, min(1024, n // 256), n // SLICE_ROWS)
    cut = sized.withColumn("_slice", F.pmod(F.shiftright("_key", 20), F.lit(slices)))
    words = F.col("size") * F.col("_rows")
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("source", "_slice").agg(F.sum(words).alias("_w")).select(
        "source", "_slice", F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("source", "_slice").orderBy("_key", id_col, "size").rowsBetween(
        Window.unboundedPreceding, 0)
    per_source = F.broadcast(targets) if targets.count() <= SMALL_TABLE else targets
    queued = (
        cut.withColumn("_upto", F.sum(words).over(inside)).alias("q")
        .join(starts.alias("s"), F.col("q.source").eqNullSafe(F.col("s.source")) & (F.col("q._slice") == F.col("s._slice")))
        .select("q.*", (F.col("_upto") + F.col("_start")).alias("_words")).alias("q")
        .join(per_source.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
        .select("q.*", "source_size", "target")
        .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))))
        .withColumn("_words", F.col("_words") - F.col("size") * (F.col("_rows") - F.col("_row"))))

    # Time runs from 0, when no queue has been read, to 1, when each has given its target.
    entries = queued.where("size > 0 and target > 0").select(
        F.col("size").alias("_w"),
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), lambda e: (
            F.col("_words") + e * F.col("source_size")) / F.col("target"))).alias("finish"))
    cutoff = _time_when_spent(entries, share * (targets.agg(F.sum("source_size")).first()[0] or 0), slices)
    reads = sum((F.when((F.col("_words") + e * F.col("source_size")) / F.col("target") <= cutoff, 1).otherwise(0)
                 for e in range(epochs)), F.lit(0))
    return (
        queued.withColumn("copies", F.when((F.col("size") > 0) & (F.col("target") > 0), reads).otherwise(0))
        .select(id_col, "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken")))


def _time_when_spent(entries: DataFrame, budget: float, slices: int) -> float:
    """Finish time of the last entry that the budget pays for.

    Entries fall into ranges of finish time, and only the range in which the
    running total passes the budget is looked at entry by entry.
    """
    ranges = max(64, slices)
    ranged = entries.withColumn("_range", F.least(F.floor(F.col("finish") * ranges), F.lit(4 * ranges)))
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    passing = ranged.groupBy("_range").agg(F.sum("_w").alias("_w")).withColumn("_upto", F.sum("_w").over(running)).where(
        F.col("_upto") >= budget * (1 - 1e-12)).orderBy("_range").first()
    if passing is None:
        return float("inf")
    running = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    last = ranged.where(F.col("_range") == passing["_range"]).withColumn("_upto", F.sum("_w").over(running)).where(
        F.col("_upto") + (passing["_upto"] - passing["_w"]) <= budget * (1 + 1e-12)).agg(F.max("finish")).first()[0]
    return last if last is not None else passing["_range"] / ranges


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix_sources`` reads it.

    Rows with equal id, source and size are read equally often.  Other columns
    are kept, whatever their names.
    """
    plan = mix_sources(docs, **options).where("copies > 0").groupBy(
        "doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    return (
        docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("words"))
        .join(plan, F.col("doc.doc_id").eqNullSafe(plan["doc_id"]) & F.col("doc.source").eqNullSafe(plan["source"])
              & (F.col("words") == F.col("size")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*"))
