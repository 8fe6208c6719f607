"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments, and every segment has an index of its own.  A code
within distance ``d`` of a query differs in one of ``m`` segments by ``d // m``
bits at most.  The search radius in the segments therefore grows until the k-th
neighbour found is closer than anything that may still be missing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.operators.ranking import top_k_per_group
from annolytics.session import checkpoint_root

#: Bits in a segment; four segments make a code of 64 bits.
SEGMENT = 16
SEGMENTS = 64 // SEGMENT


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector's signs; bits beyond its length are 0, null for a null vector.

    Longer vectors than 64 raise an error.
    """
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.when(F.get(vector, i) > 0, "1").otherwise("0"))
    halves = [F.conv(F.array_join(F.slice(bits, at, 32), ""), 2, 10).cast("long") for at in (1, 33)]
    too_long = F.raise_error(F.lit("a sign code holds 64 dimensions at most")).cast("long")
    return F.when(F.size(vector) > 64, too_long).when(vector.isNotNull(), F.shiftleft(halves[0], 32).bitwiseOR(halves[1]))


def flips(radius: int) -> list[int]:
    """All segment values with ``radius`` bits set."""
    return [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), radius)]


def _segment(code: Column, i: int) -> Column:
    return F.shiftrightunsigned(code, SEGMENT * i).bitwiseAND(F.lit(2**SEGMENT - 1)).cast("int")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for every row of ``queries``, both ``id, code``.

    Returns ``query_id, rank, id, distance`` by Hamming distance, ties by id.  A
    query doesn't find rows with its own id.  Rows without an id or a code are
    left out, and repeated rows count once.  Fewer than ``k`` others give all of
    them.
    """
    checkpoint_root(codes.sparkSession)
    # Equal codes share one entry; its k + 1 smallest ids are all that a query can need.
    rows = codes.where("id is not null and code is not null").select("id", "code").distinct()
    entries = top_k_per_group(rows, ["code"], [F.col("id")], k + 1, ["id"]).groupBy("code").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    index = entries.select("code", F.element_at("ids", 1).alias("first"), F.size("ids").alias("n"), F.posexplode(
        F.array(*[_segment(F.col("code"), i) for i in range(SEGMENTS)])).alias("segment", "value")).checkpoint()
    asked = queries.where("id is not null and code is not null").select(
        F.col("id").alias("query_id"), F.col("code").alias("query")).distinct().checkpoint()
    left = asked.select("query").distinct().checkpoint()

    found = finished = None
    for radius in range(SEGMENT + 1):
        masks = F.split(F.lit(",".join(map(str, flips(radius)))), ",").cast("array<int>")
        probes = left.select("query", F.posexplode(F.array(*[_segment(F.col("query"), i) for i in range(SEGMENTS)])).alias(
            "segment", "_own")).select("query", "segment", "_own", F.explode(masks).alias("_mask")).select(
            "query", "segment", F.col("_own").bitwiseXOR(F.col("_mask")).alias("value"))
        new = probes.join(index, ["segment", "value"]).select(
            "query", "code", "first", "n", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"))
        if found is not None:
            new = found.join(left, "query", "left_semi").union(new)
        found = top_k_per_group(
            new.distinct(), ["query"], [F.col("distance"), F.col("first")], k + 1, ["code"]
        ).drop("rank").checkpoint()
        # Every code up to this distance has been found.  One of k + 1 rows may be the query itself.
        covered = SEGMENTS * (radius + 1) - 1
        sure = found.groupBy("query").agg(F.sum(F.when(F.col("distance") <= covered, F.col("n"))).alias("_n")).where(
            (F.col("_n") > k) | F.lit(radius == SEGMENT)).select("query").checkpoint()
        done = found.join(sure, "query", "left_semi")
        finished = done if finished is None else finished.union(done)
        left = left.join(sure, "query", "left_anti").checkpoint()
        if left.isEmpty():
            break
    rows = finished.select("query", "code", "distance").join(entries, "code").select(
        "query", "distance", F.explode("ids").alias("id"))
    nearest = top_k_per_group(rows, ["query"], [F.col("distance"), F.col("id")], k + 1, ["id"]).drop("rank")
    others = asked.join(nearest, "query").where(F.col("id") != F.col("query_id"))
    return top_k_per_group(others, ["query_id"], [F.col("distance"), F.col("id")], k, ["id"], salt_buckets=1).select(
        "query_id", "rank", "id", "distance")
