"""Top-k per group without sending a whole hot group to one task.

A group can hold a large share of all rows (one language, one prolific
account).  Ranking is therefore done in two rounds: first within
``(group, salt)`` sub-groups, where ``salt`` is a hash of the tie-breaking
columns, keeping each sub-group's top ``k``; then within the group over at
most ``k * salt_buckets`` survivors.  The overall top ``k`` of a group is
always among the survivors, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_on: Sequence[str],
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break all ties)."""
    group = list(group)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salt_buckets))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_salt", "_r")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    descending: Sequence[bool],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """1-based row numbers of every row within its group, for groups of any size.

    A window per group would sort a whole group in one task.  Instead rows are
    range partitioned on (group, order), so a group may span several
    partitions; each partition numbers its own rows of a group, and a running
    total of the per-(partition, group) counts, a table with one row per
    partition and group, gives the offset to add.  ``order`` must break ties.
    """
    group, order = list(group), list(order)
    keys = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(order, descending)]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *[F.col(c) for c in group], *keys).withColumn(
        "_pid", F.spark_partition_id()).checkpoint()
    local = spread.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*keys)))
    counts = spread.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return local.join(offsets, ["_pid", *group]).withColumn(
        rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop("_pid", "_local", "_offset")
