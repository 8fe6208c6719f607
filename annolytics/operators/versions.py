"""Merging deliveries or revisions of a keyed record into its latest version.

The merge is a hash aggregate on the key with partial aggregation before the
shuffle, so each key moves at most one partial row per input partition.  Its
result is hash partitioned by the key, which later per-key windows reuse.
``max_by`` picks the row with the greatest order value; rows equal in key and
order value are copies, so the choice is unique and the merge is the same in
any order, in any batches, or when repeated.

Large tables are dealt into tasks of bounded size before the merge, since texts
take many times their memory once they are split into tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows of a task, on average, in tables that have enough of them for every core.
TASK_ROWS = 25_000


def in_bounded_tasks(df: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` hash partitioned by ``key`` into tasks of about ``task_rows`` rows; a small table stays as it is.

    Counts ``df``, so it should be a stored table.
    """
    tasks = df.count() // task_rows
    return df.repartition(tasks, key) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def latest_by(
    df: DataFrame,
    key: str,
    order: str,
    extra: Sequence[Column] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the columns of the row with the greatest ``order``.

    ``extra`` adds aggregate columns computed over all rows of the key.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != key]
    payload = F.struct(*[F.col(c) for c in cols])
    merged = df.groupBy(key).agg(F.max_by(payload, F.col(order)).alias("_latest"), *extra)
    extra_names = [c for c in merged.columns if c not in (key, "_latest")]
    return merged.select(key, *[F.col("_latest")[c].alias(c) for c in cols], *extra_names)
