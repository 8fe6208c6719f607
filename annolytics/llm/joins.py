"""Stored intermediate tables, and joins of documents with short lists of keys about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.session import scratch_dir

#: Rows of ids and hashes that may be broadcast; about 80 MB.
SMALL_LIST = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = SMALL_LIST) -> DataFrame:
    """``df`` with a broadcast hint if it has few rows.  Counts it, so it should be cheap to read."""
    return F.broadcast(df) if df.count() <= rows else df


def listed(docs: DataFrame, keys: DataFrame, how: str, id_col: str = "doc_id") -> DataFrame:
    """Semi or anti join of ``docs`` with a stored list of ``id_col, text_hash``.

    ``text_hash`` is ``xxhash64`` of the text.  Null ids match null ids, and rows
    that share an id but not the text are told apart.
    """
    found = broadcast_if_small(keys.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")))
    same = docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found, same, how)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read again.

    Unlike a checkpoint it also forgets what the optimizer has inferred, which
    otherwise piles up in a loop.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
