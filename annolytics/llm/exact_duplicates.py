"""Groups of documents with equal texts, by a partitioned hash table.

Texts are equal if they are identical once A-Z are lower case.  Every task
first merges the copies that it reads itself.  What is left is dealt to buckets
by hash, and each bucket goes into one hash table whose keys are whole texts
(Python's ``dict`` probes an open table by hash and then compares the complete
key).  A bucket that is too large for a table is cut into slices, whose copies
are merged, and is then dealt again by another hash.  So neither many copies of
one text nor an uneven hash puts more than one table's worth into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value
from annolytics.llm.joins import listed, stored

#: Bytes of text that one hash table holds, besides its largest text.
TABLE_BYTES = 8 << 20

#: Rows turned into Python values at a time.
ROWS = 200

#: Rows that a slice holds at least, so that copies of huge texts still meet.
SLICE_ROWS = 4

FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def records(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``row, text, n, best_id, best_row`` of every row, the text as bytes."""
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        text = part.column("text").cast(pa.binary())
        yield from zip(part.column("row").to_pylist(), text.to_pylist(), *(part.column(c).to_pylist() for c in ("n", "best_id", "best_row")))


def merged(batches: Iterator[pa.RecordBatch], schema: pa.Schema, limit: float) -> Iterator[pa.RecordBatch]:
    """Merges equal texts until the table holds ``limit`` bytes, then starts another.

    Input rows have ``row, text, n, best_id, best_row, text_hash``.  Every one comes
    back as ``row, into, best_id, text_hash``, and every text of a table as ``into,
    text, n, best_id, best_row``; ``n`` counts its documents and ``best`` is the one
    with the largest id.
    """
    table, size = {}, 0

    def flushed() -> pa.RecordBatch:
        rows = [(None, into, text, n, *best, None) for text, (into, n, best) in table.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        into = []
        for at, data, count, *best in records(batch):
            data = data.translate(FOLD) if data else b""
            found = table.get(data)
            if found is None:
                if table and size + len(data) > limit:
                    yield flushed()
                    table, size = {}, 0
                table[data] = found = [at, 0, tuple(best)]
                size += len(data)
            found[1] += count
            found[2] = max(found[2], tuple(best), key=later)
            into.append(found[0])
        nulls = [pa.nulls(len(into), f.type) for f in schema]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(into, pa.int64()), *nulls[2:4], batch.column("best_id"), nulls[5], batch.column("text_hash")],
            schema=schema)
    if table:
        yield flushed()


def later(best: tuple) -> tuple:
    """Sorts documents by id, null first, and then those that were read first last."""
    return best[0] is not None, best[0] if best[0] is not None else 0, -best[1]


def settled(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The group of every row of one bucket: ``row, keep_id, keep_row, group_size, digest``."""
    table = {}
    for batch in batches:
        for row, text, n, *best in records(batch):
            group = table.setdefault(text, [[], 0, tuple(best)])
            group[0].append(row)
            group[1] += n
            group[2] = max(group[2], tuple(best), key=later)
    rows = []
    for text, (members, n, best) in table.items():
        digest = sha256(text).digest()
        rows += [(row, *best, n, digest) for row in members]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``id_col, text_hash, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among the documents with the same text, and
    exactly one row of each group is ``kept``.  ``text_sha256`` is of the
    lower-cased text in UTF-8, ``text_hash`` is ``xxhash64`` of the text as it is.
    Null texts count as empty, and empty texts are copies of each other.  A null id
    is smaller than any other.  Rows that repeat an id are documents of their own.  Other columns of ``docs`` don't matter,
    whatever their names.  No documents give no rows.
    """
    pickle_by_value(__name__)
    id_type = docs.schema[id_col].dataType
    kind = id_type.simpleString()
    record = f"row long, into long, text binary, n long, best_id {kind}, best_row long, text_hash long"
    group = f"row long, keep_id {kind}, keep_row long, group_size long, digest binary"
    record_arrow, group_arrow = (_arrow_schema(docs, ddl) for ddl in (record, group))

    def merge_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merged(batches, record_arrow, table_bytes)

    def merge_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merged(batches, record_arrow, float("inf"))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from settled(batches, group_arrow)

    for task in (merge_slice, settle):  # the forms for grouped iterators are chosen by these types
        task.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}

    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), "text", F.lit(1).cast("long").alias("n"), F.col(id_col).alias("best_id"),
        F.xxhash64("text").alias("text_hash")).withColumn("best_row", F.col("row"))
    read = stored(numbered.mapInArrow(merge_read, record), "texts")
    texts, moves, level = _texts(read), [], 0
    while True:
        total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        bucket = F.pmod(F.xxhash64("text", F.lit(level)), F.lit(ceil(2 * total / table_bytes) + 1))
        dealt = texts.withColumn("bucket", bucket)
        length = F.octet_length("text")
        # The largest text doesn't count, since no table could do without it.
        sizes = dealt.groupBy("bucket").agg((F.sum(length) - F.max(length)).alias("_size"), F.count(F.lit(1)).alias("_rows"))
        large = stored(sizes.where(F.col("_size") > table_bytes), "large-buckets")
        if large.isEmpty():
            break
        slices = F.least(F.ceil(2 * F.col("_size") / table_bytes), F.ceil(F.col("_rows") / SLICE_ROWS))
        cut = dealt.join(large, "bucket").withColumn("slice", F.pmod(F.xxhash64("row", F.lit(level)), slices))
        again = stored(cut.groupBy("bucket", "slice").applyInArrow(merge_slice, record), "texts")
        moves.append(again.where("n is null and row != into").select("row", "into"))
        texts = stored(dealt.join(large, "bucket", "left_anti").select(texts.columns).union(_texts(again)), "texts")
        level += 1

    groups = dealt.groupBy("bucket").applyInArrow(settle, group)
    if moves:
        groups = stored(groups, "groups")
    for move in reversed(moves):
        groups = groups.union(move.join(groups.withColumnRenamed("row", "into"), "into").select(groups.columns))
    return read.where("n is null").select("row", "into", "best_id", "text_hash").join(
        groups.withColumnRenamed("row", "into"), "into").select(
        F.col("best_id").alias(id_col), "text_hash", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _texts(records: DataFrame) -> DataFrame:
    """The distinct texts among the rows that ``merged`` returns."""
    return records.where("n is not null").select(F.col("into").alias("row"), "text", "n", "best_id", "best_row", "text_hash")


def _arrow_schema(docs: DataFrame, ddl: str) -> pa.Schema:
    return docs.sparkSession.createDataFrame([], ddl).toArrow().schema


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, same columns."""
    found = stored(exact_duplicates(docs, id_col), "copies")
    kept = listed(docs, found.where("kept").select(id_col, "text_hash"), "left_semi", id_col)
    # Rows that share id and text can't be told apart by a join.
    repeated = stored(found.groupBy(id_col, "text_hash").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return kept
    return listed(kept, repeated, "left_anti", id_col).unionByName(
        listed(kept, repeated, "left_semi", id_col).dropDuplicates([id_col, "text"]))
