"""Groups of near-duplicate documents by ProbMinHash.

A document is a set of five-word shingles, weighted by how often they occur in
it.  Every shingle sends arrivals of a Poisson process, at a rate equal to its
weight, to random registers, and each register keeps the shingle that came
first.  Two documents agree in a register with the probability Jaccard
similarity of their weights.  Documents that repeat shingles get a second set of
registers, in which every shingle has weight one, so that a line pasted many
times doesn't hide a copy.  Documents that agree in a whole band of registers
are compared by the exact Jaccard similarity of their sets; links join them to
groups.

Equal texts are merged before anything else, and within a band's bucket all
documents are compared with one leader, not with each other.  Only what such
rounds leave apart is compared pair by pair, in large buckets block by block:
a task then gets each set once, and returns what belongs together, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value
from annolytics.llm.hashing import ODD, chunked, encoded, mix, times_odd, word_hashes
from annolytics.llm.joins import broadcast_if_small, listed, stored
from annolytics.session import checkpoint_root

SHINGLE, BANDS, BAND_ROWS = 5, 20, 6
REGISTERS = BANDS * BAND_ROWS

#: Pairs of texts compared at a time.
PAIRS = 200

#: Buckets are compared with a leader until so few pairs per entry of a bucket are left, or a round spares less than half.
PAIRS_PER_MEMBER = 4

#: Documents of a bucket that are compared as single pairs; larger buckets are compared in blocks.
PAIRWISE = 30

#: Documents in a block.
BLOCK = 512

#: Shingles whose occurrences in a block are held as one matrix.
COLUMNS = 4096

#: A-Z lowered; other ASCII but letters and digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

def shingles(folded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every shingle, in order.  Fewer than five words make one shingle."""
    doc, hashes = word_hashes(folded)
    n = np.bincount(doc, minlength=len(folded))
    place = np.arange(len(doc)) - (np.cumsum(n) - n)[doc]
    padded, total = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)]), np.zeros(len(doc), np.uint64)
    for k in range(SHINGLE):
        total = total * ODD + np.where(place + k < n[doc], padded[k:k + len(doc)], np.uint64(0))
    whole = (place == 0) | (place + SHINGLE <= n[doc])
    return doc[whole], mix(total[whole])


def counted(doc: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the distinct shingles of each document, and how often each occurs.

    A key is 16 bits of document number and 48 bits of hash.
    """
    keys = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(16)))
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[new], np.diff(new, append=len(keys))


def signatures(doc: np.ndarray, shingle: np.ndarray, n_docs: int) -> np.ndarray:
    """ProbMinHash registers of each document: the hash of the shingle that arrived first."""
    return registers(*counted(doc, shingle), n_docs)


def registers(keys: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """``signatures`` from the keys and weights that ``counted`` returns."""
    doc, shingle = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1)
    time, step = np.zeros(len(doc)), 0
    first, winner = np.full(n_docs * REGISTERS, np.inf), np.zeros(n_docs * REGISTERS, np.uint64)
    while len(doc):
        step += 1
        draw = mix(shingle + times_odd(step))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        at = doc * REGISTERS + ((mix(draw) >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = np.flatnonzero(time == first[at])
        winner[at[won]] = shingle[won]
        # A shingle stops once it is later than all registers of its document.
        more = np.flatnonzero(time < first.reshape(n_docs, REGISTERS).max(axis=1)[doc])
        doc, shingle, weight, time = doc[more], shingle[more], weight[more], time[more]
    return winner.reshape(n_docs, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers; it also holds the band's number."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(registers), BANDS)).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * ODD + registers[:, k::BAND_ROWS])
    return keys.view(np.int64)


def search_keys(doc: np.ndarray, shingle: np.ndarray, n_docs: int) -> list[np.ndarray]:
    """Band keys of each document by weighted shingles and, if it repeats any, by the plain set too.

    Both use the same draws, so a document without repeats has the same keys either way.
    """
    keys, weight = counted(doc, shingle)
    found = list(band_keys(registers(keys, weight, n_docs)))
    owner = (keys >> np.uint64(48)).astype(np.int64)
    repeating = np.unique(owner[weight > 1])
    if len(repeating):
        part = np.isin(owner, repeating)
        number = np.searchsorted(repeating, owner[part]).astype(np.uint64) << np.uint64(48)
        plain = number | keys[part] & np.uint64(2**48 - 1)
        for i, more in zip(repeating, band_keys(registers(plain, np.ones(len(plain)), len(repeating)))):
            found[i] = np.concatenate([found[i], more])
    return found


def _sketch_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        keys, content = [], []
        for part in chunked(encoded(texts, FOLD)):
            keys += search_keys(*shingles(part), len(part))
            content += [blake2b(b" ".join(t.split()), digest_size=16).digest() if t.strip() else None for t in part]
        yield pd.DataFrame({"content": content, "bands": keys}, index=texts.index)


def shingle_sets(texts: list[bytes]) -> list[bytes]:
    """The sorted distinct shingles of each text, eight bytes each."""
    keys, _ = counted(*shingles(texts))
    ends = np.cumsum(np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(texts)))
    return [part.tobytes() for part in np.split(keys & np.uint64(2**48 - 1), ends[:-1])]


def jaccard(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Jaccard similarity of each pair of shingle sets."""
    number = np.arange(len(left), dtype=np.uint64) << np.uint64(48)
    both = np.sort(np.concatenate([
        np.repeat(number, [len(s) // 8 for s in side]) | np.frombuffer(b"".join(side), np.uint64) for side in (left, right)]))
    total, shared = (np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(left))
                     for keys in (both, both[1:][both[1:] == both[:-1]]))
    return shared / np.maximum(total - shared, 1)


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in chunked(encoded(batch.column("text").to_pylist(), FOLD)):
            nodes, done = batch.column("node").slice(done, len(part)), done + len(part)
            yield pa.RecordBatch.from_arrays([nodes, pa.array(shingle_sets(part), pa.binary())], names=["node", "shingles"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose shingle sets are similar enough; ``sets`` has one row per ``node``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAIRS):
                part = batch.slice(at, PAIRS)
                alike = jaccard(part.column("_left").to_pylist(), part.column("_right").to_pylist()) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(alike))

    pickle_by_value(__name__)
    # Sets whose sizes differ too much can't be similar.
    sizes = F.octet_length("_left"), F.octet_length("_right")
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("_left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_right")), "b")
        .where(F.least(*sizes) >= F.greatest(*sizes) * F.lit(similarity - 1e-9))
        .select("a", "b", "_left", "_right").mapInArrow(verify, "a binary, b binary"))


def joined_groups(shingles: list[bytes], group: np.ndarray, side: np.ndarray, similarity: float) -> np.ndarray:
    """The number of the first set that each set belongs with, by its group or by similar sets of the other side."""
    sizes = np.array([len(s) // 8 for s in shingles])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, n = np.unique(np.frombuffer(b"".join(shingles), np.uint64), return_inverse=True, return_counts=True)
    several = n[column] > 1
    owner, column = owner[several], (np.cumsum(n > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, [at, at + COLUMNS]))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[owner[part], column[part] - at] = 1
        shared += has @ has.T
    alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    if side.any() and not side.all():
        alike &= side[:, None] != side[None, :]
    alike |= group[:, None] == group[None, :]
    first = np.arange(len(sizes))
    while True:
        lower = np.where(alike, first[None, :], len(sizes)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def blockwise_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join the groups of ``bucket, node, group, _all`` with similar members.

    Every two blocks of a bucket meet in one task.
    """

    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_pylist()
        group = np.unique(np.array([g.hex() for g in table.column("group").to_pylist()]), return_inverse=True)[1]
        side = table.column("own").to_numpy() == table.column("i")[0].as_py()
        first = joined_groups(table.column("shingles").to_pylist(), group, side, similarity)
        new = np.flatnonzero(group != group[first])
        return pa.table({"a": pa.array([node[k] for k in new], pa.binary()), "b": pa.array([node[first[k]] for k in new], pa.binary())})

    pickle_by_value(__name__)
    blocks = F.ceil(F.col("_all") / BLOCK)
    placed = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return placed.select("bucket", "node", "group", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(
        sets, "node").groupBy("bucket", "i", "j").applyInArrow(compare, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """``node, group`` of all nodes in ``links``; a group is named for its smallest node."""
    both = links.select("a", "b").union(links.select("b", "a"))
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        near = both.join(groups, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("group").alias("_near"))
        lower = groups.join(near, "node").select("node", F.col("group").alias("_old"), F.least("group", "_near").alias("_new"))
        up = groups.select(F.col("node").alias("_new"), F.col("group").alias("_up"))
        moved = stored(lower.join(up, "_new").select("node", F.least("_new", "_up").alias("group"), "_old"), "groups")
        groups = moved.select("node", "group")
        if moved.where("_old != group").isEmpty():
            return groups


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``id_col, text_hash, class_id, n_members, first``.

    ``class_id`` is the smallest id of the group, and ``first`` marks the rows
    with that id and one text of the group.  Words are compared without case and
    punctuation.  Documents without words are groups of their own.  Repeated
    rows belong to one group.
    """
    checkpoint_root(docs.sparkSession)
    pickle_by_value(__name__)
    sketch = F.pandas_udf(_sketch_batches, "content binary, bands array<long>")(F.coalesce("text", F.lit("")))
    rows = docs.select(id_col, F.xxhash64("text").alias("text_hash"), sketch.alias("_s")).select(
        id_col, "text_hash", F.col("_s.content").alias("node"), "_s.bands").checkpoint()
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct(id_col, "text_hash")).alias("_first"), F.first("bands").alias("bands")).checkpoint()
    groups = _linked(docs, nodes, similarity, id_col)

    named = nodes.join(groups, "node", "left").select(
        "node", F.coalesce("group", "node").alias("group"), "_first").checkpoint()
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("_n")).join(named, "node").groupBy("group").agg(
        F.min("_first").alias("_class"), F.sum("_n").alias("n_members"))
    found = named.select("node", "group").join(sizes, "group").select("node", "_class", "n_members")
    own = F.struct(F.col(id_col), "text_hash")
    return rows.select(id_col, "text_hash", "node").join(found, "node", "left").select(
        id_col, "text_hash",
        F.when(F.col("node").isNull(), F.col(id_col)).otherwise(F.col(f"_class.{id_col}")).alias("class_id"),
        F.coalesce("n_members", F.lit(1)).alias("n_members"),
        (F.col("node").isNull() | own.eqNullSafe(F.col("_class"))).alias("first"))


def _linked(docs: DataFrame, nodes: DataFrame, similarity: float, id_col: str) -> DataFrame:
    """Groups of the nodes that have a similar one."""
    spark = docs.sparkSession
    members = nodes.select("node", F.explode(F.array_distinct("bands")).alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("bucket")
    members = members.join(crowded, "bucket").select("bucket", "node").checkpoint()

    chosen = members.select("node").distinct().join(nodes, "node").select(
        "node", F.col(f"_first.{id_col}").alias("_id"), F.col("_first.text_hash").alias("_hash")).checkpoint()
    match = broadcast_if_small(chosen)
    sets = stored(docs.select(id_col, "text").join(
        match, docs[id_col].eqNullSafe(match["_id"]) & (F.xxhash64(docs["text"]) == match["_hash"])).select(
        "node", "text").mapInArrow(_set_batches, "node binary, shingles binary").dropDuplicates(["node"]), "shingles")

    links = tested = spark.createDataFrame([], "a binary, b binary")
    groups, n_members = spark.createDataFrame([], "node binary, group binary"), members.count()
    before = float("inf")
    for turn in count():
        # Buckets whose members are still in several groups, and their largest groups.
        grouped = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("group", "node").alias("group"))
        largest = F.max(F.struct(F.col("_n").alias("n"), "group"))
        members = stored(grouped.join(
            grouped.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("_n")).groupBy("bucket").agg(
                F.sum("_n").alias("_all"), largest.alias("_main")).where("_main.n < _all"), "bucket").select(
            "bucket", "node", "group", "_all", (F.col("group") != F.col("_main.group")).alias("_apart")), "buckets")
        work = members.where("_apart").agg(F.sum("_all")).first()[0]
        if not work:
            break
        last, before = work <= PAIRS_PER_MEMBER * n_members or work > before / 2, work
        if last:
            links = links.union(stored(blockwise_links(members.where(F.col("_all") > PAIRWISE), sets, similarity), "links"))
            members = members.where(F.col("_all") <= PAIRWISE)
            others = members.select("bucket", F.col("node").alias("b"), F.col("group").alias("_b"))
            pairs = members.where("_apart").join(others, "bucket")
        else:
            leaders = members.groupBy("bucket").agg(
                F.min(F.struct(F.xxhash64(F.lit(turn), "node"), F.col("node").alias("b"), F.col("group").alias("_b"))).alias("_l"))
            pairs = members.join(leaders, "bucket").select("node", "group", "_l.b", "_l._b")
        pairs = stored(pairs.where(F.col("group") != F.col("_b")).select(
            F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct().join(
            tested, ["a", "b"], "left_anti"), "pairs")
        tested = tested.union(pairs)
        links = links.union(stored(similar_pairs(pairs, sets, similarity), "links"))
        groups = connected(links)
        members = members.select("bucket", "node")
        if last:
            break
    return groups


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, same columns."""
    found = near_duplicate_groups(docs, similarity).checkpoint()
    kept = listed(docs, found.where("not first").select("doc_id", "text_hash").distinct().checkpoint(), "left_anti")
    repeated = found.where("first").groupBy("doc_id", "text_hash").count().where("count > 1").checkpoint()
    if repeated.isEmpty():
        return kept
    return listed(kept, repeated, "left_anti").unionByName(
        listed(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
