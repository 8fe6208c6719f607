"""Trie of conversations that begin alike, by vertical bitmaps.

Conversations are dealt to shards of neighbouring ids.  A shard keeps a bitmap
of its conversations for every turn at every position.  Going down from the
root, the conversations of a node are ANDed with the bitmap of the next turn of
the first conversation left, which gives a child and takes its conversations off
the rest; popcounts give sizes.  A node is known by a hash of its turns, so nodes
that several shards hold are added up afterwards.  Only for these, sums over
subtrees are put right, in steps that double the distance to the ancestor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value
from annolytics.llm.joins import stored

#: Neighbouring ids in one shard, which are the bits of its bitmaps.
SHARD = 1024

ROOT = bytes(16)

NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved long, size long, ends_sha256 string, ends_from long, ends binary")


def id_list(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def bit_positions(bits: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))


def shard_trie(first: int, conversations: list[list[tuple[bytes, int]]], present: int) -> list[tuple]:
    """Rows of ``NODES`` for the conversations with ids from ``first`` on.

    Each is a list of turns, as key and size; ``present`` has a bit for each id
    that exists, with or without turns.
    """
    postings, ending = defaultdict(int), defaultdict(int)
    for i, turns in enumerate(conversations):
        ending[len(turns)] |= 1 << i
        for depth, (key, _) in enumerate(turns):
            postings[depth, key] |= 1 << i

    nodes, todo = [], [(ROOT, None, 0, present, 0, None)]
    while todo:
        node, parent, depth, members, size, above = todo.pop()
        at, lowest = len(nodes), (members & -members).bit_length() - 1
        ends = members & ending[depth]
        rest, children = members ^ ends, 0
        while rest:
            key, length = conversations[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, key]
            todo.append((blake2b(node + key, digest_size=16).digest(), node, depth + 1, child, length, at))
            rest ^= child
            children += 1
        n = members.bit_count()
        nodes.append([node, parent, depth, first + lowest, None if above is None else nodes[above][3], n, children,
                      int(not children), (n - 1) * size, size, above, ends])
    # A node stands behind its ancestors, so going backwards completes subtrees first.
    for node in reversed(nodes):
        if node[10] is not None:
            nodes[node[10]][7] += node[7]
            nodes[node[10]][8] += node[8]
    return [(*node[:10], *_end_list(first, node[11])) for node in nodes]


def _end_list(first: int, ends: int) -> tuple:
    """Digest of the ids in ``ends``, the smallest of them, and a bitmap that begins with it."""
    if not ends:
        return None, None, None
    start = (ends & -ends).bit_length() - 1
    bits = (ends >> start).to_bytes((ends.bit_length() - start + 7) // 8, "little")
    return sha256(id_list((bit_positions(bits) + first + start).tolist())).hexdigest(), first + start, bits


def _shard_task(key: tuple, table: pa.Table) -> pa.Table:
    first = key[0].as_py()
    rows = table.sort_by([(c, "ascending") for c in ("conv_id", "known", "turn", "key")]).select(
        ["conv_id", "key", "size"]).to_pydict()
    conversations, present = [[] for _ in range(SHARD)], 0
    for conv_id, turn, size in zip(*rows.values()):
        present |= 1 << (conv_id - first)
        if turn is not None:
            conversations[conv_id - first].append((turn, size))
    found = zip(*shard_trie(first, conversations, present))
    long, text = pa.int64(), pa.string()
    kinds = [pa.binary(), pa.binary(), *[long] * 8, text, long, pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(found, kinds)], names=[f.split()[0] for f in NODES.split(", ")])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node; its bitmaps come one after the other, smallest ids first."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, start, bits in zip(*(batch.column(c).to_pylist() for c in ("node", "ends_from", "ends"))):
            ids = id_list((bit_positions(bits) + start).tolist())
            if key == node:
                digest.update(b"," + ids)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256(ids)
        yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()), "digest": pa.array([d[1] for d in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]})


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, from rows of ``node, parent, depth`` and ``values``.

    After each step, a node has the sum of what lies less than ``reach`` below it.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums, reach = nodes.select("node", F.col("parent").alias("up"), "depth", *values), 1
    while reach <= deepest:
        below = sums.where(F.col("depth") >= reach).groupBy(F.col("up").alias("node")).agg(
            *[F.sum(v).alias(f"_{v}") for v in values])
        further = sums.where(F.col("depth") >= reach).select(F.col("node").alias("up"), F.col("up").alias("_up"))
        sums = stored(sums.join(below, "node", "left").join(further, "up", "left").select(
            "node", F.col("_up").alias("up"), "depth", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]), "subtrees")
        reach *= 2
    return sums.select("node", *values)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``, and ``conversations`` the
    ``conv_id`` of conversations that may have no turns.  Turns are ordered by
    ``turn``, null first; equal numbers by a hash of the content.  Null role or
    text count as empty, and rows without ``conv_id`` are left out.  Repeated rows
    are turns of their own.  Other columns don't matter, whatever their names.  No
    conversations give no rows.

    Returns ``conv_id`` (the smallest one that begins so), ``depth`` (number of
    turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (in the
    subtree), ``saved`` (characters of last turns in the subtree that need no second
    copy) and ``ends_sha256`` (digest of the ids of conversations that end here,
    ascending, joined by commas).

    Texts stay where they are read: 16 bytes of hash stand for a turn.  The turns of
    one conversation meet in one task, whatever their number.
    """
    pickle_by_value(__name__)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    keyed = turns.select(
        "conv_id", F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("key"), F.length(text).cast("long").alias("size"))
    if conversations is not None:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("known", "boolean"), ("turn", "long"), ("key", "binary"), ("size", "long"))]
        keyed = keyed.union(conversations.select("conv_id", *nothing))
    shard = F.expr(f"conv_id - pmod(conv_id, {SHARD})")
    nodes = stored(keyed.where("conv_id is not null").groupBy(shard.alias("shard")).applyInArrow(_shard_task, NODES), "trie")

    same = [F.first(c).alias(c) for c in ("parent", "depth", "parent_conv_id", "size", "ends_sha256")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    merged = stored(nodes.groupBy("node").agg(
        *same, *sums, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("shards"), F.count_if(F.col("n_children") == 0).alias("bare")), "trie")

    # What adding up shards counts too often, or not at all, in nodes that several have.
    shared = merged.where("shards > 1")
    extra = shared.select(
        "node", "parent", "depth", ((F.col("shards") - 1) * F.col("size")).alias("more_saved"),
        (F.when(F.col("bare") == F.col("shards"), 1).otherwise(0) - F.col("bare")).alias("more_leaves"))
    repeated = shared.groupBy(F.col("parent").alias("node")).agg(F.sum(F.col("shards") - 1).alias("repeated"))
    ends = nodes.where("ends is not null").join(shared.select("node"), "node", "left_semi").select("node", "ends_from", "ends")
    digests = ends.repartition("node").sortWithinPartitions("node", "ends_from").mapInArrow(_digest_ends, "node binary, digest string")
    mended = stored(
        shared.select("node", F.col("conv_id").alias("first")).join(subtree_sums(extra, ["more_saved", "more_leaves"]), "node")
        .join(repeated, "node", "left").join(digests, "node", "left"), "shared-nodes")

    parents = mended.select(F.col("node").alias("parent"), F.col("first").alias("_parent"))
    several = F.col("shards") > 1
    return merged.join(mended, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
        (F.col("n_children") - F.coalesce("repeated", F.lit(0))).alias("n_children"),
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
        F.coalesce(F.when(several, F.col("digest")).otherwise(F.col("ends_sha256")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
