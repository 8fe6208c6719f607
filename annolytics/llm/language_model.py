"""Scoring text with n-gram counts kept in a log-frequency Bloom filter.

The filter holds every frequent pair of words once for each level of its
count, level by level twice as high.  A pair's count is read back by asking for
one level after the other until one is missing.  Exact counts of the frequent
words stand beside the filter in a sorted table, and both are broadcast.  Rare
words and rare pairs meet their counts in a shuffled join.

A pair or word is frequent from ``FLOOR`` of all tokens on, so there are at most
``1 / FLOOR`` of each, whatever the size of the corpus.  The floor only decides
where a count is looked up, not what a text scores: the logarithm of a word's
probability is a sum of one term for the word, one for the word before it and
one for the pair, and each comes from wherever its count is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annolytics.functions.shipping import pickle_by_value
from annolytics.llm.hashing import chunked, encoded, mix, times_odd, word_hashes
from annolytics.llm.joins import stored

#: Least share of all tokens that makes a word or pair frequent: at most 17 million of each, about 400 MB in all.
FLOOR = 2.0**-24

#: A filter segment has this many bits; 16 bits and five probes an entry give about 1 false hit in 700.
SEGMENT_BITS, BITS_PER_ENTRY, PROBES = 2**23, 16, 5

#: Most segments of the map of rare pairs, which spares the join those that aren't there.  A full map only spares fewer.
MAP_SEGMENTS = 128

#: Probes in that map; three let about 1 absent pair in 200 through.
MAP_PROBES = 3

#: Added to each word's count.
SMOOTHING = 0.1

#: A-Z lowered, blanks as spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))

#: The token after each text, and tokens counted at a time.
END, BUFFER = np.uint64(0x5E7D0F0E8D5A11E2), 4_000_000


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and, after each text, of one end token.  Hashes are even."""
    doc, hashes = word_hashes(texts)
    at = np.arange(len(doc)) + doc
    out = np.full(len(doc) + len(texts), END)
    out[at] = hashes & ~np.uint64(1)
    return np.repeat(np.arange(len(texts)), np.bincount(doc, minlength=len(texts)) + 1), out


def pairs(token: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it: half of either hash.  Keys are odd.  A text follows an end token."""
    before = np.concatenate([[END], token[:-1]])
    return (before >> np.uint64(32) << np.uint64(32)) | (token >> np.uint64(32)) | np.uint64(1)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

    for batch in batches:
        for part in chunked(encoded(batch.column(0).to_pylist(), FOLD)):
            _, token = tokens(part)
            held += [token, pairs(token)]
            size += len(token)
            if size >= BUFFER:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def segment_of(keys: np.ndarray, n_segments: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) + (keys & np.uint64(2**32 - 1))) % np.uint64(n_segments)).astype(np.int64)


def first_and_step(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First bit of a key's entry at a level, and the distance to the next."""
    first = mix(keys + times_odd(level))
    return first, mix(first) | np.uint64(1)


def filter_segment(keys: np.ndarray, levels: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """Bytes of one segment with an entry for every level of each key."""
    bits = np.zeros(SEGMENT_BITS, np.bool_)
    for level in range(1, int(levels.max(initial=0)) + 1):
        first, step = first_and_step(keys[levels >= level], level)
        for k in range(probes):
            bits[((first + np.uint64(k) * step) % np.uint64(SEGMENT_BITS)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def stored_levels(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which the filter holds each key; 0 if it isn't there."""
    found, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        level += 1
        first, step = first_and_step(keys[left], level)
        row = segment_of(keys[left], len(segments))
        for k in range(PROBES):
            bit = ((first + np.uint64(k) * step) % np.uint64(SEGMENT_BITS)).astype(np.int64)
            held = (segments[row, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            left, row, first, step = left[held], row[held], first[held], step[held]
        found[left] = level
    return found


def mapped(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in a filter of one level and ``MAP_PROBES``."""
    found, left = np.zeros(len(keys), bool), np.arange(len(keys))
    first, step = first_and_step(keys, 1)
    row = segment_of(keys, len(segments))
    for k in range(MAP_PROBES):
        bit = ((first[left] + np.uint64(k) * step[left]) % np.uint64(SEGMENT_BITS)).astype(np.int64)
        left = left[(segments[row[left], bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
    found[left] = True
    return found


def filled(entries: DataFrame, n_segments: int, probes: int = PROBES) -> np.ndarray:
    """All segments of a filter with the ``key, level`` of every entry."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        bits = filter_segment(rows["key"].to_numpy().view(np.uint64), rows["level"].to_numpy(), probes)
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "bits": [bits.tobytes()]})

    halves = F.shiftrightunsigned("key", 32) + F.col("key").bitwiseAND(F.lit(2**32 - 1))
    built = entries.select(F.pmod(halves, F.lit(n_segments)).cast("int").alias("segment"), "key", "level").groupBy(
        "segment").applyInArrow(build, "segment int, bits binary").toArrow()
    segments = np.zeros((n_segments, SEGMENT_BITS // 8), np.uint8)
    for i, bits in zip(built["segment"].to_pylist(), built["bits"]):
        segments[i] = np.frombuffer(bits.as_buffer(), np.uint8)
    return segments


def score_texts(docs: DataFrame, learn: str = "true", id_col: str = "doc_id") -> DataFrame:
    """Log10 probabilities of every text; one row per row of ``docs``.

    The model learns from the rows for which the SQL expression ``learn`` is
    true.  A text's tokens are its words, without case in A-Z, and an end token;
    null counts as empty.  Returns ``id_col, n_tokens, n_known, train_tokens,
    base_score, score``.  ``base_score`` uses smoothed counts of single words.
    ``score`` gives the successors that a word has had at least twice the share
    that they have of its occurrences, and the rest to the counts of single words.
    """
    spark = docs.sparkSession
    pickle_by_value(__name__)
    counts = docs.where(learn).select("text").mapInArrow(_count_batches, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")).where("key % 2 = 0 or n > 1")
    counts = stored(counts, "ngram-counts")
    words, found_pairs = counts.where("key % 2 = 0"), counts.where("key % 2 != 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    norm = total + SMOOTHING * (distinct + 1)
    # A power of two, so that levels begin at the same counts for every floor.
    floor_level = max(1, int(np.ceil(np.log2(max(total * FLOOR, 1)))))
    floor = 2**floor_level

    # Pairs: levels of their counts, by segment of the filter, and sums for the words that come first in them.
    half = F.shiftrightunsigned("key", 32)
    found_pairs = found_pairs.withColumn("level", F.floor(F.log2("n") + 1e-9).cast("int"))
    frequent = found_pairs.where(F.col("n") >= floor).withColumn("level", F.col("level") - (floor_level - 1))
    segments = filled(frequent, int((frequent.agg(F.sum("level")).first()[0] or 0) * BITS_PER_ENTRY / SEGMENT_BITS) + 1)
    infrequent = found_pairs.where(F.col("n") < floor)
    rare_map = np.zeros((1, SEGMENT_BITS // 8), np.uint8)
    if floor > 2:
        n_map = min(MAP_SEGMENTS, infrequent.count() * BITS_PER_ENTRY // SEGMENT_BITS + 1)
        rare_map = filled(infrequent.withColumn("level", F.lit(1)), n_map, MAP_PROBES)

    followed = found_pairs.groupBy(half.alias("_half")).agg(
        F.sum(F.col("n") - 1).alias("followed"), F.sum(F.pow(F.lit(2.0), F.col("level"))).alias("mass"))
    # Successors can't outnumber their word; where they do, they follow another one with the same half.
    own = F.when(F.col("followed") < F.col("n"), F.col("followed") / F.col("n"))
    led = words.withColumn("_half", half).join(followed, "_half", "left").select(
        "key", "n", F.least(F.coalesce(own, F.lit(0.0)), F.lit(0.999)).cast("float").alias("share"),
        F.coalesce("mass", F.lit(1.0)).cast("float").alias("mass"))
    if floor > 2:
        led = stored(led, "words")
    table = led.where(F.col("n") >= floor).toArrow()
    key = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    known = [key[order], *(table[c].to_numpy()[order] for c in ("n", "share", "mass"))]
    shared = spark.sparkContext.broadcast((segments, rare_map, *known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, rare_map, key, n, share, mass = shared.value
        for batch in batches:
            done = 0
            for part in chunked(encoded(batch.column("text").to_pylist(), FOLD)):
                doc, token = tokens(part)
                at = np.minimum(np.searchsorted(key, token), max(len(key) - 1, 0))
                seen = key[at] == token if len(key) else np.zeros(len(token), bool)
                single = np.where(seen, (n[at] if len(key) else 0) + SMOOTHING, 1.0) / np.where(seen, norm, 1.0)
                given = np.where(seen, share[at] if len(key) else 0.0, 0.0).astype(np.float64)
                # The first word follows an end token.
                end = np.searchsorted(key, END)
                before = np.concatenate([[end if end < len(key) and key[end] == END else -1], np.where(seen, at, -1)[:-1]])
                follows = (before >= 0) & (share[before] > 0 if len(key) else False)
                ask, pair = np.flatnonzero(follows & seen), pairs(token)
                level = stored_levels(segments, pair[ask])
                ask, level = ask[level > 0], level[level > 0]
                gain = np.zeros(len(token))
                if len(ask):
                    first = share[before[ask]].astype(np.float64)
                    gain[ask] = np.log10(1 + first * 2.0**(level + floor_level - 1) / mass[before[ask]] / ((1 - first) * single[ask]))
                # Left to the join: rare words, and pairs that aren't in the filter but may be among the rare ones.
                open_pair = mapped(rare_map, pair)
                open_pair[ask] = False
                base = np.log10(single)
                sums = [np.bincount(doc, x, len(part)) for x in (np.ones(len(doc)), seen, base, base + np.log10(1 - given) + gain)]
                rare = np.bincount(doc, ~seen, len(part)).astype(np.int64) + np.bincount(doc, open_pair, len(part)).astype(np.int64)
                keys = np.stack([token, pair], axis=1)[np.stack([~seen, open_pair], axis=1)]
                ids, done = batch.column(id_col).slice(done, len(part)), done + len(part)
                yield pa.RecordBatch.from_arrays([
                    ids, *(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:]),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32)),
                                             pa.array(keys.view(np.int64)))],
                    names=[id_col, "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = T.StructType([
        docs.schema[id_col], T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
        T.StructField("rare", T.ArrayType(T.LongType()))])
    scored = docs.select(id_col, "text").mapInArrow(score, schema).withColumn(
        "_row", F.monotonically_increasing_id())
    scored = stored(scored, "scored")

    # What rare words and pairs add: the smoothed share of a word's exact count to both scores, the rest to one.
    single = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / norm)
    rest = led.where(F.col("n") < floor).select("key", "n", F.log10(1 - F.col("share").cast("double")).alias("gain"))
    if floor > 2:
        rest = rest.union(_rare_pairs(infrequent, led, norm))
    is_word = F.col("key") % 2 == 0
    rare = scored.select("_row", F.explode("rare").alias("key")).join(rest, "key", "left").groupBy("_row").agg(
        F.count(F.when(is_word, F.col("n"))).alias("_known"), F.sum(F.when(is_word, single)).alias("_base"),
        F.sum(F.coalesce("gain", F.lit(0.0)) + F.when(is_word, single).otherwise(0.0)).alias("_score"))
    return scored.drop("rare").join(rare, "_row", "left").select(
        id_col, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        *((F.col(c) + F.coalesce(f"_{c.split('_')[0]}", F.lit(0.0))).alias(c) for c in ("base_score", "score")))


def _rare_pairs(found: DataFrame, words: DataFrame, norm: float) -> DataFrame:
    """``key, n, gain`` of pairs: by how much having followed the first word raises the second one's log10 probability.

    Pairs hold half of either word's hash.  Of words that share a half, the commonest is taken.
    """
    commonest = F.max(F.struct("n", "share", "mass"))
    first = words.where("share > 0").groupBy(F.shiftrightunsigned("key", 32).alias("_first")).agg(commonest.alias("_a"))
    second = words.groupBy(F.shiftrightunsigned("key", 32).bitwiseOR(F.lit(1)).alias("_second")).agg(F.max("n").alias("_b"))
    share, single = F.col("_a.share").cast("double"), (F.col("_b") + SMOOTHING) / norm
    return found.withColumn("_first", F.shiftrightunsigned("key", 32)).withColumn(
        "_second", F.col("key").bitwiseAND(F.lit(2**32 - 1))).join(first, "_first").join(second, "_second").select(
        "key", "n", F.log10(1 + share * F.pow(F.lit(2.0), F.col("level")) / F.col("_a.mass") / ((1 - share) * single)).alias("gain"))
