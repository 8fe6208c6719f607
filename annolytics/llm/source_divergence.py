"""How the words of sources differ, by bitmaps of words with equal counts.

Words of a language are numbered from the most frequent one down.  For each
source and each number of occurrences, a bitmap marks the words that occur so
often there.  A word's share in a source depends on its count alone, so two
sources are compared count by count: AND and a popcount give the number of words
with one count here and another there, and their shares are compared once for
all of them.  Words that a source lacks are what its other bitmaps leave over.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value
from annolytics.llm.joins import stored
from annolytics.operators.ranking import rank_within_groups, top_k_per_group
from annolytics.session import checkpoint_root

#: Words of a language whose bitmaps are compared in one task.
BLOCK = 4096

#: Counted words that a task holds before it passes them on, and bytes of text that it splits at a time.
HELD, PIECE = 1_000_000, 1_000_000

#: A-Z lowered; other ASCII but letters become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces of about ``PIECE`` bytes that end between words."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts ``lang, source, word, n, docs``; the number of documents has a row without source.

    A row with an empty word stands for each source.
    """
    words, documents = defaultdict(Counter), defaultdict(Counter)

    def flushed() -> Iterator[pa.RecordBatch]:
        for counts, kind in ((words, "n"), (documents, "docs")):
            for (lang, source), found in counts.items():
                size, numbers = len(found), pa.array(list(found.values()), pa.int64())
                zeros = pa.array(np.zeros(size, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                     numbers if kind == "n" else zeros, numbers if kind == "docs" else zeros],
                    names=["lang", "source", "word", "n", "docs"])
            counts.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            here, seen = words[lang, source], set()
            here[b""] += 0
            for piece in pieces((text.as_py() or b"").translate(FOLD)):
                found = piece.split()
                here.update(found)
                seen.update(found)
            documents[lang, None].update(seen)
        if sum(map(len, words.values())) + sum(map(len, documents.values())) > HELD:
            yield from flushed()
    yield from flushed()


def share(n: Column | str, total: Column | str, words: Column | str) -> Column:
    """Smoothed share of a word among ``total``, in billionths, exact for any counts; null without words."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10, 0)) * cast({n} + 2 as decimal(20, 0))) div nullif({total} + 2 * {words}, 0)")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def joint_cells(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> int:
    """Divergence of two sources over one block: joint cells times what each word in them adds."""
    (a, p), (b, q) = left, right
    cells = np.bitwise_count(a[:, :, None] & b[:, None, :])
    at, i, j = np.nonzero(cells)
    p, q = p[at, i], q[at, j]
    return int(((p - q) ** 2 // (p + q) * cells[at, i, j]).sum())


def levels(word: np.ndarray, bits: np.ndarray, share: np.ndarray, rest: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of one source, 64 words a row and one column for each count, and the shares that belong to them."""
    order = np.argsort(word, kind="stable")
    word, bits, share = word[order], bits[order], share[order]
    column = np.arange(len(word)) - np.searchsorted(word, word) + 1
    maps = np.zeros((len(valid), int(column.max(initial=0)) + 1), np.uint64)
    shares = np.full(maps.shape, rest, np.int64)
    maps[word, column], shares[word, column] = bits, share
    maps[:, 0] = valid & ~np.bitwise_or.reduce(maps, axis=1)
    return maps, shares


def _compare_block(table: pa.Table) -> pa.Table:
    """Partial sums ``lang, source, item, value`` of all pairs of sources over one block of words."""
    source = np.array(table.column("source").to_pylist(), object)
    word, bits, share = (table.column(c).to_numpy() for c in ("word", "bits", "share"))
    full, over = divmod(pc.max(table.column("size")).as_py(), 64)
    valid = np.zeros(BLOCK // 64, np.uint64)
    valid[:full] = ~np.uint64(0)
    if over:
        valid[full] = (1 << over) - 1
    maps = {}
    for name in sorted(set(source)):
        own = source == name
        (rest,), real = share[own & (word < 0)], own & (word >= 0)
        maps[name] = levels(word[real], bits[real].view(np.uint64), share[real], rest, valid)
    names = list(maps)
    found = [(a, b, joint_cells(maps[a], maps[b])) for i, a in enumerate(names) for b in names[i + 1:]]
    found += [(b, a, value) for a, b, value in found]
    return pa.table({
        "lang": pa.array([table.column("lang")[0].as_py()] * len(found), pa.string()),
        "source": pa.array([f[0] for f in found], pa.string()), "item": pa.array([f[1] for f in found], pa.string()),
        "value": pa.array([f[2] for f in found], pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """What sets the sources of each language apart: ``lang, source, part, item, value, rank``.

    Words are runs of letters and of characters outside ASCII, A-Z lowered.  Those
    in at least ``min_docs`` documents of a language count.  In part ``pair``,
    ``item`` is another source of the language and ``value`` their divergence over
    all words; in part ``term``, ``item`` is one of the ``top`` words that the
    source uses more than its language does.  Ranks run from 1, largest value
    first, ties by item.

    Null language, source or text count as empty, and a source whose texts hold no
    word is compared like any other.  Sources of a language without words diverge
    by 0.  Long texts are split piece by piece.  Repeated rows count again.  Other
    columns don't matter, whatever their names.  No documents give no rows.
    """
    checkpoint_root(docs.sparkSession)
    pickle_by_value(__name__)
    empty = F.lit("")
    plain = docs.select(*[F.coalesce(c, empty).alias(c) for c in ("lang", "source", "text")])
    counts = stored(plain.mapInArrow(_count_batches, "lang string, source string, word string, n long, docs long").groupBy(
        "lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "word-counts")

    common = counts.where("word != ''").groupBy("lang", "word").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs).drop("docs")
    numbered = rank_within_groups(common, ["lang"], ["all", "word"], [True, False], "number")
    known = stored(counts.where("source is not null and n > 0").drop("docs").join(
        numbered.withColumn("number", F.col("number") - 1), ["lang", "word"]), "known-words")

    of_lang = known.groupBy("lang").agg(F.sum("n").alias("lang_total"))
    words = numbered.groupBy("lang").agg(F.count(F.lit(1)).alias("words"))
    totals = stored(
        counts.where("word = ''").select("lang", "source").join(
            known.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(of_lang, "lang", "left").join(words, "lang", "left").fillna(0, ["total", "lang_total", "words"]), "source-totals")

    shares = known.join(totals, ["lang", "source"]).withColumn("share", share("n", "total", "words"))
    typical = shares.withColumn("_lang_share", share("all", "lang_total", "words")).where("share > _lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), divergence("share", "_lang_share").alias("value"))
    typical = top_k_per_group(typical, ["lang", "source"], [F.col("value").desc(), F.col("item")], top, ["item"])

    bitmaps = shares.groupBy(
        "lang", F.expr(f"number div {BLOCK}").alias("block"), "source", "share", F.expr(f"(number % {BLOCK}) div 64").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(number % 64 as int))")).alias("bits"))
    # Every source has a row in every block, for the words that it lacks.
    blocks = totals.select(
        "lang", F.explode(F.expr(f"sequence(0L, greatest(words - 1, 0) div {BLOCK})")).alias("block"), "source",
        F.coalesce(share("0", "total", "words"), F.lit(1)).alias("share"), F.lit(-1).cast("long").alias("word"), F.lit(0).cast("long").alias("bits"), "words")
    size = F.least(F.col("words") - F.col("block") * BLOCK, F.lit(BLOCK))
    rows = blocks.withColumn("size", size).drop("words").unionByName(bitmaps.withColumn("size", F.lit(None).cast("long")))
    pairs = rows.groupBy("lang", "block").applyInArrow(_compare_block, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = pairs.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.withColumn("part", F.lit("pair")).select(columns).union(typical.select(columns))
