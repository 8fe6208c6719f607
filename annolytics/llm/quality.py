"""Rejecting low-quality documents by perplexity.

An interpolated modified Kneser-Ney model of word trigrams is trained on a
bounded sample of trusted documents.  Its counts stay in Spark tables, which are
joined in shards: every n-gram with its context and with the next shorter one.
The finished table of probabilities is bounded by the sample, so it is broadcast
and a document's perplexity is one lookup per word.  A document is rejected if
its perplexity exceeds nearly all trusted documents of its language.

Punctuation counts as words and letters keep their case, so the model knows where
sentences begin.  In scripts without blanks every character is a word.  Words
that the sample doesn't repeat are known by their shape.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value
from annolytics.llm.joins import broadcast_if_small, listed
from annolytics.session import checkpoint_root

WORD = re.compile(r"[^\W\d_]+|\d+|\n+|[^\w\s]+|_+")

#: South-east Asian scripts, Chinese, Japanese, Korean.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")

#: Number of a text's start, and of the shapes of words without a number of their own.
START, LOWER, LONG, CAPITAL, UPPER, NUMBER, SIGN = range(7)
SHAPES = 7

#: Numbers take 16 bits, so three make one long.  Longer words have no number of their own.
BITS = 16
VOCABULARY, LONGEST = 2**BITS - SHAPES, 50

#: Bytes of text that the model learns from at most, and groups in which documents are chosen for it.
FIT_BYTES, GROUPS = 6_000_000, 1000

#: Characters scored at a time; a longer text stands alone.
CHUNK = 300_000

#: Average words added to every text, and a share of repeated words that is never too much.
PRIOR_WORDS, LEAST_REPEATS = 10, 0.1


def words_of(text: str) -> list[str]:
    return WORD.findall(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text))


def shape(word: str) -> int:
    if word[0].isalpha():
        if word[0].isupper():
            return UPPER if word[1:2].isupper() else CAPITAL
        return LOWER if len(word) < 20 else LONG
    return NUMBER if word[0].isdigit() else SIGN


def numbered(texts: list[str], numbers: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, two starts before each text, and how many words each has."""
    ids, lengths = [], []
    for text in texts:
        words = words_of(text)
        ids += (START, START)
        ids += [numbers.get(w) or shape(w) for w in words]
        lengths.append(len(words))
    return np.array(ids, dtype=np.int64), np.array(lengths, dtype=np.int64)


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``CHUNK`` characters together."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > CHUNK:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


@dataclass(frozen=True)
class WordModel:
    """ln P of known n-grams, and the ln of what each context leaves to shorter ones.

    An n-gram's key holds its words' numbers, the last word in the lowest bits.
    """

    numbers: dict[str, int]
    single: np.ndarray
    single_left: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    pair_left: np.ndarray
    triples: np.ndarray
    triple: np.ndarray

    def log_p(self, ids: np.ndarray) -> np.ndarray:
        """ln P of each word from the third on, given the two before it."""
        pairs = ids[:-1] << BITS | ids[1:]
        at, known = _find(self.pairs, pairs)
        p = np.where(known, self.pair[at], self.single_left[ids[:-1]] + self.single[ids[1:]])[1:]
        left = np.where(known, self.pair_left[at], 0)[:-1]
        at, known = _find(self.triples, ids[:-2] << 2 * BITS | pairs[1:])
        return np.where(known, self.triple[at], left + p)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and which of them are there.  ``keys`` isn't empty."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _counted(counts: Counter, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), kind), pa.array(list(counts.values()), pa.int64())], names=["gram", "n"])


def _smoothed(counts: DataFrame, length: int, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Probabilities ``gram, p`` of all n-grams of ``length`` words, and ``context, left``.

    ``counts`` has ``gram, n``, and ``shorter`` the probabilities of n-grams
    without the first word.  Counts of one, two and more have discounts of their
    own; what a context saves by them is left to shorter n-grams.
    """
    n = [max(1, c) for c in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()]
    y = n[0] / (n[0] + 2 * n[1])
    one, two, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))
    cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    keyed = counts.select("gram", "n", cut.alias("cut"), F.shiftright("gram", BITS).alias("context"),
                          _last(F.col("gram"), length - 1).alias("end"))
    contexts = keyed.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("left"))
    p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("left") * F.col("p")
    joined = keyed.join(contexts, "context").join(shorter.withColumnRenamed("gram", "end"), "end")
    return joined.select("gram", p.alias("p")).checkpoint(), contexts.select("context", "left")


def _last(gram: Column, words: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << BITS * words) - 1))


def _sorted(table: DataFrame, key: str, *values: str) -> list[np.ndarray]:
    """Columns of a bounded table in order of ``key``, with the ln of each value, 0 for null."""
    found = table.select(F.col(key).cast("long"), *[F.coalesce(F.ln(v), F.lit(0.0)).cast("float").alias(v) for v in values]).toArrow()
    order = np.argsort(found[key].to_numpy())
    return [found[c].to_numpy()[order] for c in (key, *values)]


def fit_word_model(texts: DataFrame) -> WordModel | None:
    """The model of a bounded table with one ``text`` column; nothing if that has no words."""
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _counted(Counter(w for t in batch.column(0).to_pylist() for w in words_of(t) if len(w) <= LONGEST), pa.string())

    pickle_by_value(__name__)
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text")).checkpoint()
    common = texts.mapInArrow(count_words, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(
        "n > 1").orderBy(F.desc("n"), "gram").limit(VOCABULARY).collect()
    numbers = {r["gram"]: i for i, r in enumerate(common, SHAPES)}

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, _ = numbered(batch.column(0).to_pylist(), numbers)
            grams = (ids[:-2] << BITS | ids[1:-1]) << BITS | ids[2:]
            keys, n = np.unique(grams[ids[2:] != START], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["gram", "n"])

    triples = texts.mapInArrow(count_triples, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    if triples.isEmpty():
        return None
    # Shorter n-grams count the different words that precede them.
    pairs = triples.groupBy(_last(F.col("gram"), 2).alias("gram")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    singles = pairs.groupBy(_last(F.col("gram"), 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    size = SHAPES + len(numbers)
    equal = texts.sparkSession.range(1).select(F.lit(0).cast("long").alias("gram"), F.lit(1 / size).alias("p"))
    single, rest = _smoothed(singles, 1, equal)
    pair, single_left = _smoothed(pairs, 2, single)
    triple, pair_left = _smoothed(triples, 3, pair)

    unseen = rest.first()["left"] / size
    p, left = np.full(size, np.log(unseen), dtype=np.float32), np.zeros(size, dtype=np.float32)
    for table, (keys, values) in ((p, _sorted(single, "gram", "p")), (left, _sorted(single_left, "context", "left"))):
        table[keys] = values
    both = pair.join(pair_left.withColumnRenamed("context", "gram"), "gram", "full")
    return WordModel(numbers, p, left, *_sorted(both, "gram", "p", "left"), *_sorted(triple, "gram", "p"))


def mean_log_loss(texts: list[str], model: WordModel) -> tuple[np.ndarray, np.ndarray]:
    """Mean -ln P per word of each text, 0 for one without words, and its number of words."""
    losses, sizes = [np.zeros(0)], [np.zeros(0, dtype=np.int64)]
    for part in chunks(texts):
        ids, n = numbered(part, model.numbers)
        upto = np.concatenate([[0.0], np.cumsum(model.log_p(ids), dtype=np.float64)])
        starts = np.cumsum(n + 2) - (n + 2)
        losses.append((upto[starts] - upto[starts + n]) / np.maximum(n, 1))
        sizes.append(n)
    return np.concatenate(losses), np.concatenate(sizes)


def repeats(text: str) -> float:
    """Share of words that equal the word before them; ten more words are assumed not to."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / (len(words) + 10)


def measures_column(docs: DataFrame, model: WordModel | None, text: Column) -> Column:
    """Struct of the mean log loss, the number of words and the share of repeats of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(vars(model).values()))
    pickle_by_value(__name__)

    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = shared.value and WordModel(*shared.value)
        for texts in batches:
            loss, n = mean_log_loss(texts.tolist(), local) if local else (0.0, 0)
            yield pd.DataFrame({"loss": loss, "n": n, "repeats": texts.map(repeats).astype(float)}, index=texts.index)

    return F.pandas_udf(measures, "loss double, n long, repeats double")(F.coalesce(text, F.lit("")))


def fitting_groups(sizes: dict[int, int]) -> list[int]:
    """Groups of documents to learn from: half of all bytes and ``FIT_BYTES`` at most."""
    most, chosen = min(FIT_BYTES, sum(sizes.values()) // 2), []
    for group in sorted(sizes):
        if sizes[group] <= most:
            chosen.append(group)
            most -= sizes[group]
    return chosen


def score_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, margin: float = 1.1) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_hash, lang, n_words, perplexity, threshold, repeats, keep``.

    Documents that ``labels`` gives quality 1 are trusted.  The model learns
    from ``FIT_BYTES`` of them at most, chosen by a hash of the id.  All others
    that are trusted set the threshold of their language: ``margin`` times the
    given quantile of their perplexities.  Languages without trusted documents
    share the threshold of all.  Perplexities are drawn towards the language's
    mean as if ``PRIOR_WORDS`` more words were average, so that a few rare
    words don't condemn a short text.  Repetition is easy to predict, so the
    share of repeated words has a threshold of the same kind.  Null, empty and
    blank texts are rejected.  Without trusted documents all others are kept.
    Other columns of both tables are ignored, whatever their names.
    """
    checkpoint_root(docs.sparkSession)
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("_quality")).where(
        "_quality = 1 and doc_id is not null").select("doc_id").checkpoint()
    group = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(GROUPS))
    sizes = docs.select("doc_id", F.octet_length("text").alias("_size")).join(trusted, "doc_id").groupBy(
        group.alias("_group")).agg(F.sum("_size").alias("_size")).where("_size > 0").collect()
    fitted = group.isin(fitting_groups({r["_group"]: r["_size"] for r in sizes}))
    # Both sides are cut to the chosen groups first, so the texts of all others stay out of the join.
    model = fit_word_model(docs.select("doc_id", "text").where(fitted).join(
        trusted.where(fitted), "doc_id", "left_semi").select("text"))
    scored = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "lang",
        F.coalesce(~F.col("text").rlike(r"\S"), F.lit(True)).alias("_blank"),
        measures_column(docs, model, F.col("text")).alias("_m")).select(
        "*", "_m.loss", F.col("_m.n").alias("n_words"), "_m.repeats").drop("_m").checkpoint()

    known = scored.where("not _blank").join(trusted.where(~fitted).select("doc_id"), "doc_id")
    level = F.sum(F.col("loss") * F.col("n_words")) / F.sum("n_words")
    means = known.groupBy(F.col("lang").alias("_lang")).agg(level.alias("_mean")).checkpoint()
    means, mean = broadcast_if_small(means), known.agg(level).first()[0] or 0.0
    same_lang = F.col("lang").eqNullSafe(F.col("_lang"))

    def drawn(df: DataFrame) -> DataFrame:
        prior = F.coalesce("_mean", F.lit(mean)) * PRIOR_WORDS
        return df.join(means, same_lang, "left").withColumn("perplexity", F.exp(
            (F.col("loss") * F.col("n_words") + prior) / (F.col("n_words") + PRIOR_WORDS))).drop("_lang", "_mean")

    def cut(column: str) -> Column:
        return F.percentile_approx(column, F.lit(quantile), F.lit(10_000)) * margin

    cuts = drawn(known).groupBy(F.col("lang").alias("_lang")).agg(
        cut("perplexity").alias("_cut"), cut("repeats").alias("_repeats")).checkpoint()
    overall = drawn(known).agg(cut("perplexity"), cut("repeats")).first()
    threshold, most = (F.coalesce(c, F.lit(v if v is not None else float("inf"))) for c, v in zip(("_cut", "_repeats"), overall))
    return drawn(scored).join(broadcast_if_small(cuts), same_lang, "left").select(
        "doc_id", "text_hash", "lang", "n_words", "perplexity", threshold.alias("threshold"), "repeats",
        (~F.col("_blank") & (F.col("perplexity") <= threshold) & (F.col("repeats") <= F.greatest(most, F.lit(LEAST_REPEATS)))
         ).alias("keep"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that ``score_quality`` rejects, same columns."""
    bad = score_quality(docs, labels, **options).where("not keep").select("doc_id", "text_hash").distinct().checkpoint()
    return listed(docs, bad, "left_anti")
