"""Text annotation stages in long form: one row per sentence, token or word.

Offsets count Unicode code points, begin at 0, and ``end`` is inclusive.  The
sentence and token patterns tile the text, so a piece's offset is the running
sum of the lengths of the pieces before it:

* sentences per text are few, so their offsets are prefix sums over the
  array of pieces, computed inside the row;
* tokens are placed inside their sentence, which knows its own offset and how
  many tokens come before it, so they need neither a sort nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.functions import patterns as P
from annolytics.functions.columns import trim_ws


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


#: Elements summed by appending to an array, which takes quadratic time.
SUMMED_AT_ONCE = 128


def _short_prefix_sums(lengths: Column) -> Column:
    acc0 = F.struct(F.array().cast("array<int>").alias("out"), F.lit(0).alias("total"))
    return F.aggregate(
        lengths,
        acc0,
        lambda acc, x: F.struct(
            F.array_append(acc["out"], acc["total"]).alias("out"),
            (acc["total"] + x).alias("total"),
        ),
        lambda acc: acc["out"],
    )


def _prefix_sums(lengths: Column) -> Column:
    """Exclusive prefix sums of an int array: [a, b, c] -> [0, a, a+b].  Long arrays are summed block by block."""
    k = SUMMED_AT_ONCE
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / k).cast("int")), lambda b: F.slice(lengths, (b * k + 1).cast("int"), k))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, x: total + x))
    starts = F.aggregate(totals, F.array(F.lit(0)), lambda out, t: F.concat(out, F.array(F.element_at(out, -1) + t)))
    whole = F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda b, start: F.transform(_short_prefix_sums(b), lambda x: x + start)))
    return F.when(F.size(lengths) <= k, _short_prefix_sums(lengths)).otherwise(whole)


def document_annotation(text: str | Column = "text") -> Column:
    """One ``document`` annotation record covering the whole text (null stays null)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(
        t.isNotNull(),
        F.struct(
            F.lit("document").alias("annotatorType"),
            F.lit(0).alias("begin"),
            (F.length(t) - 1).alias("end"),
            t.alias("result"),
            F.create_map(F.lit("sentence"), F.lit("0")).alias("metadata"),
            F.array().cast("array<float>").alias("embeddings"),
        ),
    )


def sentence_pattern(abbreviations: Sequence[str] = ()) -> str:
    """``SENTENCE`` without the ends that follow a listed abbreviation, unless a word runs into it."""
    if not abbreviations:
        return P.SENTENCE
    return P.SENTENCE.replace("[.!?]+", r"[.!?]+(?<!(?<![\p{L}\p{M}\p{N}])" + _alternation(abbreviations) + ")")


def sentences(df: DataFrame, keys: str | Sequence[str], text: str = "text", abbreviations: Sequence[str] = ()) -> DataFrame:
    """Split each text into trimmed sentence spans.

    A sentence doesn't end after one of the ``abbreviations``, such as ``Dr.``;
    if any are given, ``n_parts`` counts the sentences that there would be
    without them.

    Returns ``keys..., sent_idx, begin, end, sentence, first_token`` with one row
    per non-blank sentence; ``first_token`` is the number of tokens in the
    earlier sentences, from which :func:`tokens` goes on counting.  Only a text
    of white space alone has a blank piece, and it is its only piece, so
    ``sent_idx`` is the piece position.
    """
    keys = _keys(keys)
    pieces = F.regexp_extract_all(F.col(text), F.lit(sentence_pattern(abbreviations)), 0)
    parts = [F.regexp_count(F.col("p.piece"), F.lit(P.SENTENCE)).alias("n_parts")] if abbreviations else []
    split = df.select(*keys, pieces.alias("_pieces")).select(
        "*", F.transform("_pieces", lambda p: F.length(p)).alias("_lengths"),
        # No sentence comes after the last one, so its tokens needn't be counted.
        F.transform("_pieces", lambda p, i: F.when(
            i < F.size("_pieces") - 1, F.regexp_count(p, F.lit(P.TOKEN))).otherwise(0)).alias("_counts"))
    starts, firsts = _prefix_sums(F.col("_lengths")), _prefix_sums(F.col("_counts"))
    exploded = split.select(
        *keys,
        F.posexplode(F.arrays_zip(F.col("_pieces").alias("piece"), starts.alias("start"), firsts.alias("first"))).alias(
            "sent_idx", "p"),
    )
    piece = F.col("p.piece")
    lead = F.length(piece) - F.length(F.ltrim(piece, F.lit(P.WS_CHARS)))
    return (
        exploded.select(
            *keys,
            F.col("sent_idx").cast("int").alias("sent_idx"),
            (F.col("p.start") + lead).alias("begin"),
            trim_ws(piece).alias("sentence"),
            F.col("p.first").alias("first_token"),
            *parts,
        )
        .where(F.col("sentence") != "")
        .select(*keys, "sent_idx", "begin", (F.col("begin") + F.length("sentence") - 1).alias("end"), "sentence",
                "first_token", *(["n_parts"] if abbreviations else []))
    )


def tokens(sents: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Split sentence rows (as from :func:`sentences`) into word and punctuation tokens.

    Returns ``keys..., sent_idx, token_idx, begin, end, token``; ``token_idx``
    counts tokens from 0 across the whole text.  Each piece is a token with
    its trailing white space, so pieces tile a trimmed sentence and their
    running length gives the offsets.
    """
    keys = _keys(keys)
    pieces = sents.select(
        *keys, "sent_idx", "begin", "first_token",
        F.regexp_extract_all("sentence", F.lit(P.TOKEN_TRAILING_WS), 0).alias("_pieces"),
    ).select("*", F.transform("_pieces", lambda p: F.length(p)).alias("_lengths"))
    placed = F.arrays_zip(F.col("_pieces").alias("piece"), _prefix_sums(F.col("_lengths")).alias("start"))
    return pieces.select(*keys, "sent_idx", "begin", "first_token", F.posexplode(placed).alias("pos", "p")).select(
        *keys,
        "sent_idx",
        (F.col("first_token") + F.col("pos")).cast("int").alias("token_idx"),
        (F.col("begin") + F.col("p.start")).cast("int").alias("begin"),
        F.rtrim("p.piece", F.lit(P.WS_CHARS)).alias("token"),
    ).select(*keys, "sent_idx", "token_idx", "begin", (F.col("begin") + F.length("token") - 1).cast("int").alias("end"),
             "token")


def normalize(c: str | Column, lowercase: bool = True) -> Column:
    """Keep letters only, optionally lowercased; an empty result means 'drop'."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.regexp_replace(col, P.NOT_LETTER, "")
    return F.lower(out) if lowercase else out


def normalized_tokens(toks: DataFrame, lowercase: bool = True, out: str = "word") -> DataFrame:
    """Token rows reduced to letters, dropping tokens left empty."""
    # Spark repeats what a filter needs, and looking for a letter is cheaper than normalizing twice.
    return toks.where(F.col("token").rlike(P.LETTER)).withColumn(out, normalize("token", lowercase))


def _alternation(words: Sequence[str]) -> str:
    """Escaped literal alternation, longest first; affixes holding white space never match."""
    usable = [w for w in words if w and not any(ch in w for ch in " \t\n\r\f")]
    usable = sorted(set(usable), key=lambda w: (-len(w), w))
    if not usable:
        return "(?!)"
    return "(?:" + "|".join(r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E" for w in usable) + ")"


def affix_pieces(
    text: str | Column,
    prefixes: Sequence[str] = P.DEFAULT_PREFIXES,
    suffixes: Sequence[str] = P.DEFAULT_SUFFIXES,
) -> Column:
    """Tokens of a text split on white space, with listed prefixes and suffixes peeled off.

    Each white-space-free run is matched against ``^((?:P)*)(.*?)((?:S)*)$``;
    the result is every prefix, then the core if non-empty, then every suffix,
    in text order, as one array per text.
    """
    col = F.col(text) if isinstance(text, str) else text
    pre, suf = _alternation(prefixes), _alternation(suffixes)
    run_re = "(?s)^(" + pre + "*)(.*?)(" + suf + "*)\\z"
    runs = F.filter(F.split(col, P.WS), lambda r: r != "")
    # Only a run that starts with a prefix or ends with a suffix needs peeling.
    edge_re = "(?s)^" + pre + "|" + suf + "\\z"

    def peel(r: Column) -> Column:
        core = F.regexp_extract(r, run_re, 2)
        return F.concat(
            F.regexp_extract_all(F.regexp_extract(r, run_re, 1), F.lit(pre), 0),
            F.when(core != "", F.array(core)).otherwise(F.array().cast("array<string>")),
            F.regexp_extract_all(F.regexp_extract(r, run_re, 3), F.lit(suf), 0),
        )

    return F.flatten(F.transform(runs, lambda r: F.when(r.rlike(edge_re), peel(r)).otherwise(F.array(r))))


def affix_tokens(
    df: DataFrame,
    keys: str | Sequence[str],
    text: str = "text",
    prefixes: Sequence[str] = P.DEFAULT_PREFIXES,
    suffixes: Sequence[str] = P.DEFAULT_SUFFIXES,
) -> DataFrame:
    """One row per affix token: ``keys..., token_idx, token``; no shuffle is needed."""
    keys = _keys(keys)
    return df.where(F.col(text).isNotNull()).select(
        *keys, F.posexplode(affix_pieces(text, prefixes, suffixes)).alias("token_idx", "token")
    ).withColumn("token_idx", F.col("token_idx").cast("int"))


def annotation_field(col: str, field: str = "result") -> Column:
    """One field of every annotation record of an annotation column, as an array."""
    return F.transform(F.col(col), lambda a: a[field])


def finish_annotations(df: DataFrame, cols: Sequence[str], drop: bool = True) -> DataFrame:
    """Add ``finished_<col>``: the plain strings of each annotation column, in order.

    Columns of annotation records give their ``result`` fields; string arrays
    pass through.  The annotation columns are dropped unless ``drop`` is false;
    all other columns stay.
    """
    out = df
    for c in cols:
        elem = df.schema[c].dataType.elementType
        value = annotation_field(c) if hasattr(elem, "fieldNames") else F.col(c)
        out = out.withColumn(f"finished_{c}", value)
    return out.drop(*cols) if drop else out
