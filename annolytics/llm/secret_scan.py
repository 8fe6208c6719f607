"""Finding credentials in text.

A keyword automaton passes once over each text.  Regular expressions run only
where it found a keyword, anchored at that place.  Token formats that embed a
checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked_token", "private_key")

#: Keyword in lower case -> kind whose pattern is tried where the keyword starts.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "checked_token", "gho_": "checked_token", "ghu_": "checked_token",
    "ghs_": "checked_token", "ghr_": "checked_token", "npm_": "checked_token", "-----begin ": "private_key",
}

PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "checked_token": re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "private_key": re.compile(
        r"-----BEGIN ((?:[A-Z0-9]+ ){0,3}PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----", re.A),
}

#: Runs of hexadecimal digits have no keyword.
HEX = re.compile(r"[0-9a-f]{24,}")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32, in base 62, of those after the prefix."""
    body, check = token[4:-6], 0
    for c in token[-6:]:
        check = check * 62 + BASE62.index(c)
    return zlib.crc32(body.encode()) == check


ACCEPTED = {
    "assign": lambda m: len(m[2]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "checked_token": lambda m: checksum_holds(m[0]),
    "private_key": lambda m: True,
}


def keyword_automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def scan(text: str, keywords) -> list[tuple[int, int, str]]:
    """Start, kind and end of every secret, kinds as positions in ``KINDS``, in order.

    Matches of one kind don't overlap: a keyword inside an earlier match of its
    kind is passed over, also if that match was rejected.
    """
    lowered = text.lower()
    if len(lowered) != len(text):  # one letter lowers to two characters
        lowered = text.replace("İ", "i").lower()
    starts = sorted((end - size + 1, kind) for end, (size, kind) in keywords.iter(lowered))
    spans, upto = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)], dict.fromkeys(KINDS, 0)
    for start, kind in starts:
        if start >= upto[kind] and (m := PATTERNS[kind].match(text, start)):
            upto[kind] = m.end()
            if ACCEPTED[kind](m):
                spans.append((start, KINDS.index(kind), m.end()))
    return sorted(spans)


SPANS = "array<struct<start:int,kind:int,end:int>>"


def _scan_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    keywords = keyword_automaton()
    for texts in batches:
        yield pd.Series([
            [{"start": s, "kind": k, "end": e} for s, k, e in scan(t, keywords)] if t else [] for t in texts],
            index=texts.index, dtype=object)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: an array of ``start, end, kind, secret``.

    Positions count code points, end exclusive.  Null and empty texts have an
    empty array.  A column of ``docs`` that is named ``secrets`` is replaced.
    """
    pickle_by_value(__name__)
    spans = F.pandas_udf(_scan_batches, SPANS)(F.col(text_col))
    kinds = F.array(*map(F.lit, KINDS))
    return docs.withColumn("secrets", spans).withColumn("secrets", F.transform("secrets", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(kinds, s["kind"] + 1).alias("kind"),
        F.substring(F.col(text_col), s["start"] + 1, s["end"] - s["start"]).alias("secret"))))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by its kind in brackets."""
    found = find_secrets(docs, text_col)
    text, start = F.col(text_col), F.struct(F.lit("").alias("done"), F.lit(0).alias("upto"))
    clean = F.aggregate(
        "secrets", start.cast("struct<done:string,upto:int>"),
        lambda a, s: F.when(s["start"] < a["upto"], F.struct(
            a["done"].alias("done"), F.greatest(a["upto"], s["end"]).alias("upto"))).otherwise(F.struct(
                F.concat(a["done"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit("["), s["kind"],
                         F.lit("]")).alias("done"), s["end"].alias("upto"))),
        lambda a: F.concat(a["done"], F.substring(text, a["upto"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text)).select(*docs.columns)
