"""Small tables of made-up documents, odd rows included."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("n", "r", "st", "lum", "vek", "dor")]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, sources=None, lang="en"):
    """``doc_id, text, lang, source``, ids from 0."""
    rows = [(i, t, lang, sources[i] if sources else "web") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


#: Null, empty, blank, one word, line breaks and characters outside the basic plane.
ODD_TEXTS = [None, "", " \t\n", "word", "É\r\n\x0bÉ  é", "😀 smile wide 😀"]
