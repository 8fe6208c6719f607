"""Hashing all words of many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from annolytics.functions.shipping import pickle_by_value

ODD = np.uint64(0x9E3779B97F4A7C15)

#: Bytes and texts hashed at a time; a longer text stands alone.
CHUNK, CHUNK_TEXTS = 500_000, 50_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def times_odd(n: int) -> np.uint64:
    """``n`` times ``ODD``, as unsigned 64-bit integers multiply."""
    return np.uint64(n * int(ODD) % 2**64)


def encoded(texts: list[str | None], table: bytes) -> list[bytes]:
    """UTF-8 bytes of each text, translated by ``table``; null becomes empty."""
    return [t.encode("utf-8", "surrogatepass").translate(table) if t else b"" for t in texts]


def chunked(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``CHUNK`` bytes together."""
    part, size = [], 0
    for text in texts:
        if part and (size + len(text) > CHUNK or len(part) == CHUNK_TEXTS):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word, in order; words stand between spaces."""
    data = np.frombuffer(b"".join(t + b" " for t in texts), dtype=np.uint8)
    in_word = data != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # A word is a polynomial: its bytes times the powers of an odd number.
    powers = np.full(int((ends - starts).max()), ODD)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    lengths = ends - starts
    inside = np.flatnonzero(in_word)
    place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    hashes = mix(np.add.reduceat(values, np.cumsum(lengths) - lengths))
    upto = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return np.repeat(np.arange(len(texts)), np.diff(upto, prepend=0)), hashes


# Tasks of other modules call these functions.
pickle_by_value(__name__)
