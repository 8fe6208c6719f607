"""Differences between sources against a plain count of all words."""

import re
from collections import Counter, defaultdict

import pytest

from annolytics.llm import source_divergence as D
from tests.llm.rows import ODD_TEXTS, documents, prose


def expected(docs, min_docs, top):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in docs:
        lang, source = r.lang or "", r.source or ""
        words = ["".join(c.lower() if c < "\x80" else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        groups[lang].add(source)
        counts[lang, source].update(words)
        seen[lang].update(set(words))
    rows = set()
    for lang, sources in groups.items():
        kept = [w for w, n in seen[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own, usual = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum(apart(own[s][w], own[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(own[s][w], usual[w]), w.encode()) for w in kept if counts[lang, s][w] and own[s][w] > usual[w]]
            for part, found, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
                rows |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found)[:last])}
    return rows


@pytest.mark.parametrize("block", [4096, 64])  # words in several blocks must add up to the same
def test_made_up_sources(spark, monkeypatch, block):
    monkeypatch.setattr(D, "BLOCK", block)
    texts = [*ODD_TEXTS, *(prose(40, i) + " " + "Über " * (i % 7) + f" x{i % 3}y" for i in range(150)), "... 12"]
    docs = documents(spark, texts, [("a", "b", None, "ä", "c")[i % 5] if i < 156 else "none" for i in range(len(texts))])
    docs = docs.unionByName(documents(spark, ["rare words", None], ["a", "b"], lang=None)).withColumn("word", docs.text)
    got = D.source_divergence(docs, min_docs=3, top=4).collect()
    assert {tuple(r) for r in got} == expected(docs.collect(), 3, 4) and len(got) == len(set(got))
    assert D.source_divergence(docs.limit(0)).count() == 0


def test_all_documents_of_a_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert {tuple(r) for r in D.source_divergence(docs).collect()} == expected(docs.collect(), 10, 10)


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(D, "PIECE", 7)
    text = b" ".join(b"w" * n for n in range(1, 20))
    assert [w for p in D.pieces(text) for w in p.split()] == text.split()
