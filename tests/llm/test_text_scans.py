"""Benchmark passages, secrets and personal data.  All names, numbers and credentials are made up for the test."""

import re
import time
import zlib
from collections import Counter

from annolytics.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from annolytics.llm.personal_data import find_personal_data, labeler_reliability, luhn, spans_of
from annolytics.llm.secret_scan import BASE62, find_secrets, redact_secrets
from tests.llm.rows import ODD_TEXTS, documents, prose

PASSAGE, SHORT = prose(14, 1), "Tall green kettle"


def hits(text, items):
    """Positions of words inside item windows, and the items, by comparing everywhere."""
    def words(t):
        lowered = "".join(c.lower() if c < "\x80" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    w, covered, found = words(text), set(), set()
    for name, item in items:
        i = words(item)
        n = min(10, len(i))
        for a in range(len(i) - n + 1) if n else ():
            for b in range(len(w) - n + 1):
                if w[b:b + n] == i[a:a + n]:
                    covered.update(range(b, b + n))
                    found.add(str(name))
    return len(w), len(covered), sorted(found)


def test_benchmark_passages(spark):
    items = [(10, PASSAGE), (9, PASSAGE), (2, SHORT), (3, None), (4, "...")]
    texts = [*ODD_TEXTS, prose(300, 2), f"{prose(50, 3)}, {PASSAGE.upper()}! {prose(7, 4)}", f"a tall, GREEN\nkettle. {PASSAGE[:60]}",
             " ".join(PASSAGE.split()[3:13]), " ".join(PASSAGE.split()[:9]), "tall green kéttle", f"{SHORT} {SHORT}"]
    docs = documents(spark, texts)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(docs, bench).collect()}
    assert found == {i: hits(t, items) for i, t in enumerate(texts)}
    clean = {i for i, (_, n, _) in found.items() if not n}
    assert {r.doc_id for r in remove_benchmark_passages(docs, bench).collect()} == clean
    cut = remove_benchmark_passages(docs, bench, whole_documents=False)
    assert {r.doc_id: r.text for r in cut.collect() if r.doc_id in clean} == {i: texts[i] for i in clean}
    assert not any(r.n_hit for r in find_benchmark_passages(cut, bench).collect())
    assert {r.n_hit for r in find_benchmark_passages(docs, bench.limit(0)).collect()} == {0}


def checked_token(body: str) -> str:
    n, end = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        end = BASE62[d] + end
    return f"ghp_{body}{end}"


def test_secrets(spark):
    good = checked_token("abcdefghijABCDEFGHIJ0123456789")
    texts = [*ODD_TEXTS, "İ PassWord: 'abc123-x' token=ab token=secret=abcdefg", "AKIA" + "A" * 16 + " AKIASHORT", "0" * 40 + "g" + "f" * 23,
             f"use {good} not {good[:-1]}_", "x" * 200_000 + " api_key = 0123456789"]
    found = {r.doc_id: [(s.kind, s.secret) for s in r.secrets] for r in find_secrets(documents(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert all(not found[i] for i in range(n))
    assert found[n] == [("assign", "PassWord: 'abc123-x"), ("assign", "token=secret=abcdefg")]
    assert found[n + 1] == [("access", "AKIA" + "A" * 16)] and found[n + 2] == [("hex", "0" * 40)]
    assert found[n + 3] == [("checked_token", good)] and found[n + 4] == [("assign", "api_key = 0123456789")]
    clean = {r.doc_id: r.text for r in redact_secrets(documents(spark, texts)).collect()}
    assert clean[n + 3] == f"use [checked_token] not {good[:-1]}_" and clean[0] is None


def test_personal_data(spark):
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    texts = [*ODD_TEXTS, "a.b@c.example.org@d.example 1.2.3.4.5 256.1.1.1", "card 4111 1111-1111 1111, +1 (202) 555-0100",
             "phone (202) 555-0100 and Mr. James Kettle", "1" * 100_000 + " @ + @."]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.personal]
             for r in find_personal_data(documents(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert all(not found[i] for i in (*range(n), n + 3))
    assert found[n] == [("email", "a.b@c.example.org"), ("ip", "1.2.3.4")]
    assert found[n + 1] == [("card", "4111 1111-1111 1111"), ("phone", "+1 (202) 555-0100")]
    assert find_personal_data(documents(spark, texts).limit(0)).count() == 0


def test_reliable_labelers_outvote_poor_ones():
    import numpy as np

    rng, skill = np.random.default_rng(1), (0.95, 0.85, 0.8, 0.55, 0.55)
    truth = rng.random(4000) < 0.4
    cast = np.stack([np.where(rng.random(4000) < p, truth, ~truth) + 1 for p in skill], axis=1)
    p, hit, alarm = labeler_reliability(np.zeros(4000, int), cast, np.ones(4000))
    majority = (cast == 2).sum(axis=1) > 2
    assert ((p > 0.5) == truth).mean() > (majority == truth).mean() + 0.02
    assert np.abs((hit + 1 - alarm) / 2 - skill).max() < 0.05


def test_long_lists_of_contacts():
    text = "\n".join(f"m{i}@a.example, +1 (415) 555-{i % 10_000:04}, 415-555-{i % 10_000:04}" for i in range(20_000))
    began = time.monotonic()
    found = spans_of(text)
    assert time.monotonic() - began < 30 and Counter(kind for kind, _, _ in found) == {0: 20_000, 3: 20_000, 4: 20_000}
