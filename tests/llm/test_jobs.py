"""What the corpus jobs return for whole tables with odd rows, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from annolytics.llm import jobs
from annolytics.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return [(r.doc_id, r.text or "") for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]


def same_rows(df, want, *columns):
    assert Counter(map(tuple, df.select(*columns).collect())) == Counter(want)


def span_report(texts, kinds, order):
    for i, text in texts:
        found = {k: [m.span() for m in p.finditer(text) if holds(m)] for k, (p, holds) in kinds.items()}
        spans = sorted(((k, s, e) for k, own in found.items() for s, e in own), key=lambda x: order(list(kinds).index(x[0]), x[1]))
        yield i, *(len(found[k]) for k in kinds), sha(",".join(f"{k}:{s}:{e}" for k, s, e in spans))


def test_secrets(spark, odd_dir, texts):
    name = "|".join("".join(f"[{c}{c.upper()}]" for c in n) for n in ("password", "passwd", "secret", "token"))
    api = "[aA][pP][iI]_?[kK][eE][yY]"
    kinds = {"assign": (re.compile(rf"""({name}|{api})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
             "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
    same_rows(jobs.document_secrets(spark, odd_dir), span_report(texts, kinds, lambda kind, start: (start, kind)),
              "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def test_personal_data(spark, odd_dir, texts):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def card(m):
        d = [int(c) for c in reversed(digits(m))]
        return 13 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    kinds = {"email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
             "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), card),
             "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 9 <= len(digits(m)) <= 15)}
    same_rows(jobs.document_personal_data(spark, odd_dir), span_report(texts, kinds, lambda kind, start: (kind, start)),
              "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")


def test_benchmark_overlap(spark, odd_dir, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    items = defaultdict(set)
    for r in read_table(spark, odd_dir, "benchmark").collect():
        own = words(r.text)
        for at in range(max(1, len(own) - 9) if own else 0):
            items[tuple(own[at:at + 10])].add(str(r.item_id))
    lengths, want = {len(w) for w in items}, []
    for i, text in texts:
        own, hit, found = words(text), set(), set()
        for at in range(len(own)):
            for n in lengths:
                if ids := items.get(tuple(own[at:at + n])) if at + n <= len(own) else None:
                    hit |= set(range(at, at + n))
                    found |= ids
        want.append((i, len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    same_rows(jobs.benchmark_overlap(spark, odd_dir), want, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_document_probabilities(spark, odd_dir, texts):
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER)), "\n"]

    held = [i is None or zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in texts]
    counts = Counter(t for (_, text), out in zip(texts, held) if not out for t in tokens(text))
    total = sum(counts.values())
    want = [(i, out, len(own := tokens(text)), sum(t in counts for t in own), total,
             round(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own), 4))
            for (i, text), out in zip(texts, held)]
    same_rows(jobs.document_probabilities(spark, odd_dir).selectExpr("*", "round(base_score, 4) as base"), want,
              "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base")


def test_archived_pages(spark, odd_dir, tmp_out):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, odd_dir, "pages").collect()]
    first = {}
    for i, payload in pages:
        if len(payload) >= 100 and i is not None:
            first[payload] = min(first.get(payload, i), i)
    rows = jobs.archived_pages(spark, odd_dir, f"{tmp_out}/archives").collect()
    digest = hashlib.sha256
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == Counter(
        (i, len(p), digest(p).hexdigest()) for i, p in pages)
    refers = {digest(p).hexdigest(): i for p, i in first.items()}
    for r in rows:
        target = refers.get(r.payload_digest)
        assert r.refers_to == (target if r.record_type == "revisit" else None)
        if target is None or r.page_id != target:
            assert (r.record_type == "revisit") == (target is not None)
