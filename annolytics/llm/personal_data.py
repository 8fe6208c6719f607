"""Finding personal data in text by weak supervision.

Patterns with strict checks (e-mail addresses, IP addresses, card numbers and
international phone numbers) are always reported.  Looser patterns only propose
spans.  Three labelers vote on every span: its form, a gazetteer and its
context.  Expectation-maximisation estimates from all votes how reliable each
labeler is.  The resulting probabilities train a logistic classifier of spans,
which decides on the proposals.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annolytics.functions.shipping import pickle_by_value
from annolytics.session import checkpoint_root

#: Strict kinds first, in the order in which they are listed; then the proposed ones.
STRICT = ("email", "ip", "card", "phone")
PROPOSED = ("local_phone", "national_id", "iban", "person")
KINDS = STRICT + PROPOSED

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match takes all digits it can, so the next one starts where a run of digits starts.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

TITLES = ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. ", "Herr ", "Frau ", "Mme ", "Sra. ", "Sr. ")
PERSON = re.compile(r"[A-Z][a-zß-ÿ]+(?:\x20[A-Z][a-zß-ÿ]+)?")

#: Well-known top-level domains, IBAN countries and given names.
DOMAINS = frozenset("com org net edu gov info de fr es uk io example".split())
COUNTRIES = frozenset("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())
GIVEN_NAMES = frozenset(
    "Anna Carlos Claire David Elena Emma Hans James Jean John Jose Juan Julia Karl Laura Linda Maria Marie Mary "
    "Michael Paul Peter Pierre Robert Sarah Sofia Thomas William".split())

#: Words near a span that speak for personal data; those of a kind come before or after it.
CUES = {
    "email": "mail contact write correo", "ip": "ip address host login adresse", "card": "card visa credit karte carte",
    "phone": "phone call tel mobile fax telefon", "local_phone": "phone call tel mobile fax telefon",
    "national_id": "ssn social security id", "iban": "iban account bank konto compte", "person": "name patient by von",
}
CUE_PATTERNS = [re.compile(rf"\b(?:{'|'.join(CUES[k].split())})\b", re.I) for k in KINDS]
NEAR = 40

SPANS = "array<struct<kind:int,start:int,end:int,code:int>>"
N_CODES = len(KINDS) * 3 * 3 * 3 * 4


def luhn(digits: str) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    upto, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > upto and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            upto = m.end()
        at = text.find("@", max(at + 1, upto))


def iban_holds(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def spans_of(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of strict matches and of proposals, kinds as positions in ``KINDS``."""
    found = [(0, s, e) for s, e in emails(text)]
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
        taken = sorted((s, e) for _, s, e in found)
        starts, upto = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
        for kind, pattern in ((4, LOCAL_PHONE), (5, NATIONAL_ID), (6, IBAN)):
            found += [(kind, *m.span()) for m in pattern.finditer(text)
                      if upto[bisect_left(starts, m.end())] <= m.start()]
    for title in TITLES:
        at = text.find(title)
        while at >= 0:
            if m := PERSON.match(text, at + len(title)):
                found.append((7, *m.span()))
            at = text.find(title, at + 1)
    return sorted(set(found))


def votes(text: str, kind: int, start: int, end: int) -> tuple[int, int, int]:
    """Form, gazetteer and context: 2 for personal data, 1 against, 0 for no opinion."""
    span, name = text[start:end], KINDS[kind]
    form = {"iban": lambda: 1 + iban_holds(span), "national_id": lambda: 1 + (span[:3] not in ("000", "666") and span[0] != "9"),
            "local_phone": lambda: 1 + ("(" in span or "." not in span), "person": lambda: 0}.get(name, lambda: 2)()
    known = {"email": lambda: 1 + (span.rpartition(".")[2].lower() in DOMAINS), "iban": lambda: 1 + (span[:2] in COUNTRIES),
             "person": lambda: 1 + (span.partition(" ")[0] in GIVEN_NAMES)}.get(name, lambda: 0)()
    near = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
    return form, known, 2 if CUE_PATTERNS[kind].search(near) else 0 if name in STRICT else 1


def _propose_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        rows = []
        for text in texts:
            row = []
            for kind, start, end in spans_of(text) if text else ():
                form, known, near = votes(text, kind, start, end)
                length = min(3, (end - start) // 8)
                row.append({"kind": kind, "start": start, "end": end,
                            "code": (((kind * 3 + form) * 3 + known) * 3 + near) * 4 + length})
            rows.append(row)
        yield pd.Series(rows, index=texts.index, dtype=object)


def _features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, votes and length class of each code."""
    rest, length = np.divmod(codes, 4)
    rest, near = np.divmod(rest, 3)
    rest, known = np.divmod(rest, 3)
    kind, form = np.divmod(rest, 3)
    return kind, np.stack([form, known, near], axis=1), length


def labeler_reliability(kind: np.ndarray, cast: np.ndarray, n: np.ndarray, rounds: int = 50):
    """Expectation-maximisation over votes: P(personal) of each row, and each labeler's hit and false-alarm rates."""
    yes, no = (cast == 2).sum(axis=1), (cast == 1).sum(axis=1)
    p = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        rates = []
        for weight in (n * p, n * (1 - p)):
            said = [(weight[cast[:, j] == 2].sum() + 1, weight[cast[:, j] == 1].sum() + 1) for j in range(cast.shape[1])]
            rates.append(np.array([a / (a + b) for a, b in said]))
        hit, alarm = np.maximum(*rates), np.minimum(*rates)
        prior = np.array([((n * p)[kind == k].sum() + 1) / (n[kind == k].sum() + 2) for k in range(len(KINDS))])[kind]
        odds = np.log(prior / (1 - prior))
        odds = odds + np.where(cast == 2, np.log(hit / alarm), np.where(cast == 1, np.log((1 - hit) / (1 - alarm)), 0)).sum(axis=1)
        p = 1 / (1 + np.exp(-odds))
    return p, hit, alarm


def span_probabilities(counts: dict[int, int]) -> np.ndarray:
    """P(personal) of every possible code, from how often each occurs in the whole corpus."""
    inputs = np.arange(N_CODES)
    kind, cast, length = _features(inputs)
    onehot = [np.eye(len(KINDS))[kind], np.eye(4)[length]] + [(cast[:, j, None] == v).astype(float) for j in range(3) for v in (1, 2)]
    x = np.hstack([np.ones((N_CODES, 1)), *onehot])
    if not counts:
        return np.zeros(N_CODES)
    seen = np.array(sorted(counts))
    n = np.array([counts[c] for c in seen], dtype=float)
    target, _, _ = labeler_reliability(kind[seen], cast[seen], n)
    weights, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(50):  # Newton steps of ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x[seen] @ weights, -30, 30)))
        slope = x[seen].T @ (share * (p - target)) + 1e-4 * weights
        curve = (x[seen] * (share * p * (1 - p))[:, None]).T @ x[seen] + 1e-4 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max())
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its id and ``personal``, an array of ``kind, start, end, score``.

    Spans are in order of kind, then start; positions count code points, end
    exclusive.  Strict kinds are reported whatever their score, the others from
    ``threshold`` on.  Null and empty texts have an empty array.
    """
    checkpoint_root(docs.sparkSession)
    pickle_by_value(__name__)
    proposed = docs.select(F.col(id_col), F.pandas_udf(_propose_batches, SPANS)(F.col("text")).alias("_spans")).checkpoint()
    counts = dict(map(tuple, proposed.select(F.explode("_spans.code").alias("code")).groupBy("code").count().collect()))
    scores = F.split(F.lit(",".join(f"{p:.6f}" for p in span_probabilities(counts))), ",").cast("array<double>")
    kinds = F.array(*map(F.lit, KINDS))
    scored = F.transform("_spans", lambda s: F.struct(
        F.element_at(kinds, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(scores, s["code"] + 1).alias("score")))
    return proposed.select(id_col, F.filter(
        scored, lambda s: s["kind"].isin(*STRICT) | (s["score"] >= threshold)).alias("personal"))
