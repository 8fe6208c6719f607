import regex

from annolytics.operators import rules as R
from annolytics.operators import text as T

STAGE = r"\b[cpyra]?(?:T[0-9X?][a-d]*(?:N[0-9X?][a-d]*)?(?:M[0-9X?][a-d]*)?|N[0-9X?][a-d]*(?:M[0-9X?][a-d]*)?|M[0-9X?][a-d]*)\b"


def _rule(**kw):
    base = {"rule_id": 1, "entity": "stage", "regex": STAGE, "prefix": [], "suffix": [], "exclude": [],
            "context_chars": 40}
    base.update(kw)
    return base


def _extract(spark, text, rules):
    df = spark.createDataFrame([(1, text)], "note_id long, text string")
    return [(r.chunk, r.begin, r.end) for r in R.extract(T.sentences(df, "note_id"), ["note_id"], rules).orderBy("begin").collect()]


# Made-up clinical sentences for the test.
def test_golden_stage_codes(spark):
    text = "Coded pT2aN1M0, later T?N2M1 in ward 12."
    got = _extract(spark, text, [_rule()])
    assert [c for c, _, _ in got] == ["pT2aN1M0", "T?N2M1"]
    for chunk, b, e in got:
        assert text[b:e + 1] == chunk


def test_context_words(spark):
    text = "Not staged: pT1N0. Staging coded cT2N1 today."
    got = _extract(spark, text, [_rule(prefix=["staging", "coded"], exclude=["not"])])
    assert [c for c, _, _ in got] == ["cT2N1"]
    assert _extract(spark, text, [_rule(prefix=["staging"], context_chars=0)]) == []


def test_validation_reasons(spark):
    rules = spark.createDataFrame([
        (1, "ok", "a+", [], [], [], 5),
        (2, "bad", "(", [], [], [], 5),
        (3, "empty", "[0-9]*", [], [], [], 5),
        (4, "neg", "a", [], [], [], -1),
        (5, "blank", "a", [" "], [], [], 5),
    ], "rule_id long, entity string, regex string, prefix array<string>, suffix array<string>, "
       "exclude array<string>, context_chars int")
    got = {r.rule_id: (r.valid, r.reason) for r in R.validate_rules(rules).collect()}
    assert got == {1: (True, None), 2: (False, "bad_regex"), 3: (False, "empty_match"), 4: (False, "negative_window"),
                   5: (False, "blank_word")}


def test_context_words_are_whole_in_the_sentence(spark):
    text = "It is unstaged pT1N0 here."
    for width in range(5, 12):
        assert _extract(spark, text, [_rule(prefix=["staged"], context_chars=width)]) == []
        assert len(_extract(spark, text, [_rule(exclude=["staged"], context_chars=width)])) == 1
    assert len(_extract(spark, "staged pT1N0", [_rule(prefix=["staged"], context_chars=7)])) == 1


def test_back_references_and_named_groups(spark):
    assert [c for c, _, _ in _extract(spark, "A book, a cat, all", [_rule(regex=r"(\w)\1")])] == ["oo", "ll"]
    assert _extract(spark, "x 12 y 3", [_rule(regex=r"(?<n>\d+)")]) == [("12", 2, 3), ("3", 7, 7)]
    rules = spark.createDataFrame([(1, "a", r"(?P<c>\d)", [], [], [], 5), (2, "b", r"(?<c>\d)", None, None, None, 5)],
                                  "rule_id long, entity string, regex string, prefix array<string>, suffix array<string>, "
                                  "exclude array<string>, context_chars int")
    assert {r.rule_id: r.reason for r in R.validate_rules(rules).collect()} == {1: "bad_regex", 2: None}


def test_more_rules_than_fit_one_projection(spark, monkeypatch):
    monkeypatch.setattr(R, "RULES_AT_ONCE", 2)
    rules = [_rule(rule_id=i, regex=str(i)) for i in range(5)]
    assert [c for c, _, _ in _extract(spark, "0 1 2 3 4 5", rules)] == list("01234")


def _brute_force(text, rule):
    """Leftmost non-overlapping matches per sentence with the context conditions, in Python."""
    out = []
    cc = rule["context_chars"]

    def has(words, sentence, lo, hi):
        """Whether a whole word of the sentence lies between two positions."""
        if not words or cc == 0:
            return False
        alts = "|".join(regex.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))
        whole = regex.compile(r"(?i)(?<![\p{L}\p{N}])(?:" + alts + r")(?![\p{L}\p{N}])")
        return any(m.start() >= lo and m.end() <= hi for m in whole.finditer(sentence, overlapped=True))

    for m in regex.finditer(r"(?s).+?(?:[.!?]+[ \t\n\r\f]+|\Z)", text):
        piece = m.group(0)
        lead = len(piece) - len(piece.lstrip(" \t\n\r\f"))
        sent = piece.strip(" \t\n\r\f")
        if not sent:
            continue
        base = m.start() + lead
        for x in regex.finditer(rule["regex"], sent):
            before = (sent, max(0, x.start() - cc), x.start())
            after = (sent, x.end(), x.end() + cc)
            if rule["prefix"] and not has(rule["prefix"], *before):
                continue
            if rule["suffix"] and not has(rule["suffix"], *after):
                continue
            if rule["exclude"] and (has(rule["exclude"], *before) or has(rule["exclude"], *after)):
                continue
            out.append((base + x.start(), base + x.end() - 1, x.group(0)))
    return out
