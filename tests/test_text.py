from pyspark.sql import functions as F

from annolytics.functions import patterns as P
from annolytics.operators import text as T

GOLDEN = [
    ("It's 3.5 km. Go go!", [(0, 11), (13, 18)], ["It's", "3", ".", "5", "km", ".", "Go", "go", "!"], [0, 5, 6, 7, 9, 11, 13, 16, 18]),
    (" été 😀 été ", [(1, 9)], ["été", "😀", "été"], [1, 5, 7]),
    ("Dr. Lee left.", [(0, 2), (4, 12)], ["Dr", ".", "Lee", "left", "."], [0, 2, 4, 8, 12]),
    ("one\ntwo", [(0, 6)], ["one", "two"], [0, 4]),
    ("  ", [], [], []),
    ("", [], [], []),
    (None, [], [], []),
]


def _frame(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, "id long, text string")


def test_sentences_and_tokens_golden(spark):
    df = _frame(spark)
    sents = T.sentences(df, "id")
    toks = T.tokens(sents, "id")
    got_s = {}
    for r in sents.collect():
        got_s.setdefault(r.id, []).append((r.sent_idx, r.begin, r.end, r.sentence))
    got_t = {}
    for r in toks.collect():
        got_t.setdefault(r.id, []).append((r.token_idx, r.begin, r.end, r.token))
    for i, (text, spans, words, begins) in enumerate(GOLDEN):
        s = sorted(got_s.get(i, []))
        assert [(b, e) for _, b, e, _ in s] == spans
        for _, b, e, sent in s:
            assert text[b : e + 1] == sent
        t = sorted(got_t.get(i, []))
        assert [w for _, _, _, w in t] == words
        assert [b for _, b, _, _ in t] == begins
        assert [k for k, _, _, _ in t] == list(range(len(words)))
        for _, b, e, w in t:
            assert text[b : e + 1] == w


def test_normalize_drops_empty(spark):
    df = spark.createDataFrame([(1, "It's 3.5 Été!")], "id long, text string")
    toks = T.normalized_tokens(T.tokens(T.sentences(df, "id"), "id"))
    assert [r.word for r in toks.orderBy("token_idx").collect()] == ["its", "été"]


def test_affix_tokens_default_lists(spark):
    df = spark.createDataFrame([(1, "(Ann's cat, too!)"), (2, None), (3, ""), (4, 'x "[a].')], "id long, text string")
    got = {}
    for r in T.affix_tokens(df, "id").collect():
        got.setdefault(r.id, []).append((r.token_idx, r.token))
    assert [t for _, t in sorted(got[1])] == ["(", "Ann", "'s", "cat", ",", "too", "!", ")"]
    assert 2 not in got and 3 not in got
    assert [t for _, t in sorted(got[4])] == ["x", '"', "[", "a]", "."]


def test_document_annotation(spark):
    df = spark.createDataFrame([(1, "ab"), (2, ""), (3, None)], "id long, text string")
    rows = {r.id: r.d for r in df.select("id", T.document_annotation("text").alias("d")).collect()}
    assert rows[1].end == 1 and rows[1].result == "ab" and rows[1].metadata == {"sentence": "0"}
    assert rows[2].end == -1
    assert rows[3] is None


def test_tokens_match_python_regex_on_table(spark, sf001):
    import regex

    from annolytics.plans import tweets

    sent_re = regex.compile(r"(?s).+?(?:[.!?]+[ \t\n\r\f]+|\Z)")
    tok_re = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:['’-][\p{L}\p{M}\p{N}]+)*|[^\p{L}\p{M}\p{N} \t\n\r\f]")
    want = set()
    texts = tweets.current_tweets(spark, sf001, ["ingested_at", "text"]).where(F.col("text").isNotNull())
    for r in texts.collect():
        idx = 0
        for s_idx, m in enumerate(sent_re.finditer(r.text)):
            piece = m.group(0)
            lead = len(piece) - len(piece.lstrip(" \t\n\r\f"))
            sent = piece.strip(" \t\n\r\f")
            for t in tok_re.finditer(sent):
                b = m.start() + lead + t.start()
                want.add((r.tweet_id, s_idx, idx, b, b + len(t.group(0)) - 1, t.group(0)))
                idx += 1
    got = {tuple(r) for r in tweets.tweet_tokens(spark, sf001).collect()}
    assert got == want


def test_affix_tokens_match_python_on_table(spark, sf001):
    import regex

    from annolytics.functions import patterns as P
    from annolytics.plans import tweets

    def alt(words):
        return "(?:" + "|".join(regex.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w))) + ")"

    pre, suf = alt(P.DEFAULT_PREFIXES), alt(P.DEFAULT_SUFFIXES)
    run_re = regex.compile("(?s)^(" + pre + "*)(.*?)(" + suf + "*)\\Z")
    want = set()
    texts = tweets.current_tweets(spark, sf001, ["ingested_at", "text"]).where(F.col("text").isNotNull())
    for r in texts.collect():
        out = []
        for run in regex.split(r"[ \t\n\r\f]+", r.text):
            if not run:
                continue
            m = run_re.match(run)
            out += regex.findall(pre, m.group(1)) + ([m.group(2)] if m.group(2) else []) + regex.findall(suf, m.group(3))
        want |= {(r.tweet_id, i, t) for i, t in enumerate(out)}
    got = {tuple(r) for r in tweets.tweet_affix_tokens(spark, sf001).collect()}
    assert got == want


def test_hashtag_after_an_emoji_with_a_combining_mark(spark):
    from pyspark.sql import functions as F

    from annolytics.functions.patterns import HASHTAG

    df = spark.createDataFrame([("❤️#peace a#no _#no é#no #yes",)], "text string")
    assert df.select(F.regexp_extract_all("text", F.lit(HASHTAG), 1)).first()[0] == ["peace", "yes"]


def test_sentences_go_on_after_abbreviations(spark):
    # Made-up texts.
    texts = ["Dr. Lee left. Go!", "xDr. Lee left.", "See e.g. St. Ives Dr.", "  . a", "Dr.. b. c", None, "", "  ", "Dr.\nDr. Dr. x"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = T.sentences(df, "id", abbreviations=["Dr.", "St.", "e.g."]).collect()
    plain = T.sentences(df, "id").collect()
    assert all(r.sentence == texts[r.id][r.begin:r.end + 1] for r in rows)
    assert [(r.sentence, r.n_parts) for r in rows if r.id < 3] == [
        ("Dr. Lee left.", 2), ("Go!", 1), ("xDr.", 1), ("Lee left.", 1), ("See e.g. St. Ives Dr.", 3)]
    assert sum(r.n_parts for r in rows) == len(plain)
    assert [r.sentence for r in rows if r.id == 8] == ["Dr.\nDr. Dr. x"]


def test_offsets_of_many_sentences(spark):
    text = "  " + " \n".join(f"Sentence {i} é😀." for i in range(1000))
    rows = T.sentences(spark.createDataFrame([(1, text)], "id long, text string"), "id").orderBy("sent_idx").collect()
    assert len(rows) == 1000 and all(r.sentence == text[r.begin:r.end + 1] for r in rows)
    toks = T.tokens(T.sentences(spark.createDataFrame([(1, text)], "id long, text string"), "id"), "id").collect()
    assert all(t.token == text[t.begin:t.end + 1] for t in toks)


def test_tokens_are_placed_without_sorting(spark):
    df = spark.createDataFrame([(1, " One two.  Three, four! " + "word " * 400 + "end")], "id long, text string")
    toks = T.tokens(T.sentences(df, "id"), "id")
    assert "Window" not in toks._jdf.queryExecution().executedPlan().toString()
    text, rows = df.first().text, toks.collect()
    assert [r.token_idx for r in rows] == list(range(len(rows))) and len(rows) == 408
    assert all(text[r.begin:r.end + 1] == r.token for r in rows)
