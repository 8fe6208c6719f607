"""Jobs over the tweet table: versions, text layers, word statistics and social graphs.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per input table, and returns a lazy DataFrame.  Most start from the
current tweets (latest delivery per ``tweet_id``), an aggregate with a
map-side partial step whose output is hash partitioned by ``tweet_id``; later
groupings by tweet then need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions import patterns as P
from annolytics.functions.columns import is_blank, trim_ws, utc_day
from annolytics.operators import text as T
from annolytics.operators.ranking import top_k_per_group
from annolytics.operators.versions import in_bounded_tasks, latest_by
from annolytics.session import checkpoint_root
from annolytics.sources.tables import TABLES, read_table

#: Abbreviations after which a tweet's sentence goes on.
ABBREVIATIONS = ["Dr.", "St.", "e.g."]

TWEET_COLUMNS = ["tweet_id", "user_id", "handle", "created_at", "ingested_at", "lang", "source", "place", "retweets", "text"]


# ---------------------------------------------------------------- versions


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def current_tweets(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The latest delivery of each tweet (greatest ``ingested_at``)."""
    cols = columns or [c for c in TWEET_COLUMNS if c != "tweet_id"]
    src = tweets(spark, data_dir).select("tweet_id", "ingested_at", *[c for c in cols if c != "ingested_at"])
    return latest_by(in_bounded_tasks(src, "tweet_id"), "tweet_id", "ingested_at", columns=cols)


def tweet_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tweet's latest delivery with its delivery count and first arrival."""
    src = tweets(spark, data_dir)
    return latest_by(
        src,
        "tweet_id",
        "ingested_at",
        extra=[F.count(F.lit(1)).alias("n_deliveries"), F.min("ingested_at").alias("first_ingested_at")],
        columns=[c for c in TWEET_COLUMNS if c != "tweet_id"],
    )


def tweets_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by (tweet_id, ingested_at): a distributed top-n, not a sort."""
    return tweets(spark, data_dir).select(*TWEET_COLUMNS).orderBy("tweet_id", "ingested_at").limit(n)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table, repeats and nulls included."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(t).alias("table_name"), "n_rows") for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- text layers


def tweet_document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet row with text, wrapped as one document annotation and flattened."""
    src = tweets(spark, data_dir).where(F.col("text").isNotNull())
    return src.select("tweet_id", F.inline(F.array(T.document_annotation("text"))))


def run_document_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the document annotations of all tweets as Parquet in ``out_dir``."""
    tweet_document_rows(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def tweet_sentence_rows(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    cur = current_tweets(spark, data_dir, ["ingested_at", "text", *(extra or [])]).where(F.col("text").isNotNull())
    keys = ["tweet_id", *(extra or [])]
    return T.sentences(cur.select(*keys, "text"), keys)


def tweet_abbreviation_sentences(spark: SparkSession, data_dir: str, abbreviations: Sequence[str] = ABBREVIATIONS) -> DataFrame:
    """Sentences of current tweets that go on after listed abbreviations, with the number of parts joined."""
    cur = current_tweets(spark, data_dir, ["ingested_at", "text"]).where(F.col("text").isNotNull())
    return T.sentences(cur, "tweet_id", abbreviations=abbreviations).select(
        "tweet_id", "sent_idx", "begin", "end", "sentence", "n_parts")


def tweet_token_rows(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    keys = ["tweet_id", *(extra or [])]
    return T.tokens(tweet_sentence_rows(spark, data_dir, extra), keys)


def tweet_word_rows(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Lowercased letters-only words of current tweets, with token offsets."""
    return T.normalized_tokens(tweet_token_rows(spark, data_dir, extra), lowercase=True, out="word")


def tweet_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence spans of current tweets with code-point offsets."""
    return tweet_sentence_rows(spark, data_dir).select("tweet_id", "sent_idx", "begin", "end", "sentence")


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of current tweets with code-point offsets."""
    return tweet_token_rows(spark, data_dir)


def tweet_normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens reduced to lowercase letters, empty ones dropped."""
    return tweet_word_rows(spark, data_dir).select("tweet_id", "token_idx", "begin", "end", "word")


def tweet_affix_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space runs of current tweets with listed prefixes and suffixes peeled off."""
    cur = current_tweets(spark, data_dir, ["ingested_at", "text"])
    return T.affix_tokens(cur, "tweet_id")


# ---------------------------------------------------------------- word statistics


def lang_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` commonest words per tweet language, with the tweets using each."""
    words = tweet_word_rows(spark, data_dir, ["lang"])
    per_tweet = words.groupBy("lang", "word", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_tweet.groupBy("lang", "word").agg(
        F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_docs"))
    ranked = top_k_per_group(counts, ["lang"], [F.col("n_tokens").desc(), F.col("word")], k, salt_on=["word"])
    return ranked.select("lang", "word", "n_tokens", "n_docs", F.col("rank").cast("int"))


def heavy_hitter_words_approx(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words.

    Counts are exact: a partial hash aggregate ships at most one row per word
    and partition, and the top ``k`` is a distributed take-ordered, so this
    meets any error bound without a sketch.
    """
    words = tweet_word_rows(spark, data_dir)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("word")).limit(k)


def _vector_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors").select(F.col("word").alias("_vw"))


def _with_oov(words: DataFrame, vocab: DataFrame) -> DataFrame:
    """Flag words without a vector with a left join on the exact word."""
    return words.join(vocab, words["word"] == vocab["_vw"], "left").withColumn(
        "is_oov", F.col("_vw").isNull()).drop("_vw")


def oov_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with no supplied vector: occurrences, tweets, users and first use."""
    words = tweet_word_rows(spark, data_dir, ["user_id", "created_at"])
    oov = words.join(_vector_words(spark, data_dir), words["word"] == F.col("_vw"), "left_anti")
    per_tweet = oov.groupBy("word", "tweet_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("t"))
    return per_tweet.groupBy("word").agg(
        F.sum("n").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_tweets"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("t").alias("first_seen"),
    )


def daily_oov_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tokens without a vector per UTC day and language."""
    words = tweet_word_rows(spark, data_dir, ["lang", "created_at"])
    flagged = _with_oov(words, _vector_words(spark, data_dir))
    return (
        flagged.groupBy(utc_day("created_at").alias("day"), "lang")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.count_if("is_oov").alias("n_oov"))
        .withColumn("oov_share", F.col("n_oov") / F.col("n_tokens"))
    )


def user_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: tweets, tokens, distinct words, out-of-vocabulary share and latest handle."""
    cur = current_tweets(spark, data_dir, ["ingested_at", "user_id", "handle", "created_at", "text"])
    users = cur.groupBy("user_id").agg(
        F.max_by("handle", F.struct("created_at", "tweet_id")).alias("handle"),
        F.count(F.lit(1)).alias("n_tweets"),
    )
    sents = T.sentences(cur.where(F.col("text").isNotNull()).select("tweet_id", "user_id", "text"), ["tweet_id", "user_id"])
    words = T.normalized_tokens(T.tokens(sents, ["tweet_id", "user_id"]))
    flagged = _with_oov(words, _vector_words(spark, data_dir))
    per_word = flagged.groupBy("user_id", "word").agg(
        F.count(F.lit(1)).alias("n"), F.first("is_oov").alias("is_oov"))
    toks = per_word.groupBy("user_id").agg(
        F.sum("n").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.sum(F.when(F.col("is_oov"), F.col("n")).otherwise(0)).alias("n_oov"),
    )
    return users.join(toks, "user_id", "left").select(
        "user_id",
        "handle",
        "n_tweets",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.when(F.coalesce("n_tokens", F.lit(0)) > 0, F.col("n_oov") / F.col("n_tokens")).alias("oov_share"),
    )


def user_tfidf_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` most distinctive words by tf-idf, users' tokens forming documents."""
    words = tweet_word_rows(spark, data_dir, ["user_id"])
    checkpoint_root(spark)
    tf = words.groupBy("user_id", "word").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    df_ = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_users = tf.select("user_id").distinct().count()
    scored = tf.join(df_, "word").withColumn(
        "score", F.col("tf") * (F.log((F.lit(n_users) + 1) / (F.col("df") + 1)) + 1))
    ranked = top_k_per_group(scored, ["user_id"], [F.col("score").desc(), F.col("word")], k, salt_on=["word"])
    return ranked.select("user_id", F.col("rank").cast("int"), "word", "tf", "df", "score")


def sentence_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per length in tokens, per declared language."""
    toks = tweet_token_rows(spark, data_dir, ["lang"])
    per_sent = toks.groupBy("tweet_id", "lang", "sent_idx").agg(F.count(F.lit(1)).cast("int").alias("n_tokens"))
    per_tweet = per_sent.groupBy("lang", "n_tokens", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    return per_tweet.groupBy("lang", "n_tokens").agg(
        F.sum("n").alias("n_sentences"), F.count(F.lit(1)).alias("n_tweets"))


# ---------------------------------------------------------------- approximate summaries


def daily_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posting users per UTC day from mergeable HyperLogLog sketches (lg_k=14, ~0.8% error)."""
    src = tweets(spark, data_dir).select("user_id", "created_at")
    return src.groupBy(utc_day("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("n_users_approx"))


def tweet_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of text length per language from KLL sketches."""
    cur = current_tweets(spark, data_dir, ["ingested_at", "lang", "text"]).where(F.col("text").isNotNull())
    lens = cur.select("lang", F.length("text").cast("long").alias("len"))
    agg = lens.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("len").cast("int").alias("max_len"),
        F.kll_sketch_agg_bigint("len", 1000).alias("sk"),
    )
    q = F.kll_sketch_get_quantile_bigint("sk", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return agg.select(
        "lang", "n", "max_len",
        q[0].cast("int").alias("p50"), q[1].cast("int").alias("p90"), q[2].cast("int").alias("p99"))


# ---------------------------------------------------------------- tags, mentions, duplicates


def hashtag_uses(cur: DataFrame, keep: list[str]) -> DataFrame:
    """One row per hashtag use: ``keep`` columns plus the lowercased ``tag``."""
    return cur.where(F.col("text").isNotNull()).select(
        *keep, F.explode(F.regexp_extract_all("text", F.lit(P.HASHTAG), 1)).alias("tag")
    ).withColumn("tag", F.lower("tag"))


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses, tweets and users per UTC day, ignoring case."""
    cur = current_tweets(spark, data_dir, ["ingested_at", "user_id", "created_at", "text"])
    uses = hashtag_uses(cur, ["tweet_id", "user_id", "created_at"])
    per_tweet = uses.groupBy(utc_day("created_at").alias("day"), "tag", "tweet_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_tweet.groupBy("day", "tag").agg(
        F.sum("n").alias("n_uses"),
        F.count(F.lit(1)).alias("n_tweets"),
        F.countDistinct("user_id").alias("n_users"),
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who mentions which handle, resolved to a user id when exactly one user has it."""
    cur = current_tweets(spark, data_dir, ["ingested_at", "user_id", "text"]).where(F.col("text").isNotNull())
    mentions = cur.select(
        "tweet_id", "user_id", F.explode(F.regexp_extract_all("text", F.lit(P.MENTION), 1)).alias("target")
    ).withColumn("target", F.lower("target"))
    per_tweet = mentions.groupBy("user_id", "target", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    edges = per_tweet.groupBy("user_id", "target").agg(F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_tweets"))
    handles = (
        tweets(spark, data_dir)
        .select(F.lower("handle").alias("target"), "user_id")
        .groupBy("target")
        .agg(F.countDistinct("user_id").alias("n_ids"), F.min("user_id").alias("uid"))
        .select("target", F.when(F.col("n_ids") == 1, F.col("uid")).alias("target_user_id"))
    )
    return edges.join(handles, "target", "left").select("user_id", "target", "n_mentions", "n_tweets", "target_user_id")


def tweet_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts shared by several tweets after folding case and white space."""
    cur = current_tweets(spark, data_dir, ["ingested_at", "user_id", "text"]).where(~is_blank("text"))
    norm = cur.select("tweet_id", "user_id", trim_ws(F.regexp_replace(F.lower("text"), P.WS, " ")).alias("norm"))
    groups = norm.groupBy("norm").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.countDistinct("user_id").alias("n_users"),
        F.min("tweet_id").alias("first_tweet_id"),
    ).where(F.col("n_tweets") >= 2)
    return groups.select(F.md5("norm").alias("text_hash"), "n_tweets", "n_users", "first_tweet_id",
                         F.col("norm").alias("sample_text"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

TWEET_LATEST_VERSION_SQL = """
SELECT tweet_id, user_id, handle, created_at, ingested_at, lang, source, place, retweets, text,
       n_deliveries, first_ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at DESC) AS rn,
         count(*) OVER (PARTITION BY tweet_id) AS n_deliveries,
         min(ingested_at) OVER (PARTITION BY tweet_id) AS first_ingested_at
  FROM tweets
) WHERE rn = 1
"""

TOKEN_SQL_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:[''’-][\p{L}\p{M}\p{N}]+)*|[^\p{L}\p{M}\p{N} \t\n\r\f]"

_CURRENT_SQL = """
current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at DESC) AS rn FROM tweets)
  WHERE rn = 1
)"""

HASHTAG_DAILY_COUNTS_SQL = "WITH" + _CURRENT_SQL + """,
uses AS (
  SELECT tweet_id, user_id, CAST(created_at AS DATE) AS day,
         lower(unnest(regexp_extract_all(text, '(?:^|[^\\p{L}\\p{N}_])#([\\p{L}\\p{M}\\p{N}_]+)', 1))) AS tag
  FROM current WHERE text IS NOT NULL
)
SELECT day, tag, count(*) AS n_uses, count(DISTINCT tweet_id) AS n_tweets, count(DISTINCT user_id) AS n_users
FROM uses GROUP BY day, tag
"""

LANG_TOP_WORDS_SQL = "WITH" + _CURRENT_SQL + """,
toks AS (
  SELECT tweet_id, lang,
         unnest(regexp_extract_all(text,
           '""" + TOKEN_SQL_PATTERN + """')) AS token
  FROM current WHERE text IS NOT NULL
),
words AS (
  SELECT tweet_id, lang, lower(regexp_replace(token, '[^\\p{L}]', '', 'g')) AS word FROM toks
),
counts AS (
  SELECT lang, word, count(*) AS n_tokens, count(DISTINCT tweet_id) AS n_docs FROM words WHERE word <> ''
  GROUP BY lang, word
)
SELECT lang, word, n_tokens, n_docs, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n_tokens DESC, word) AS rnk FROM counts
) WHERE rnk <= 20
"""


MENTION_EDGES_SQL = "WITH" + _CURRENT_SQL + r""",
m AS (
  SELECT tweet_id, user_id,
         lower(unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+(?:\.[A-Za-z0-9_]+)*)', 1))) AS target
  FROM current WHERE text IS NOT NULL
),
edges AS (
  SELECT user_id, target, count(*) AS n_mentions, count(DISTINCT tweet_id) AS n_tweets FROM m GROUP BY user_id, target
),
h AS (
  SELECT lower(handle) AS target, CASE WHEN count(DISTINCT user_id) = 1 THEN min(user_id) END AS target_user_id
  FROM tweets GROUP BY lower(handle)
)
SELECT e.user_id, e.target, e.n_mentions, e.n_tweets, h.target_user_id FROM edges e LEFT JOIN h ON e.target = h.target
"""

TWEET_EXACT_DUPLICATES_SQL = "WITH" + _CURRENT_SQL + r""",
n AS (
  SELECT tweet_id, user_id, trim(regexp_replace(lower(text), '[ \t\n\r\f]+', ' ', 'g')) AS norm
  FROM current WHERE text IS NOT NULL AND regexp_matches(text, '[^ \t\n\r\f]')
)
SELECT md5(norm) AS text_hash, count(*) AS n_tweets, count(DISTINCT user_id) AS n_users,
       min(tweet_id) AS first_tweet_id, norm AS sample_text
FROM n GROUP BY norm HAVING count(*) >= 2
"""

DAILY_OOV_RATE_SQL = "WITH" + _CURRENT_SQL + r""",
toks AS (
  SELECT lang, CAST(created_at AS DATE) AS day, unnest(regexp_extract_all(text, '""" + TOKEN_SQL_PATTERN + r"""')) AS token
  FROM current WHERE text IS NOT NULL
),
w AS (SELECT day, lang, lower(regexp_replace(token, '[^\p{L}]', '', 'g')) AS word FROM toks)
SELECT day, lang, count(*) AS n_tokens, count_if(v.word IS NULL) AS n_oov,
       count_if(v.word IS NULL) / count(*) AS oov_share
FROM w LEFT JOIN word_vectors v ON w.word = v.word
WHERE w.word <> ''
GROUP BY day, lang
"""

SENTENCE_LENGTH_HISTOGRAM_SQL = "WITH" + _CURRENT_SQL + r""",
s AS (
  SELECT tweet_id, lang, unnest(regexp_extract_all(text, '(?s).+?(?:[.!?]+[ \t\n\r\f]+|\z)')) AS piece
  FROM current WHERE text IS NOT NULL
),
c AS (SELECT tweet_id, lang, len(regexp_extract_all(piece, '""" + TOKEN_SQL_PATTERN + r"""')) AS n FROM s)
SELECT lang, CAST(n AS INTEGER) AS n_tokens, count(*) AS n_sentences, count(DISTINCT tweet_id) AS n_tweets
FROM c WHERE n > 0 GROUP BY lang, n
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in TABLES)

_WORDS_SQL = r""",
toks AS (
  SELECT tweet_id, user_id, created_at, unnest(regexp_extract_all(text, '""" + TOKEN_SQL_PATTERN + r"""')) AS token
  FROM current WHERE text IS NOT NULL
),
words AS (
  SELECT * FROM (
    SELECT tweet_id, user_id, created_at, lower(regexp_replace(token, '[^\p{L}]', '', 'g')) AS word FROM toks
  ) WHERE word <> ''
)"""

USER_VOCABULARY_PROFILE_SQL = "WITH" + _CURRENT_SQL + _WORDS_SQL + r""",
tokstats AS (
  SELECT user_id, count(*) AS n_tokens, count(DISTINCT w.word) AS n_words, count_if(v.word IS NULL) AS n_oov
  FROM words w LEFT JOIN word_vectors v ON w.word = v.word GROUP BY user_id
),
users AS (
  SELECT user_id, handle, n_tweets FROM (
    SELECT user_id, handle, count(*) OVER (PARTITION BY user_id) AS n_tweets,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, tweet_id DESC) AS rn
    FROM current
  ) WHERE rn = 1
)
SELECT u.user_id, u.handle, u.n_tweets, coalesce(t.n_tokens, 0) AS n_tokens, coalesce(t.n_words, 0) AS n_words,
       CASE WHEN coalesce(t.n_tokens, 0) > 0 THEN t.n_oov / t.n_tokens END AS oov_share
FROM users u LEFT JOIN tokstats t ON u.user_id = t.user_id
"""

OOV_WORD_COUNTS_SQL = "WITH" + _CURRENT_SQL + _WORDS_SQL + r"""
SELECT w.word, count(*) AS n_tokens, count(DISTINCT tweet_id) AS n_tweets, count(DISTINCT user_id) AS n_users,
       min(created_at) AS first_seen
FROM words w LEFT JOIN word_vectors v ON w.word = v.word WHERE v.word IS NULL GROUP BY w.word
"""

USER_TFIDF_TERMS_SQL = "WITH" + _CURRENT_SQL + _WORDS_SQL + r""",
tf AS (SELECT user_id, word, count(*) AS tf FROM words GROUP BY user_id, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
u AS (SELECT count(DISTINCT user_id) AS n FROM tf),
scored AS (
  SELECT tf.user_id, tf.word, tf.tf, df.df, tf.tf * (ln((u.n + 1) / (df.df + 1)) + 1) AS score
  FROM tf JOIN df ON tf.word = df.word CROSS JOIN u
)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, word, tf, df, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, word) AS rnk FROM scored
) WHERE rnk <= 10
"""
