"""Rule-driven extraction of entity spans from sentences.

A rule is ``(rule_id, entity, regex, prefix[], suffix[], exclude[],
context_chars)``.  A match is kept when, if ``prefix`` is non-empty, one of
its entries occurs within ``context_chars`` characters before the match in the
same sentence; likewise ``suffix`` after it; and no ``exclude`` entry occurs
within ``context_chars`` on either side.  Entries match whole words (not next
to a letter or digit), ignoring case, and may be phrases.

The matches of a rule and the text between them alternate, so prefix sums of
their lengths (code points) give each match's offsets, all inside one
projection over the sentence rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.operators.text import _short_prefix_sums

#: Rules applied in one projection; more are applied in several.
RULES_AT_ONCE = 200


def pattern_problem(spark: SparkSession, regex: str) -> str | None:
    """Why a pattern can't be used, as the engine that runs the rules sees it; None if it can."""
    try:
        found = spark.sparkContext._jvm.java.util.regex.Pattern.compile(regex).matcher("").find()
    except IllegalArgumentException:
        return "bad_regex"
    return "empty_match" if found else None


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per rule: rule_id, entity, valid, reason (null when valid).

    Checks run in order bad_regex, empty_match, negative_window, blank_word.
    """
    spark = rules.sparkSession
    patterns = (r.regex for r in rules.select("regex").where("regex is not null").distinct().toLocalIterator())
    problems = [(p, why) for p in patterns if (why := pattern_problem(spark, p))]
    known = spark.createDataFrame(problems, "_regex string, _why string")
    words = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in ("prefix", "suffix", "exclude")])
    blank = F.exists(words, lambda w: F.coalesce(F.regexp_replace(w, "[ \\t\\n\\r\\f]", ""), F.lit("")) == "")
    reason = (
        F.when(F.col("regex").isNull(), "bad_regex")
        .when(F.col("_why").isNotNull(), F.col("_why"))
        .when(F.coalesce(F.col("context_chars") < 0, F.lit(True)), "negative_window")
        .when(blank, "blank_word"))
    return rules.join(known, F.col("regex") == F.col("_regex"), "left").select(
        "rule_id", "entity", reason.isNull().alias("valid"), reason.alias("reason"))


def accepted_rules(rules: DataFrame) -> list[dict]:
    """The accepted rules as plain values: their patterns become expressions of the query plan."""
    checked = validate_rules(rules).where("valid").select("rule_id")
    rows = rules.join(checked, "rule_id", "left_semi").collect()
    return [r.asDict(recursive=True) for r in sorted(rows, key=lambda r: r.rule_id)]


def _word_pattern(words: Sequence[str]) -> str | None:
    """Finds one of ``words`` in a window that shows one more character on either side."""
    words = [w for w in (words or []) if w and w.strip(" \t\n\r\f")]
    if not words:
        return None
    alts = "|".join(r"\Q" + w.replace(r"\E", r"\E\\E\Q") + r"\E" for w in sorted(set(words), key=lambda w: (-len(w), w)))
    return r"(?isu)(?<=.)(?<![\p{L}\p{N}])(?:" + alts + r")(?![\p{L}\p{N}])(?=.)"


def rule_matches(sentence: Column, rule: dict) -> Column:
    """Array of kept matches of one rule in one sentence: (rule_id, entity, start, stop, chunk).

    ``start`` and ``stop`` are code-point offsets into the sentence, ``stop``
    exclusive.
    """
    regex = rule["regex"]
    hits = F.regexp_extract_all(sentence, F.lit(regex), F.lit(0))
    between = F.split(sentence, regex, -1)
    pieces = F.flatten(F.zip_with(between, hits, lambda gap, hit: F.array(F.coalesce(gap, F.lit("")), F.coalesce(hit, F.lit("")))))
    starts = _short_prefix_sums(F.transform(pieces, lambda p: F.length(p)))
    zipped = F.transform(hits, lambda hit, i: F.struct(
        hit.alias("piece"), hit.alias("hit"), F.get(starts, 2 * i + 1).alias("start")))
    cc = int(rule["context_chars"])
    pre, suf, exc = _word_pattern(rule["prefix"]), _word_pattern(rule["suffix"]), _word_pattern(rule["exclude"])
    padded = F.concat(F.lit(" "), sentence, F.lit(" "))

    def before(z: Column) -> Column:
        lo = F.greatest(z["start"] - cc, F.lit(0))
        return F.substring(padded, lo + 1, z["start"] - lo + 2)

    def after(z: Column) -> Column:
        return F.substring(padded, z["start"] + F.length(z["piece"]) + 1, F.lit(cc + 2))

    def keep(z: Column) -> Column:
        cond = z["hit"] != ""
        if cc == 0:
            return cond & F.lit(pre is None and suf is None)
        if pre is not None:
            cond = cond & before(z).rlike(pre)
        if suf is not None:
            cond = cond & after(z).rlike(suf)
        if exc is not None:
            cond = cond & ~before(z).rlike(exc) & ~after(z).rlike(exc)
        return cond

    kept = F.filter(zipped, keep)
    return F.transform(kept, lambda z: F.struct(
        F.lit(int(rule["rule_id"])).cast("long").alias("rule_id"),
        F.lit(rule["entity"]).alias("entity"),
        z["start"].alias("start"),
        (z["start"] + F.length(z["piece"])).alias("stop"),
        z["piece"].alias("chunk"),
    ))


def extract(sentences: DataFrame, keys: Sequence[str], rules: list[dict]) -> DataFrame:
    """All kept matches of all rules over sentence rows (``keys, sent_idx, begin, sentence``).

    Returns ``keys, sent_idx, rule_id, entity, begin, end, chunk`` with
    offsets into the original text, ``end`` inclusive.  Up to ``RULES_AT_ONCE``
    rules are applied in one projection, so the sentences are read once.
    """
    keys = list(keys)
    if len(rules) > RULES_AT_ONCE:
        groups = [rules[i:i + RULES_AT_ONCE] for i in range(0, len(rules), RULES_AT_ONCE)]
        return reduce(DataFrame.union, [extract(sentences, keys, g) for g in groups])
    if rules:
        found = F.concat(*[rule_matches(F.col("sentence"), r) for r in rules])
    else:
        found = F.array().cast("array<struct<rule_id:bigint,entity:string,start:int,stop:int,chunk:string>>")
    return sentences.select(*keys, "sent_idx", "begin", F.explode(found).alias("m")).select(
        *keys,
        "sent_idx",
        F.col("m.rule_id").alias("rule_id"),
        F.col("m.entity").alias("entity"),
        (F.col("begin") + F.col("m.start")).cast("int").alias("begin"),
        (F.col("begin") + F.col("m.stop") - 1).cast("int").alias("end"),
        F.col("m.chunk").alias("chunk"),
    )
