"""Finding and removing benchmark passages in training text.

Every test item is cut into windows of consecutive words.  Documents are read
in two passes:

1. A document is cut into consecutive blocks of about half a window.  Every
   window that occurs in it holds at least one whole block, so documents none
   of whose blocks is in the broadcast set of benchmark blocks are clean.
2. In the remaining documents every window looks itself up in the broadcast set
   of benchmark windows.  The lookup compares the words themselves, so each hit
   is a verified occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.llm.joins import broadcast_if_small, listed
from annolytics.llm.text import plain_words
from annolytics.session import checkpoint_root

#: A word before lower-casing, and what stands between words.
RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _windows(words: Column, length: int) -> Column:
    """Every run of ``length`` consecutive words, joined by spaces; null if there are fewer words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return F.transform(starts, lambda i: F.concat_ws(" ", *[words[i + k] for k in range(length)]))


def _folded(text: Column) -> Column:
    """Words in lower case of any script, each followed by a space; coarser than the words that hits compare."""
    return F.concat(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), BETWEEN, " ")), F.lit(" "))


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``gram, length, items``: each distinct window with the ids of the items that hold it.

    An item with fewer than ``window`` words is one window; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
    whole = F.array(F.array_join("words", " "))
    grams = words.where(F.size("words") > 0).select(
        "item", F.least(F.size("words"), F.lit(window)).alias("length"),
        F.explode(F.coalesce(_windows(F.col("words"), window), whole)).alias("gram"))
    return grams.groupBy("gram", "length").agg(F.sort_array(F.collect_set("item")).alias("items"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs``: how many of its words lie inside benchmark windows.

    Returns ``id_col, text_hash, n_words, n_hit, n_items, items, spans``; spans
    are ranges of word positions, end exclusive.  Null and blank texts have no
    words.  Repeated rows are reported once each.  Items without an id count
    towards hits, not towards ``items``.
    """
    checkpoint_root(docs.sparkSession)
    grams = benchmark_windows(benchmark, window).checkpoint()
    lengths = sorted(r["length"] for r in grams.select("length").distinct().collect())
    block = (lengths[0] + 1) // 2 if lengths else window

    # Pass 1.  Each document also emits an empty block, so that clean ones keep their row.
    split = F.split(F.trim(_folded(F.col("text"))), " ")
    blocks = benchmark.select(F.explode(_windows(split, block)).alias("_block")).select(
        F.concat("_block", F.lit(" ")).alias("_block")).union(
        docs.sparkSession.range(1).select(F.lit("").alias("_block"))).distinct().checkpoint()
    own = F.regexp_extract_all(_folded(F.col("text")), F.lit(f"(?:[^ ]+ ){{1,{block}}}"), F.lit(0))
    last = F.size(F.split(F.coalesce(F.get("_own", F.size("_own") - 1), F.lit("")), " ")) - 1
    seen = (
        docs.select(id_col, F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("_row"),
                    own.alias("_own"))
        .select(id_col, "text_hash", "_row",
                (F.greatest(F.size("_own") - 1, F.lit(0)) * block + last).cast("long").alias("n_words"),
                F.concat(F.array(F.lit("")), "_own").alias("_own"))
        .select(id_col, "text_hash", "_row", "n_words", F.explode("_own").alias("_block"))
        .join(broadcast_if_small(blocks), "_block")
        .groupBy("_row").agg(
            F.first(id_col).alias(id_col), F.first("text_hash").alias("text_hash"), F.first("n_words").alias("n_words"),
            F.max(F.col("_block") != "").alias("_suspect"))
        .drop("_row").checkpoint())

    # Pass 2, over the suspects.  Rows with equal id and text are searched once.
    suspects = seen.where("_suspect").select(id_col, "text_hash").distinct().checkpoint()
    searched = listed(docs.select(id_col, "text"), suspects, "left_semi", id_col).withColumn(
        "text_hash", F.xxhash64("text")).dropDuplicates([id_col, "text_hash"]).select(
        id_col, "text_hash", plain_words(F.col("text")).alias("_words"))
    known, hits = broadcast_if_small(grams), None
    for n in lengths:
        found = searched.select(id_col, "text_hash", _windows(F.col("_words"), n).alias("_own")).select(
            id_col, "text_hash", F.posexplode("_own").alias("start", "gram")).join(
            known.where(F.col("length") == n), "gram").select(
            id_col, "text_hash", F.struct("start", (F.col("start") + n).alias("end")).alias("span"), "items")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return seen.select(
            id_col, "text_hash", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
            F.array().cast("array<string>").alias("items"),
            F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["upto"], x["end"]).alias("upto"),
            (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["upto"]), F.lit(0))).alias("n")))["n"]
    per_text = hits.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_list("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return seen.join(
        per_text, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left"
    ).select(id_col, "text_hash", "n_words", "items", "spans").select(
        id_col, "text_hash", "n_words",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", whole_documents: bool = True
) -> DataFrame:
    """``docs`` without benchmark passages, same columns.

    Drops every document with a hit, or with ``whole_documents=False`` cuts the
    hit words, and what stands between them, out of the text.  Other columns are
    kept, whatever their names.
    """
    hit = find_benchmark_passages(docs, benchmark, window, id_col).where("n_hit > 0").dropDuplicates(
        [id_col, "text_hash"]).select(id_col, "text_hash", "spans").checkpoint()
    if whole_documents:
        return listed(docs, hit, "left_anti", id_col)
    found = hit.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    text = F.col("doc.text")
    same = F.col(f"doc.{id_col}").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    between, words = F.split(text, RAW_WORD), F.regexp_extract_all(text, F.lit(RAW_WORD), F.lit(0))
    hit = F.transform("_words", lambda _, i: F.exists("_spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    kept = F.concat(
        F.array_join(F.transform(F.arrays_zip("_between", "_words", "_hit"), lambda x: F.when(
            ~F.coalesce(x["_hit"], F.lit(False)),
            F.concat(F.coalesce(x["_between"], F.lit("")), F.coalesce(x["_words"], F.lit("")))).otherwise("")), ""))
    cut = docs.select(F.struct("*").alias("doc")).join(found, same, "left").withColumns({"_between": between, "_words": words}).withColumn(
        "_hit", F.when(F.col("_spans").isNotNull(), hit))
    return cut.select(F.col("doc").withField(
        "text", F.when(F.col("_spans").isNull(), text).otherwise(kept)).alias("doc")).select("doc.*")
