"""Sharding and mixing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from annolytics.llm.decontamination import remove_benchmark_passages
from annolytics.llm.mixing import mix_sources, mixed_documents
from annolytics.llm.near_duplicates import drop_near_duplicates
from annolytics.llm.quality import keep_good_documents
from annolytics.llm.sharding import assign_shards, lookup_table
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_shards_claim_equal_shares_and_keep_most_slots():
    names = [f"s{i}" for i in range(10)]
    before, after = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    kept = sum(a == b for a, b in zip(before, after) if a != 9)
    assert kept > 0.85 * sum(a != 9 for a in before)


@pytest.mark.parametrize("names,slots", [(["a", "a"], 7), (["a"], 8), ([], 7)])
def test_wrong_tables_are_refused(names, slots):
    with pytest.raises(ValueError):
        lookup_table(names, slots)


def test_every_row_gets_one_shard(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, None, 6), (None, "x", 7), (None, "y", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = assign_shards(docs, shards=4, slots=101).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in placed) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert len({r.shard for r in placed if r.doc_id == 1}) == 1
    table = lookup_table([f"shard-{i:05d}" for i in range(4)], 101)
    assert all(r.shard == table[r.slot] for r in placed)
    assert assign_shards(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    texts = [prose(5 + i % 40, i) for i in range(600)] + ODD_TEXTS
    sources = [("a", "b", "b", "b", None)[i % 5] for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    plan = mix_sources(docs).collect()
    assert len(plan) == len(texts)
    size, taken, target = Counter(), Counter(), {}
    for r in plan:
        assert r.size == len((texts[r.doc_id] or "").replace(" ", "_").split()) and r.taken in (0, r.size, 2 * r.size)
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Weights 5, 2, 1: source a is small and stops at twice its size; the others share the rest two to one.
    rest = 1.5 * sum(size.values()) - 2 * size["a"]
    want = {"a": 2 * size["a"], "b": min(2 * size["b"], rest * 2 / 3)}
    want[None] = min(2 * size[None], rest - want["b"])
    for source, words in want.items():
        assert target[source] == pytest.approx(words)
        assert abs(taken[source] - words) <= 90
    assert sorted(plan, key=str) == sorted(mix_sources(docs).collect(), key=str)
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert copies == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_empty_mix(spark):
    assert mix_sources(documents(spark, ["x"]).limit(0)).count() == 0


def test_columns_with_names_of_their_own_stay(spark):
    extra = ("_id", "_copy", "_slot", "_size", "Shard", "copies", "size", "doc", "words", "text_hash")
    docs = documents(spark, [prose(30, i) for i in range(40)] + ODD_TEXTS)
    docs = docs.select("*", *[F.lit(i).alias(c) for i, c in enumerate(extra)])
    benchmark = spark.createDataFrame([("q", prose(30, 3))], "item_id string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    for out in (mixed_documents(docs), remove_benchmark_passages(docs, benchmark), drop_near_duplicates(docs),
                remove_benchmark_passages(docs, benchmark, whole_documents=False), keep_good_documents(docs, labels)):
        assert out.columns == docs.columns
        assert {tuple(r[c] for c in extra) for r in out.collect()} == {tuple(range(len(extra)))}
    placed = assign_shards(docs)
    assert placed.columns == [c for c in docs.columns if c != "Shard"] + ["slot", "shard"] and placed.count() == docs.count()
