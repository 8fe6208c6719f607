"""Groups of equal texts against a plain dictionary of whole texts."""

import hashlib
from collections import defaultdict

import pytest

from annolytics.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tests.llm.rows import ODD_TEXTS, documents, prose


def ascii_lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def expected(docs):
    groups = defaultdict(list)
    for r in docs:
        groups[ascii_lower(r.text)].append(r.doc_id)
    return {r.doc_id: (max(g), len(g), r.doc_id == max(g), hashlib.sha256(ascii_lower(r.text).encode()).hexdigest())
            for r in docs for g in [groups[ascii_lower(r.text)]]}


@pytest.mark.parametrize("table_bytes", [32 << 20, 3000])  # the small table must split buckets again and again
def test_groups_of_equal_texts(spark, table_bytes):
    texts = [*ODD_TEXTS, *(prose(30, i % 40) for i in range(90)), *[prose(50, 99)] * 150, prose(50, 99).upper(), "É", "é", "x" * 9000, "X" * 9000]
    docs = documents(spark, texts).repartition(5)
    got = exact_duplicates(docs.withColumn("row", docs.doc_id).withColumn("text_hash", docs.doc_id), table_bytes=table_bytes).collect()
    assert {r.doc_id: tuple(r)[2:] for r in got} == expected(docs.collect()) and len(got) == len(texts)


def test_all_documents_of_a_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = docs.collect()
    assert {r.doc_id: tuple(r)[2:] for r in exact_duplicates(docs).collect()} == expected(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b"), (2, "c")], "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True), (2, 1, True)]
    assert sorted((r.doc_id or 0, r.text.lower()) for r in drop_exact_duplicates(docs).collect()) == [(0, "b"), (1, "a"), (2, "c")]
    assert exact_duplicates(docs.limit(0)).count() == 0 == drop_exact_duplicates(docs.limit(0)).count()
