"""From raw documents to training shards.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before kept, and returns documents.  ``run`` stores the result of each
stage as Parquet, so a failed run can go on from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annolytics.llm.decontamination import remove_benchmark_passages
from annolytics.llm.mixing import mixed_documents
from annolytics.llm.near_duplicates import drop_near_duplicates
from annolytics.llm.quality import keep_good_documents
from annolytics.llm.sharding import assign_shards
from annolytics.session import scratch_dir
from annolytics.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that read unlike the trusted ones of their language."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return remove_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of every document."""
    return assign_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near duplicates", drop_copies),
    ("benchmark", decontaminate),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Applies all stages to the documents and returns the last one's result.

    ``out`` is a new folder for what each stage returns; by default one below
    ``spark.checkpoint.dir``.
    """
    out = out or scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
