"""Reading the input tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tweets",
    "passengers",
    "conll_lines",
    "clinical_notes",
    "entity_rules",
    "word_classes",
    "word_vectors",
    "lemma_forms",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
