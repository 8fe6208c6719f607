"""Corpus jobs over the tables of a data folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.llm.decontamination import find_benchmark_passages
from annolytics.llm.exact_duplicates import exact_duplicates
from annolytics.llm.hamming_search import nearest_codes, sign_code
from annolytics.llm.language_model import score_texts
from annolytics.llm.mixing import mix_sources
from annolytics.llm.near_duplicates import near_duplicate_groups
from annolytics.llm.personal_data import find_personal_data
from annolytics.llm.quality import score_quality
from annolytics.llm.secret_scan import find_secrets
from annolytics.llm.sharding import assign_shards
from annolytics.llm.source_divergence import source_divergence
from annolytics.llm.warc import assemble_captures, read_records, write_archives
from annolytics.session import scratch_dir
from annolytics.sources.tables import read_table


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and table slot of every document: ``doc_id, slot, shard``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "slot", "shard")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpus sizes reads."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = find_benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and all spans, per document."""
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        _listed(F.col(spans)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, positions and a digest."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    return _span_report(found, "secrets", ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions and a digest."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return _span_report(found, "personal", ("email", "ip", "card", "phone"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under counts of nine tenths of all documents.

    ``held_out`` marks those that the model hasn't seen: a checksum of the id
    chooses them, and so are documents without an id.
    """
    remainder = "coalesce(crc32(cast(doc_id as string)) % 10, 0)"
    return score_texts(read_table(spark, data_dir, "documents"), learn=f"{remainder} != 0").select(
        "doc_id", F.expr(f"{remainder} = 0").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, named for its smallest id."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_members")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, its language's threshold, and whether the document is kept."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "lang", "perplexity", "threshold", "repeats", "keep")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors nearest in sign code to every vector whose id is a multiple of 100."""
    codes = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "distance")


def archived_pages(spark: SparkSession, data_dir: str, archives: str | None = None) -> DataFrame:
    """Writes all pages to archives and reads them back: payload and place of storage of every page.

    ``archives`` is a new folder; by default one below ``spark.checkpoint.dir``.
    """
    archives = archives or scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archives)
    notes = F.when(F.col("type") == "metadata", F.str_to_map(F.decode("payload", "UTF-8"), F.lit("\r\n"), F.lit(": ")))
    stored = F.when(F.col("type") == "response", F.struct(
        F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest")))
    records = read_records(spark, archives).select(
        "record_id", "concurrent_to", "type", F.regexp_replace("digest", "^sha256:", "").alias("digest"),
        notes.alias("notes"), stored.alias("stored"))
    note = F.col("metadata.notes")
    return assemble_captures(records).select(
        note["page-id"].cast("long").alias("page_id"),
        F.coalesce("response.stored.size", note["payload-bytes"]).cast("long").alias("payload_bytes"),
        F.coalesce("response.stored.digest", "response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"), note["refers-to-page"].cast("long").alias("refers_to"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the words that are typical of each."""
    return source_divergence(read_table(spark, data_dir, "documents")).select(
        "lang", "source", "part", "item", "value", "rank")
