"""Run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import pack_documents, read_table, tokenizer_file
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import doc_id, text
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.personal_data import PII_TYPES
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.sanitising import sanitise
from tillhouse.llm.sharding import assign_shards, regular_layout, shard_of
from tillhouse.llm.substrings import remove_duplicate_substrings
from tillhouse.llm.token_files import write_token_files
from tillhouse.llm.url_filter import RULE_SCHEMA, classify_urls
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.scratch import new_scratch_path

NUM_SHARDS = 8
FILE_END_ID = 2
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in duplicate substrings of each document, and hash the remaining text."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality filter."""
    scored = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    distance = F.round("distance", 6).alias("distance")
    return scored.select("doc_id", *count_columns, "base_failed", "kept", distance)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and PII-revealing terms in each document, and its sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "text",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after one more shard is added."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (F.octet_length(text()).cast("long") + 1).alias("size"),
        F.crc32(text()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(
        doc_metadata, regular_layout(NUM_SHARDS), mixed_by=["text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", shard_of(F.col("doc_id"), regular_layout(NUM_SHARDS + 1))
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and return per-document metadata."""
    docs = read_table(spark, data_dir, "documents")
    corpus = write_token_files(
        docs, new_scratch_path(spark, "tokens"), tokenizer_file(), FILE_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return corpus.documents(spark).select("doc_id", "start", "n_tokens", checksum)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the rule for its URL or for an alias."""
    rules = create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(read_table(spark, data_dir, "pages"), rules)
