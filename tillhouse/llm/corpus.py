"""Table, tokenizer and sequence packing helpers shared by the built-in queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.packing import tokenize_and_split, pack

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
SEQUENCE_END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    return os.path.join(folder, TOKENIZER)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk documents, and return each chunk's position in production-length sequences."""
    chunks = tokenize_and_split(
        docs, tokenizer_file(tokenizer_dir), SEQUENCE_END_ID, SEQUENCE_LENGTH
    )
    return pack(chunks, SEQUENCE_LENGTH)
