"""Document keys and helpers for joining per-document results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def version() -> Column:
    """Return a content hash that distinguishes texts with the same id or a null id.

    The hash is 64-bit because a 32-bit collision is likely at about 80,000 documents without an id.
    """
    return F.xxhash64(text()).alias("version")


def doc_key() -> Column:
    """Return a struct of id and version, which is never null and so is safe as a join key."""
    return F.struct(doc_id(), version()).alias("doc")


def with_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents with ``findings``, which must have at most one row per ``doc`` key.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    """
    return _join_findings(
        docs.select(doc_key(), F.struct("*").alias("row")), findings, how
    )


def texts_with_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join like ``with_findings``, keeping only ``doc`` and ``text`` from the document side."""
    return _join_findings(docs.select(doc_key(), text()), findings, how)


def _join_findings(keyed_docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Use a shuffle hash join, since findings grow with the corpus and cannot be broadcast. They are
    much smaller than the texts, so they form the build side and the texts stream without a sort.
    """
    return keyed_docs.join(findings.hint("shuffle_hash"), "doc", how)
