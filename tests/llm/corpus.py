"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_df

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "doc row root node line lines position version hash fingerprint counts origin fit kept "
    "distance matches spans hits term group length piece start count order range first"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int = 1) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return rows with nulls, empty and very long texts, unusual characters and duplicates.

    The duplicates include both identical rows and different texts that share an ID.
    """
    rng = Random(0)
    duplicate_row = (-7, random_text(rng, 60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\r\v\f "),
        (-4, "One"),
        (
            -5,
            "ÉCOLE école ΟΔΟΣ İstanbul e\u0301 😀 a\u00a0b\u2028c\x1fd\x85e \x00 \x01 \ufeffit's",
        ),
        (-6, random_text(rng, 30_000)),
        duplicate_row,
        duplicate_row,
        (-7, random_text(rng, 50)),
        (None, random_text(rng, 40)),
        (None, None),
        (-8, "x" * 100_000),
        (2**63 - 1, "\n\n--\n" + random_text(rng, 12) + "\r\n<|endoftext|>\n"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame, adding ``lang``, ``source`` and ``CLASHING_COLUMNS``."""
    extra_cols = {name: F.lit(name) for name in ["lang", "source", *CLASHING_COLUMNS]}
    return (
        create_df(spark, "doc_id long, text string", rows)
        .withColumns(extra_cols)
        .repartition(3)
    )


def write_documents(
    folder: Path, rows: Iterable[Document], benchmark: Iterable[str] = ()
) -> str:
    """Write the documents and benchmark items to ``folder`` as Parquet and return its path."""
    rows, items = list(rows), list(benchmark)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(["en"] * len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    ids = pa.array(range(len(items)), pa.int64())
    texts = pa.array(items, pa.string())
    pq.write_table(
        pa.table({"item_id": ids, "text": texts}), folder / "benchmark.parquet"
    )
    return str(folder)


def read_rows(data_dir: str, table: str = "documents", *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[*columns] or ["doc_id", "text"]
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
