"""Write and read a corpus in parallel as bit-packed token files sorted by ``doc_id``.

Each task writes one uniquely named file. A manifest of the successful attempts is committed last,
so leftover output from retried and speculative tasks is never visible to readers. The folder must
be on a file system that ``pyarrow.fs`` supports: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.documents import doc_id, text, version
from tillhouse.llm.packed_file import PackedReader, PackedWriter
from tillhouse.llm.steps import prepare_workers
from tillhouse.llm.tokens import encode_batches, broadcast_tokenizer
from tillhouse.storage.files import Location

MANIFEST = "manifest.json"

_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenFile:
    """A manifest entry. ``start`` is the total number of tokens in all preceding files."""

    name: str
    start: int
    n_tokens: int


class TokenCorpus:
    """Reader for a tokenized corpus. Only ``documents`` needs Spark, so data loaders can use it."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        with self._files.open_input_stream(f"{self._folder}/{MANIFEST}") as manifest:
            self.files = [TokenFile(**entry) for entry in json.loads(manifest.read())]

    def __len__(self) -> int:
        return sum(file.n_tokens for file in self.files)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, clipped to the corpus bounds."""
        chunks = [np.empty(0, np.uint32)]
        for file in self.files:
            lo = max(start - file.start, 0)
            hi = min(end - file.start, file.n_tokens)
            if lo < hi:
                with self.open(file) as reader:
                    chunks.append(reader.ids(lo, hi))
        return np.concatenate(chunks)

    @contextmanager
    def open(self, file: TokenFile) -> Iterator[PackedReader]:
        """Open a reader for an entry in ``files``."""
        with self._files.open_input_file(f"{self._folder}/{file.name}") as stream:
            yield PackedReader(stream)

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
        prepare_workers(spark)
        file_indices = spark.range(
            0, len(self.files), numPartitions=max(len(self.files), 1)
        )
        read = partial(_read_files, corpus=spark.sparkContext.broadcast(self))
        return file_indices.mapInArrow(
            read, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> TokenCorpus:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Every row is written: null document ids sort
    first, and rows with the same id are ordered by a hash of their text. Raises
    ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    folder = Location(spark, folder).uri()
    manifest = Location(spark, f"{folder}/{MANIFEST}")
    if manifest.exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    bits = max(
        end_id, 1, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    ).bit_length()
    write = partial(
        _write_file, folder=folder, tokenizer=tokenizer, end_id=end_id, bits=bits
    )
    written_files = (
        docs.select(doc_id(), version(), F.make_valid_utf8(text()).alias("text"))
        # Order among duplicates is irrelevant, so ranges may split them by input partition.
        .withColumn("split", F.spark_partition_id())
        .repartitionByRange("doc_id", "version", "split")
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(write, "name string, n_tokens long")
    )
    entries, start = [], 0
    for name, n_tokens in sorted(written_files.collect()):
        entries.append(asdict(TokenFile(name, start, n_tokens)))
        start += n_tokens
    if not manifest.create_text(json.dumps(entries, indent=1)):
        raise FileExistsError(f"another job has written a corpus to {folder}")
    return TokenCorpus(folder)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the file system and path. Strip ``file:``, as Hadoop leaves local paths unescaped."""
    return FileSystem.from_uri(folder.removeprefix("file:"))


def _write_file(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast[str],
    end_id: int,
    bits: int,
) -> Iterator[pa.RecordBatch]:
    chunks = encode_batches(batches, tokenizer.value, end_id)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, folder = _resolve_filesystem(folder)
    fs.create_dir(folder)
    name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
    n_tokens = 0
    with fs.open_output_stream(f"{folder}/{name}") as stream:
        writer = PackedWriter(stream, bits)
        for doc_ids, token_ids, offsets in chain([first_chunk], chunks):
            writer.append(doc_ids, token_ids, offsets)
            n_tokens += len(token_ids)
        writer.finish()
    yield pa.record_batch({"name": [name], "n_tokens": [n_tokens]})


def _read_files(
    batches: Iterable[pa.RecordBatch], corpus: Broadcast[TokenCorpus]
) -> Iterator[pa.RecordBatch]:
    for file_index in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
        file = corpus.value.files[file_index]
        with corpus.value.open(file) as reader:
            split_points = (
                np.flatnonzero(np.diff(reader.bounds[:-1] // _IDS_PER_BATCH)) + 1
            )
            for start, end in pairwise([0, *split_points, len(reader.doc_ids)]):
                offsets = reader.bounds[start : end + 1]
                token_ids = reader.ids(offsets[0], offsets[-1]).astype(
                    "<u4", copy=False
                )
                byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": file.start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
                    }
                )
