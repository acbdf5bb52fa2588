"""Test encoding, packing and token files, using the tokenizers library as the reference."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_documents, read_rows
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.packed_file import pack_ids, unpack_ids
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack,
)
from tillhouse.llm.queries import bit_packed_tokens, packed_sequences
from tillhouse.llm.token_files import TokenCorpus, write_token_files
from tillhouse.llm.tokens import Encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encode_documents(
    rows: list[tuple], end_id: int
) -> list[tuple[int | None, list[int]]]:
    encode = Tokenizer.from_file(tokenizer_file()).encode
    return [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4"))


def sequence_lengths(placements: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(placements, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = st.sampled_from(
        [*" \t\n\v\f\r\x01\x1c\x85\u00a0\u0301Σ'sİ1.", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, derandomize=True)
    @example([text or "" for _, text in edge_case_documents()])
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=4)).map("".join), min_size=1)
    )
    def assert_matches_reference(texts: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_packing_query_places_each_piece_once_with_low_padding_overhead(
    spark, corpus_dir
):
    expected = [
        (doc_id, start // 2048, start, len(piece_tokens), checksum(piece_tokens))
        for doc_id, ids in encode_documents(read_rows(corpus_dir), 0)
        for start in range(0, len(ids), 2048)
        for piece_tokens in [ids[start : start + 2048]]
    ]
    actual = packed_sequences(spark, corpus_dir).collect()
    assert_rows_equal([piece[:5] for piece in actual], expected)
    lengths = sequence_lengths(actual)
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= math.ceil(1.01 * sum(lengths) / 2048)


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bin_ids, offsets = pack_best_fit([5, 7, 3, 5, 10, 1], 10)
    assert (bin_ids.tolist(), offsets.tolist()) == (
        [0, 1, 1, 0, 4, 5],
        [0, 0, 7, 5, 0, 0],
    )


def test_pack_merges_underfilled_sequences_across_groups_regardless_of_partitioning(
    spark,
):
    rng = Random(12)
    rows = [(n, 0, 0, rng.randint(1, 12), 0) for n in range(600)] + [
        (None, 0, 0, 3, 0)
    ] * 300
    pieces_df = create_df(spark, PIECE_SCHEMA, rows)
    placements = pack(pieces_df, 500, group_size=10).collect()
    assert_rows_equal([piece[:5] for piece in placements], rows)
    lengths = sequence_lengths(placements)
    assert max(lengths) <= 500 and len(lengths) <= 1.3 * sum(lengths) / 500
    assert_rows_equal(pack(pieces_df.repartition(7), 500, group_size=10), placements)


def test_pack_terminates_on_unmergeable_pieces_and_rejects_oversized_pieces(spark):
    pieces_df = create_df(spark, PIECE_SCHEMA, [(n, 0, 0, 6, 0) for n in range(50)])
    assert sequence_lengths(pack(pieces_df, 10, group_size=5).collect()) == [6] * 50
    with pytest.raises(ValueError, match="does not fit"):
        pack(pieces_df, 5)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = tokenize_and_split(
        documents(spark, edge_case_documents()), tokenizer_file(), 0, 4096
    )
    placements_df = pack(pieces_df, 4096)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces_df, placements_df).collect()
    }
    for piece in (placements := placements_df.collect()):
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert checksum(ids) == piece.ids_crc32
    assert sorted(map(len, sequences.values())) == sorted(sequence_lengths(placements))


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips_at_every_width(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = (
            np.random.default_rng(bits).integers(0, 1 << bits, count).astype(np.uint32)
        )
        packed_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
        assert pack_ids(ids, bits) == packed_int.to_bytes(
            math.ceil(count * bits / 8), "little"
        )
        assert unpack_ids(pack_ids(ids, bits), bits, count).tolist() == ids.tolist()
    with pytest.raises(ValueError):
        pack_ids(np.array([1 << bits]), bits)


def test_token_query_reads_back_every_document_in_id_order(spark, corpus_dir):
    actual = sorted(
        bit_packed_tokens(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (n, len(ids), checksum(ids))
        for n, ids in encode_documents(read_rows(corpus_dir), 2)
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_token_files_support_random_access_and_detect_corruption(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = list(enumerate(text for _, text in edge_case_documents()))
    output_dir = tmp_path / "a corpus"
    write_token_files(documents(spark, rows), str(output_dir), tokenizer_file(), 2)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), tokenizer_file(), 2)
    # Simulate a partial file left behind by a failed task attempt.
    (output_dir / "tokens-00000000-abandoned.bin").write_bytes(b"half a file")

    corpus = TokenCorpus(str(output_dir))
    rng = Random(13)
    expected_ids = [
        token_id for _, ids in encode_documents(rows, 2) for token_id in ids
    ]
    assert len(corpus.files) > 1 and corpus.ids(0, len(corpus)).tolist() == expected_ids
    for start, end in (sorted(rng.sample(range(len(corpus)), 2)) for _ in range(30)):
        assert corpus.ids(start, end).tolist() == expected_ids[start:end]
    file_sizes = {
        output_dir / file.name: (output_dir / file.name).stat().st_size
        for file in corpus.files
    }
    assert sum(file_sizes.values()) < 2.01 * len(expected_ids)

    largest_file = max(file_sizes, key=file_sizes.get)
    largest_file.write_bytes(b"\xff\xff" + largest_file.read_bytes()[2:])
    with pytest.raises(ValueError, match="damaged"):
        corpus.ids(0, len(corpus))


def test_pack_places_all_pieces_when_duplicates_exceed_group_size(spark):
    pieces = [(None, 0, 0, 1, 7)] * 1001 + [(1, 0, 0, 3, 8)] * 100 + [(2, 0, 0, 5, 9)]
    placements = pack(
        create_df(spark, PIECE_SCHEMA, pieces), 16, group_size=100
    ).collect()
    assert_rows_equal([row[:5] for row in placements], pieces)
    assert max(sequence_lengths(placements)) == 16


def test_duplicate_rows_are_distributed_across_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(800, numPartitions=8).selectExpr(
        "least(id, 5) AS doc_id", "'a b' AS text"
    )
    corpus = write_token_files(docs_df, str(tmp_path / "tokens"), tokenizer_file(), 2)
    assert max(file.n_tokens for file in corpus.files) < len(corpus) / 3
    actual_df = corpus.documents(spark).select("doc_id", "start")
    assert_rows_equal(actual_df, [(min(n, 5), 3 * n) for n in range(800)])
