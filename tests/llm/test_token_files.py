"""Round-trip tests for bit packing, the token file format and multi-file output."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm.shards import read_manifest
from loadbay.llm.tokens.counts import compiled, count_tokens_per_text
from loadbay.llm.tokens.encoding import Encoder, encoder_for
from loadbay.llm.tokens.files import read_token_files, write_token_files
from loadbay.llm.tokens.packing import (
    PackedReader,
    PackedWriter,
    min_bit_width,
    pack,
    unpack,
)
from tests.compare import assert_rows, sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    tokenizer_definition,
)
from tests.llm.test_token_counts import TEXTS

TOKEN_SEQUENCES = [[5, 0, 8191], [], list(range(100)), [7] * 7, [1]]


def build_packed_file():
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, width=13, block_ids=10)
    for doc_ids, token_ids in [
        ([1, None], TOKEN_SEQUENCES[:2]),
        ([3, 3, -9], TOKEN_SEQUENCES[2:]),
    ]:
        writer.append(pa.array(doc_ids), pa.array(token_ids))
    writer.finish()
    return sink.getvalue().to_pybytes()


def test_bit_width_is_minimal_and_pack_rejects_oversized_ids():
    assert [
        min_bit_width(vocab_size) for vocab_size in (1, 2, 3, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 16, 16, 17]
    assert pack(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("width", range(1, 33))
def test_unpacks_any_range_at_any_bit_width(width):
    token_ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 99), [2**width - 1, 0]
    )
    packed = pack(token_ids, width)
    assert len(packed) == (101 * width + 7) // 8
    for start, end in [(0, 101), (3, 4), (50, 50), (93, 101)]:
        assert (
            unpack(packed, width, start, end).tolist() == token_ids[start:end].tolist()
        )


def test_reader_supports_random_access_by_document_and_token_range():
    reader = PackedReader(pa.BufferReader(build_packed_file()))
    all_token_ids = sum(TOKEN_SEQUENCES, [])
    assert reader.doc_ids.to_pylist() == [1, None, 3, 3, -9]
    assert [
        reader.document(doc_index).tolist() for doc_index in range(5)
    ] == TOKEN_SEQUENCES
    for start in range(len(all_token_ids) + 1):
        end = min(start + 23, len(all_token_ids))
        assert reader.ids(start, end).tolist() == all_token_ids[start:end]
    with pytest.raises(IndexError):
        reader.ids(0, len(all_token_ids) + 1)


def test_corruption_is_detected_and_isolated_to_its_block():
    # The corruption is injected deliberately for this test.
    content = build_packed_file()
    reader = PackedReader(pa.BufferReader(b"\xff" + content[1:]))
    assert reader.document(3).tolist() == TOKEN_SEQUENCES[3]
    with pytest.raises(ValueError, match="damaged"):
        reader.document(0)
    with pytest.raises(ValueError, match="not a complete"):
        PackedReader(pa.BufferReader(content[:-1]))


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = encoder_for(tokenizer_definition()).encode(pa.array(texts), end_id=9)
    assert encoded.to_pylist() == [[*reference_token_ids(text), 9] for text in texts]


def test_encoding_and_counts_match_reference_with_whitespace_merges():
    definition = json.loads(tokenizer_definition())
    definition["model"]["vocab"]["ĠĠ"] = len(definition["model"]["vocab"])
    definition["model"]["merges"].append(["Ġ", "Ġ"])
    definition, texts = json.dumps(definition), [
        "a  ",
        "b   c",
        "d  <|endoftext|>  ",
        " <b>",
    ]
    expected = [
        encoding.ids for encoding in map(Tokenizer.from_str(definition).encode, texts)
    ]
    assert Encoder(definition).encode(pa.array(texts), 0).to_pylist() == [
        token_ids + [0] for token_ids in expected
    ]
    assert count_tokens_per_text(compiled(definition), pa.array(texts)).to_pylist() == [
        *map(len, expected)
    ]


@pytest.mark.parametrize("limit", [{"max_bytes": 100}, {"slot_bits": 2}])
def test_encoder_cache_eviction_does_not_change_token_ids(limit):
    encoder = Encoder(tokenizer_definition(), **limit)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert encoder.encode(pa.array([text]), 0).to_pylist() == [
            [*reference_token_ids(text), 0]
        ]


def test_edge_case_rows_round_trip_sorted_by_doc_id_with_nulls_last(spark, tmp_path):
    folder = str(tmp_path / "token files")
    write_token_files(documents(spark, EDGE_CASE_ROWS), folder)
    actual = collect_sorted_rows(
        read_token_files(spark, folder, with_ids=True)["start", "doc_id", "ids"]
    )
    expected = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[1:] for row in actual) == sort_rows(expected)
    doc_ids = [doc_id for _, doc_id, _ in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [start + len(token_ids) for start, _, token_ids in actual[:-1]] == [
        row[0] for row in actual[1:]
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, EDGE_CASE_ROWS), folder)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_offsets_are_contiguous_and_skewed_doc_id_spans_multiple_files(spark, tmp_path):
    rows = [(n, generate_text(n, 10)) if n % 2 else (50, "again") for n in range(300)]
    write_token_files(
        documents(spark, rows).repartition(6), folder := str(tmp_path / "tokens")
    )
    assert_rows(
        read_token_files(spark, folder), brute_force.packed_listing(sorted(rows))
    )
    assert (
        read_manifest(spark, folder)
        .where("50 BETWEEN first_doc_id AND last_doc_id")
        .count()
        > 2
    )


def test_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    rows = [(doc_id, "to be " * 400_000) for doc_id in range(3)]
    write_token_files(
        documents(spark, rows), folder := str(tmp_path / "tokens"), file_ids=1000
    )
    assert read_manifest(spark, folder).count() == 3
    assert_rows(
        read_token_files(spark, folder).select("start"),
        [(n * 800_002,) for n in range(3)],
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), folder := str(tmp_path / "tokens"))
    assert_rows(read_token_files(spark, folder), [])
