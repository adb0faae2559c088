"""Read and write a corpus as a directory of bit-packed token files for training."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from loadbay.llm.arrays import slice_by_size
from loadbay.llm.shards import (
    create_shard,
    open_shard,
    read_manifest,
    read_shards,
    write_shards,
)
from loadbay.llm.tokens.encoding import Encoder, encoder_for
from loadbay.llm.tokens.packing import PackedReader, PackedWriter, min_bit_width
from loadbay.llm.tokens.vocabulary import broadcast_tokenizer
from loadbay.llm.workers import SLICE_BYTES, sanitize_text
from loadbay.operators.ordering import sort_into_slices

IDS_PER_FILE = 2**28

_IDS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(["n_docs", "n_tokens", "first_doc_id", "last_doc_id"], pa.int64())
)
_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)

EncodedBatches = Iterator[tuple[pa.Array, pa.ListArray]]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the IDs by ascending ``doc_id``.

    File names sort in the same order, and a new file is started once the current one reaches
    ``file_ids`` tokens. The manifest records each file's document range. Rows are not deduplicated,
    so a document upsampled by a data mix is stored once per occurrence. Null IDs sort last, ties
    are broken by a hash of the text, and a null or empty text is stored as just ``end_id``. Other
    columns are ignored, and empty input produces no token files.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)

    def write_partition(
        batches: Iterator[pa.RecordBatch], prefix: str
    ) -> Iterator[dict]:
        encoder = encoder_for(tokenizer_broadcast.value)
        bit_width = min_bit_width(max(encoder.vocabulary_size, end_id + 1))
        encoded_batches = _encode_batches(batches, encoder, end_id)
        for file_index, first_batch in enumerate(encoded_batches):
            path = f"{prefix}-{file_index:05d}.ids"
            yield _write_file(
                path, chain([first_batch], encoded_batches), bit_width, file_ids
            )

    hashed_df = docs_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("content")
    )
    sort_keys = [col("doc_id").asc_nulls_last(), "content"]
    sorted_df = sort_into_slices(hashed_df, sort_keys).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    write_shards(sorted_df, folder, write_partition, _MANIFEST_SCHEMA)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = False
) -> DataFrame:
    """Read a directory of token files into one row per stored document.

    ``start`` is the document's global token offset, ``n_tokens`` is its length including the end
    token, and ``ids_crc32`` is the CRC-32 of its token IDs as little-endian 32-bit integers.
    ``with_ids`` adds the ``ids`` column. A corrupt file raises an error.
    """
    schema = (
        _DOCUMENTS_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _DOCUMENTS_SCHEMA
    )

    def read_file(record: dict) -> Iterator[pa.RecordBatch]:
        with open_shard(record["file"]) as file:
            reader = PackedReader(file)
            for doc_slice, documents in reader.scan(_IDS_PER_BATCH):
                columns = {
                    "doc_id": reader.doc_ids[doc_slice],
                    "start": record["start"] + reader.bounds[doc_slice],
                    "n_tokens": [len(ids) for ids in documents],
                    "ids_crc32": [zlib.crc32(ids) for ids in documents],
                    "ids": documents,
                }
                yield pa.RecordBatch.from_pydict(columns, schema)

    # This unpartitioned window processes only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files_df = read_manifest(spark, folder).select("file", start_offset.alias("start"))
    return read_shards(files_df, read_file, schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> EncodedBatches:
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        for doc_slice in slice_by_size(text_sizes, SLICE_BYTES):
            yield batch["doc_id"][doc_slice], encoder.encode(
                batch["text"][doc_slice], end_id
            )


def _write_file(
    path: str, encoded_batches: EncodedBatches, bit_width: int, file_ids: int
) -> dict:
    """Write batches until the file reaches ``file_ids`` tokens, and return its manifest record."""
    with create_shard(path) as stream:
        writer = PackedWriter(stream, bit_width)
        for doc_ids, ids in encoded_batches:
            writer.append(doc_ids, ids)
            if writer.n_ids >= file_ids:
                break
        documents = writer.finish()
    non_null_ids = documents["doc_id"][documents["has_id"]]
    first_doc_id, last_doc_id = (
        np.take(non_null_ids, [0, -1]).tolist() if len(non_null_ids) else (None, None)
    )
    return {
        "file": path,
        "n_docs": len(documents),
        "n_tokens": writer.n_ids,
        "first_doc_id": first_doc_id,
        "last_doc_id": last_doc_id,
    }
