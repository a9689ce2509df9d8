"""Binary shards of training token ids, encoded so that frequent tokens take a single byte.

Token ids are mapped to their corpus-wide frequency rank, and the ranks are encoded with Stream VByte.
All integers in a shard are little-endian::

    header  "TOKVB001", u32 rank table size, u32 token id for each rank
    blocks  u32 document count, u32 data size in bytes,
            then for each document: i64 id, u8 id null flag, u32 token count,
            then the control bytes and data bytes for the block's tokens
"""

import os
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, xxhash64
from tokenizers import Tokenizer

from paytide.llm.shared_files import (
    create_file,
    new_folder,
    read_exactly,
    read_fields,
    read_files,
    write_manifest,
)
from paytide.llm.staging import settle, with_exclusive_prefix_sum
from paytide.llm.stream_vbyte import control_byte_count, decode, encode
from paytide.llm.text import (
    to_list_array,
    sizes_to_offsets,
    pack_arrays,
    iter_text_chunks,
    to_utf8_bytes,
)
from paytide.llm.tokenizing import Encoder, default_tokenizer_path

MAGIC = b"TOKVB001"

_FILE_HEADER_FORMAT = "<8sI"
_BLOCK_HEADER_FORMAT = "<II"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    order: Sequence[str | Column] = ("doc_id",),
    shard_tokens: int = 2**23,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and write the ids to a new folder sorted by ``order``.

    Each shard holds about ``shard_tokens`` tokens, and shard file names follow the sort order. Returns
    the manifest: ``file``, ``n_documents``, ``n_tokens``, ``n_bytes`` and ``start`` (the token count of
    all preceding shards). With ``special_as_text``, special token strings are tokenized as plain text.

    Null or empty text yields only ``end_id``. Nulls sort first. Duplicate rows are kept, and ties in
    ``order`` are broken by a hash of the text. Empty input produces no shards.
    """
    spark = documents.sparkSession
    output_dir = new_folder(spark, folder)
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    id_count = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    dtype = "<u2" if id_count <= 2**16 else "<u4"

    sort_key = F.struct(*order, xxhash64("text").alias("text_hash"))
    text = to_utf8_bytes(make_valid_utf8("text"))
    keyed = documents.select(
        sort_key.alias("place"), col("doc_id").cast("long"), text.alias("ids")
    )
    shared = spark.sparkContext.broadcast({"definition": tokenizer_json})
    tokenize = partial(
        _tokenize,
        shared=shared,
        special_as_text=special_as_text,
        end_id=end_id,
        dtype=dtype,
    )
    encoded = settle(keyed.mapInArrow(tokenize, keyed.schema))

    partial_counts = encoded.select("ids").mapInArrow(
        partial(_count_ids, id_count=id_count, dtype=dtype), "id long, n long"
    )
    counts = sorted(
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).collect(),
        key=lambda row: (-row.n, row.id),
    )
    by_rank = np.array([row.id for row in counts], "<u4")

    shards = encoded.repartitionByRange(
        sum(row.n for row in counts) // shard_tokens + 1, "place"
    )
    shards = shards.sortWithinPartitions("place").select("doc_id", "ids")
    write = partial(
        _write_shard, folder=output_dir, by_rank=by_rank, id_count=id_count, dtype=dtype
    )
    files = settle(
        shards.mapInArrow(
            write, "file string, n_documents long, n_tokens long, n_bytes long"
        )
    )
    return write_manifest(
        with_exclusive_prefix_sum(files, "start", col("n_tokens"), ["file"]), output_dir
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a folder of token shards as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or packed little-endian 32-bit integers if ``as_bytes`` is set. The read fails
    on a truncated shard.
    """
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return read_files(spark, folder, partial(_read_shard, as_bytes=as_bytes), schema)


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    special_as_text: bool,
    end_id: int,
    dtype: str,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core. Workers reuse
    # broadcast values across tasks, so the encoder is cached in the broadcast value.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"], special_as_text)
    for keys, texts in iter_text_chunks(batches):
        ids, sizes = shared.value["encoder"].encode(texts)
        yield keys.append_column(
            "ids",
            pack_arrays(
                np.insert(ids, np.cumsum(sizes), end_id).astype(dtype), sizes + 1
            ),
        )


def _count_ids(
    batches: Iterator[pa.RecordBatch], id_count: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(id_count, np.int64)
    for _, packed_ids in iter_text_chunks(batches):
        counts += np.bincount(
            np.frombuffer(b"".join(packed_ids), dtype), minlength=id_count
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    by_rank: np.ndarray,
    id_count: int,
    dtype: str,
) -> Iterator[pa.RecordBatch]:
    chunks = iter_text_chunks(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    id_to_rank = np.zeros(id_count, np.uint32)
    id_to_rank[by_rank] = np.arange(len(by_rank))
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.bin"
    n_documents = 0
    n_tokens = 0
    with create_file(folder, file_name) as stream:
        n_bytes = stream.write(
            struct.pack(_FILE_HEADER_FORMAT, MAGIC, len(by_rank)) + by_rank.tobytes()
        )
        for keys, packed_ids in chain([first_chunk], chunks):
            doc_index = np.empty(len(packed_ids), _DOCUMENT_DTYPE)
            doc_index["doc_id"], doc_index["is_null"] = (
                keys["doc_id"].fill_null(0),
                keys["doc_id"].is_null(),
            )
            doc_index["n_tokens"] = (
                np.array([len(ids) for ids in packed_ids]) // np.dtype(dtype).itemsize
            )
            ranks = id_to_rank.take(np.frombuffer(b"".join(packed_ids), dtype))
            control, data = encode(ranks)
            n_bytes += stream.write(
                struct.pack(_BLOCK_HEADER_FORMAT, len(doc_index), len(data))
                + doc_index.tobytes()
                + control
                + data
            )
            n_documents, n_tokens = n_documents + len(doc_index), n_tokens + len(ranks)
    yield pa.record_batch(
        {
            "file": [file_name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
            "n_bytes": [n_bytes],
        }
    )


def _read_shard(
    stream: pa.NativeFile, entry: dict, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    magic, n_ranks = read_fields(stream, _FILE_HEADER_FORMAT)
    if magic != MAGIC:
        raise ValueError(f"{entry['file']} is not a token shard")
    by_rank = np.frombuffer(read_exactly(stream, 4 * n_ranks), "<i4")
    start = entry["start"]
    while start < entry["start"] + entry["n_tokens"]:
        n_documents, n_data_bytes = read_fields(stream, _BLOCK_HEADER_FORMAT)
        doc_index = np.frombuffer(
            read_exactly(stream, n_documents * _DOCUMENT_DTYPE.itemsize),
            _DOCUMENT_DTYPE,
        )
        sizes = doc_index["n_tokens"].astype(np.int64)
        n_tokens = int(sizes.sum())
        control = read_exactly(stream, control_byte_count(n_tokens))
        data = read_exactly(stream, n_data_bytes)
        ids = by_rank.take(decode(control, data, n_tokens))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_index["doc_id"].copy(), mask=doc_index["is_null"].copy()
                ),
                "start": start + sizes_to_offsets(sizes)[:-1],
                "n_tokens": sizes,
                "ids": (
                    pack_arrays(ids, sizes) if as_bytes else to_list_array(ids, sizes)
                ),
            }
        )
        start += n_tokens
