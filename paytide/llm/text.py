"""Vectorised word tokenisation and hashing over chunks of texts inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lookup tables for ``bytes.translate`` that map word bytes to 1 and separators to 0.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 bytes that do not start a code point.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

CHUNK_BYTES = 2**19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32
_VARINT_LIMITS = 128 ** np.arange(1, 9)


class WordBatch:
    """The words of a batch of texts, stored in flat arrays. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self,
        texts: Sequence[bytes],
        word_byte_table: bytes = NON_WHITESPACE_TABLE,
        lower: bool = False,
    ):
        joined = b"\n".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.begins = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(
            self.begins, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.begins))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        return hash_slices(self.data, self.begins, self.lengths)


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices to 64 bits, reading eight bytes at a time. ``data`` needs eight bytes of padding after the last."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks ^ lengths.astype(np.uint64) * _HASH_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining_bytes > 8]
    for index, start, length in zip(pending, starts[pending], lengths[pending]):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Hash sequences by combining the hash of each prefix with the hash of the next element."""
    return mix64(prefix_hashes * _HASH_MULTIPLIER + next_hashes)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive hashes, indexed by its start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment between consecutive ``offsets``, which must span all values. Empty segments return 0."""
    result = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype.kind in "bi" else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack a flat numeric array into binary values of ``sizes`` elements each, which Spark moves as opaque bytes."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_arrays`` into the original values and sizes."""
    packed = pa.concat_arrays(
        packed.chunks if isinstance(packed, pa.ChunkedArray) else [packed]
    )
    sizes = pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(packed.buffers()[2], dtype, sizes.sum()), sizes


def encode_varints(counts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Like ``pack_arrays``, but encode 64-bit counts as LEB128 varints, so a count below 128 takes one byte."""
    offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_LIMITS, counts, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(counts):
        pending = np.flatnonzero(counts >= 128)
        data[positions] = counts.astype(np.uint8)
        data[positions[pending]] |= 128
        counts = counts[pending] >> 7
        positions = positions[pending] + 1
    return pack_arrays(data, np.diff(offsets[sizes_to_offsets(sizes)]))


def decode_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a flat array of counts."""
    data, _ = unpack_arrays(packed, "u1")
    last_byte_positions = np.flatnonzero(data < 128)
    counts = data[last_byte_positions].astype(np.int64)
    positions = last_byte_positions - 1
    pending = np.flatnonzero(data[positions] >= 128)
    while len(pending):
        counts[pending] = (counts[pending] << 7) | (data[positions[pending]] & 127)
        positions[pending] -= 1
        pending = pending[data[positions[pending]] >= 128]
    return counts


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches whose last column is binary text into chunks of about ``chunk_bytes``. Texts are never split.

    Yields each chunk's other columns and its texts. Intermediate arrays then scale with the chunk
    size rather than the batch size, and fit in the CPU cache.
    """
    for batch in batches:
        text_col_index = batch.num_columns - 1
        texts = batch.column(text_col_index)
        other_columns = batch.remove_column(text_col_index)
        chunk_ids = (
            sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[1:] // chunk_bytes
        )
        boundaries = [*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield other_columns[start:end], texts[start:end].to_pylist()


def map_text_chunks(
    frame: DataFrame,
    func: Callable[[list[bytes]], Mapping[str, object]],
    result_schema: str,
    keep: Sequence[str | Column] = ("doc_id",),
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns plus the columns that ``func`` computes from its full text.

    ``func`` takes a chunk of UTF-8 texts and returns a mapping from each column name in the DDL
    string ``result_schema`` to one value per text.
    """
    output_schema = StructType(
        [*frame.select(*keep).schema, *StructType.fromDDL(result_schema)]
    )
    result_fields = list(to_arrow_schema(StructType.fromDDL(result_schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_chunks(batches, chunk_bytes):
            results = func(texts)
            arrays = [
                pa.array(results[field.name], field.type) for field in result_fields
            ]
            yield pa.record_batch(
                [*passthrough.columns, *arrays], names=output_schema.names
            )

    return frame.select(*keep, to_utf8_bytes(text).alias("text_bytes")).mapInArrow(
        process_partition, output_schema
    )
