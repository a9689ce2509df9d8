"""Read and write web archives compressed with a Zstandard dictionary (``.warc.zst``).

Each file starts with a skippable frame containing the dictionary. Every WARC 1.1 record is then
compressed as a separate frame to allow random access, and the dictionary avoids repeating the
headers and markup common to all records.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, length, sha2, substring, when
from pyspark.sql.pandas.types import from_arrow_schema

from paytide.llm.shared_files import (
    create_file,
    new_folder,
    read_exactly,
    read_fields,
    read_files,
    write_manifest,
)
from paytide.llm.staging import settle
from paytide.llm.text import iter_text_chunks, to_utf8_bytes

DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = "<II"
_HEADER_TERMINATOR = b"\r\n\r\n"
_URI_SAFE_CHARACTERS = "!#$&'()*+,/:;=?@[]"
_PLACEHOLDER_URI = "about:blank"
# For long payloads, train the dictionary on only the head and tail, which hold the page's boilerplate.
_SAMPLE_END_BYTES = 4096
_READ_BYTES = 2**14
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "declared_digest": pa.string(),
        "declared_bytes": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives. The dictionary is trained on at most ``sample_records`` records."""

    min_revisit_bytes: int = 100
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 1000
    level: int = 3
    file_bytes: int = 2**30
    written_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_archives(
    pages: DataFrame, folder: str, options: ArchiveOptions | None = None
) -> DataFrame:
    """Write one record per page to a new folder and return the manifest: ``file``, ``n_records``, ``n_bytes``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response record, and the others as
    revisit records with no payload.

    Null HTML becomes an empty payload. A null URL or id round-trips as null; a page with a null id is
    always a response and is never referenced by a revisit. Duplicate rows are kept. Empty input
    produces no archive files.
    """
    options = options or ArchiveOptions()
    output_dir = new_folder(pages.sparkSession, folder)
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        sha2(to_utf8_bytes("html"), 256).alias("digest"),
        to_utf8_bytes("html").alias("payload"),
    )
    page_metadata = settle(
        payloads.select("page_id", "url", "digest", length("payload").alias("size"))
    )
    dictionary = _train_dictionary(payloads, page_metadata, options)

    # Include page_id in the join key so that a heavily duplicated payload does not skew one partition.
    records = payloads.join(
        _find_revisits(page_metadata, options), ["page_id", "digest"], "left"
    )
    records = records.select("page_id", "url", "digest", "original", "payload")
    write = partial(
        _write_files, folder=output_dir, dictionary=dictionary, options=options
    )
    return write_manifest(
        records.mapInArrow(write, "file string, n_records long, n_bytes long"),
        output_dir,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records from a folder written by ``write_archives``. The read fails on a corrupt file.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the original's page id),
    ``declared_digest`` and ``declared_bytes`` (header values describing the full payload),
    ``payload`` (null for a revisit), and the ``file`` and ``offset`` of the record's frame.
    """
    return read_files(
        spark, folder, _read_file, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``read_archives`` output, resolving revisit payloads."""
    responses = records.where("record_type = 'response'")
    originals = responses.select("declared_digest", "payload").dropDuplicates(
        ["declared_digest"]
    )
    revisits = (
        records.where("record_type = 'revisit'")
        .drop("payload")
        .join(originals, "declared_digest", "left")
    )
    return responses.unionByName(revisits).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _find_revisits(page_metadata: DataFrame, options: ArchiveOptions) -> DataFrame:
    """Return pages that duplicate the payload of a page with a smaller id, with that page as ``original``."""
    eligible = page_metadata.where(
        (col("size") >= options.min_revisit_bytes) & col("page_id").isNotNull()
    )
    original = F.min(F.struct("page_id", "url")).alias("original")
    digest_groups = eligible.groupBy("digest").agg(original, F.count("*").alias("n"))
    duplicates = eligible.join(settle(digest_groups.where("n > 1")), "digest").where(
        "page_id > original.page_id"
    )
    return settle(duplicates.select("page_id", "digest", "original").distinct())


def _train_dictionary(
    payloads: DataFrame, page_metadata: DataFrame, options: ArchiveOptions
) -> bytes:
    """Train a Zstandard dictionary on the records of the distinct payloads with the lowest digests."""
    sample_ids = (
        page_metadata.groupBy("digest")
        .agg(F.min("page_id").alias("chosen_id"))
        .orderBy("digest")
    )
    sample_ids = sample_ids.limit(options.sample_records).select("chosen_id")
    payload = col("payload")
    slice_bytes = _SAMPLE_END_BYTES
    head_and_tail = concat(
        substring(payload, 1, slice_bytes),
        substring(payload, -slice_bytes, slice_bytes),
    )
    sample = payloads.join(
        broadcast(sample_ids), col("page_id").eqNullSafe(col("chosen_id")), "left_semi"
    )
    sample = sample.withColumn(
        "payload",
        when(length(payload) > 2 * slice_bytes, head_and_tail).otherwise(payload),
    )
    rows = (
        sample.orderBy("digest", "page_id", "url", "payload")
        .limit(options.sample_records)
        .collect()
    )
    records = [
        _format_record(row.asDict(), bytes(row.payload), options) for row in rows
    ]
    if not records:
        return b""
    # Training fails with too few samples, so repeat the records of a very small archive.
    records *= -(-16 // len(records))
    return zstandard.train_dictionary(
        options.dictionary_bytes, records, k=1024, d=8, level=options.level
    ).as_bytes()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    options: ArchiveOptions,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's pages, rolling over to a new file on reaching ``options.file_bytes``."""
    compressor = zstandard.ZstdCompressor(
        options.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = (
        compressor.compress(_format_record(page, payload, options))
        for pages, payloads in iter_text_chunks(batches)
        for page, payload in zip(pages.to_pylist(), payloads)
    )
    compressed_dict = zstandard.compress(dictionary)
    for file_index, first_frame in zip(count(), frames):
        file_name = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.zst"
        )
        with create_file(folder, file_name) as stream:
            n_records, n_bytes = 0, stream.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
                + compressed_dict
            )
            for frame in chain([first_frame], frames):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(frame)
                if n_bytes >= options.file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _format_record(page: dict, payload: bytes, options: ArchiveOptions) -> bytes:
    """Serialize a page as a WARC record.

    Custom ``Page-`` headers preserve the page id, and the original URL when it is not a valid URI.
    """
    original = page.get("original")
    target_uri = _target_uri(page["url"])
    date = (
        options.written_at.astimezone(UTC)
        .isoformat(timespec="seconds")
        .replace("+00:00", "Z")
    )
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["url"] is not None and (
        target_uri != page["url"] or target_uri == _PLACEHOLDER_URI
    ):
        fields["Page-URL"] = quote(page["url"], _URI_SAFE_CHARACTERS)
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"], date)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
        fields["Page-Refers-To"] = original["page_id"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return _HEADER_TERMINATOR.join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""]
    )


def _target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URI, _URI_SAFE_CHARACTERS + "%")


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_file(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes, n_records = [], 0, 0
    for offset, record in _iter_frames(stream):
        records.append(
            _parse_record(record) | {"file": entry["file"], "offset": offset}
        )
        buffered_bytes = buffered_bytes + len(record)
        n_records = n_records + 1
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    if n_records != entry["n_records"]:
        raise EOFError(
            f"{entry['file']} holds {n_records} of {entry['n_records']} records"
        )
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_frames(stream: pa.NativeFile) -> Iterable[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each complete frame after the dictionary frame."""
    magic, dict_size = read_fields(stream, _FRAME_HEADER)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(read_exactly(stream, dict_size))
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    offset = position = struct.calcsize(_FRAME_HEADER) + dict_size
    frame_decoder = decompressor.decompressobj()
    chunks = []
    unused_data = b""
    while data := unused_data or stream.read(_READ_BYTES):
        chunks.append(frame_decoder.decompress(data))
        unused_data = frame_decoder.unused_data
        position += len(data) - len(unused_data)
        if frame_decoder.eof:
            yield offset, b"".join(chunks)
            frame_decoder = decompressor.decompressobj()
            chunks = []
            offset = position


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_HEADER_TERMINATOR)
    fields = _parse_header_fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _HEADER_TERMINATOR
    )
    target_uri = (
        None
        if fields["WARC-Target-URI"] == _PLACEHOLDER_URI
        else fields["WARC-Target-URI"]
    )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": unquote(fields["Page-URL"]) if "Page-URL" in fields else target_uri,
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields["Page-Refers-To"]) if "Page-Refers-To" in fields else None
        ),
        "declared_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "declared_bytes": int(_parse_header_fields(http_header)["Content-Length"]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
