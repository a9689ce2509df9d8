"""Tests for token shards against a reference tokenizer applied to full texts."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from paytide.llm import queries, stream_vbyte, tokenizing
from paytide.llm.token_files import MAGIC, read_token_files, write_token_files
from paytide.llm.tokenizing import Encoder, default_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_shuffled_ids,
    prose,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000.,!)'|<é日😀\x007",
    "  ",
    "'s",
    "'ll",
    "the",
    "Re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def stream(rows: list[tuple], tokenizer: Tokenizer, end_id: int) -> list[tuple]:
    start, expected = 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return expected


def test_stream_vbyte_stores_lengths_in_control_bytes():
    control, data = stream_vbyte.encode(np.array([1, 2**8, 2**16, 2**24, 255]))
    assert (control, data.hex(" ")) == (
        b"\xe4\x00",
        "01 00 01 00 00 01 00 00 00 01 ff 00 00 00",
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(250, 260)))
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values)), len(values)
        ).tolist()
        == values
    )


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_encoder_cache_does_not_change_token_ids(monkeypatch, name, special_as_text):
    monkeypatch.setattr(tokenizing, "_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 500)
    path = Path(default_tokenizer_path()).with_name(name)
    reference = Tokenizer.from_file(str(path))
    encoder = Encoder(path.read_text(encoding="utf-8"), special_as_text)
    reference.encode_special_tokens = special_as_text

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, sizes = encoder.encode([text.encode() for text in texts])
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tokenizer, tmp_path):
    rows = sorted(
        assign_shuffled_ids(
            [
                *EDGE_CASE_TEXTS,
                prose(0, 100_000, 500),
                *(prose(n, 200) for n in range(40)),
            ]
        )
    )
    rows = [(None, "no id"), *rows, rows[-1]]
    output_dir = tmp_path / "token shards"
    end_id = 70_000
    manifest = write_token_files(
        table(spark, rows[::-1]), str(output_dir), end_id, shard_tokens=50_000
    ).collect()
    expected = stream(rows, tokenizer, end_id)
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    assert len(manifest) > 2
    assert all(
        (output_dir / entry.file).stat().st_size == entry.n_bytes for entry in manifest
    )
    counts = Counter(token for *_, ids in expected for token in ids)
    shard = (output_dir / manifest[0].file).read_bytes()
    assert shard.startswith(MAGIC)
    by_frequency = sorted(counts, key=lambda token: (-counts[token], token))
    assert np.frombuffer(shard, "<u4", len(counts), 12).tolist() == by_frequency


def test_existing_output_and_truncated_shard_raise_errors(spark, tmp_path):
    documents = table(spark, [(1, prose(1, 50))])
    [entry] = write_token_files(documents, str(tmp_path), 2).collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(tmp_path), 2)
    (tmp_path / entry.file).write_bytes((tmp_path / entry.file).read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path), 2).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_checksums(spark, sample_dir, tokenizer):
    expected = stream(
        sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text")),
        tokenizer,
        2,
    )
    checksums = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    ]
    assert_same_rows(queries.token_shards(spark, sample_dir), checksums)
