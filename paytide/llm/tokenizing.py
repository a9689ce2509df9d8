"""Tokenize text with the ``tokenizers`` library, caching token ids to avoid re-encoding common words."""

import json
import os
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paytide.llm.text import hash_slices, sizes_to_offsets, concat_ranges

# The concatenated token ids of a batch of texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_SLOTS = 2**22
_POOL_IDS = 2**23
_PIECES_PER_CALL = 300

_LETTER = 1
_PUNCTUATION = 2
_SPACE = 4
_WORD_START = 8
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Caching encoder whose output matches the library's for whole texts with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across the space before a word, or across a letter followed by
    punctuation. Texts are split into pieces at those boundaries, and the ids of recent pieces are
    cached in a fixed-size hash table. For any other kind of tokenizer, each text is a single piece.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._classes = _build_byte_class_table(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._spans = np.zeros((_SLOTS, 2), np.int32)
        self._pool = np.empty(_POOL_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: list[bytes]) -> EncodedBatch:
        """Encode a batch of texts, which must be valid UTF-8."""
        data = b"".join([*texts, bytes(8)])
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_split, is_word_start = _find_split_points(data, self._classes)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        keys = hash_slices(data, splits[:-1], np.diff(splits))
        slots = keys.view(np.int64) & _SLOTS - 1

        if self._used > _POOL_IDS:
            self._keys[:], self._used = 0, 0
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_spans = np.empty((len(unique_misses), 2), np.int64)
        can_concat = is_word_start[splits[unique_misses]] & (
            np.diff(splits)[unique_misses] > 1
        )
        for mask, encode_pieces in (
            (can_concat, self._encode_as_one),
            (~can_concat, self._encode_apart),
        ):
            bounds = zip(
                splits[unique_misses[mask]].tolist(),
                splits[unique_misses[mask] + 1].tolist(),
            )
            new_spans[mask] = self._remember(
                [data[start:end] for start, end in bounds], encode_pieces
            )
        spans[misses] = new_spans[inverse]
        self._keys[slots[unique_misses]], self._spans[slots[unique_misses]] = (
            keys[unique_misses],
            new_spans,
        )

        ids = self._pool[concat_ranges(spans[:, 0], spans[:, 1])]
        return ids, np.diff(
            sizes_to_offsets(spans[:, 1])[np.searchsorted(splits, text_offsets)]
        )

    def _remember(
        self, pieces: list[bytes], encode_pieces: Callable[[list[bytes]], EncodedBatch]
    ) -> np.ndarray:
        """Encode the pieces, append their ids to the pool, and return each piece's (offset, length) span."""
        sizes = np.zeros(len(pieces), np.int64)
        base_offset = self._used
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            ids, sizes[start : start + _PIECES_PER_CALL] = encode_pieces(
                pieces[start : start + _PIECES_PER_CALL]
            )
            pool_end = self._used + len(ids)
            if pool_end > len(self._pool):
                self._pool = np.resize(self._pool, 2 * pool_end)
            self._pool[self._used : pool_end], self._used = ids, pool_end
        return np.stack([base_offset + sizes_to_offsets(sizes)[:-1], sizes], axis=1)

    def _encode_apart(self, pieces: list[bytes]) -> EncodedBatch:
        texts = list(map(bytes.decode, pieces))
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, int), np.bincount(
            np.array(encoded.word_ids, int), minlength=len(pieces)
        )

    def _encode_as_one(self, pieces: list[bytes]) -> EncodedBatch:
        """Encode the pieces as one concatenated string.

        Twice as fast as ``_encode_apart``, but only valid for pieces that cannot merge with preceding text.
        """
        [encoded] = self._tokenizer.encode_batch_fast(
            [b"".join(pieces).decode()], add_special_tokens=False
        )
        ids = np.array(encoded.ids)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, pieces))),
        )
        return ids, np.diff(token_offsets)


def _find_split_points(
    data: bytes, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-byte masks: all split points, and those that are valid regardless of the preceding text."""
    flags = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_word_start = np.append(
        (flags[:-1] == _SPACE) & (flags[1:] >= _WORD_START), False
    )
    is_punct_after_letter = np.append(
        False, (flags[:-1] & _LETTER > 0) & (flags[1:] & _PUNCTUATION > 0)
    )
    return is_word_start | is_punct_after_letter, is_word_start


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each byte-level token, indexed by token id."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _build_byte_class_table(settings: dict) -> bytes:
    """Build the byte class lookup table for ``_find_split_points``.

    If splitting is unsafe for this tokenizer, the table is all zeros, which disables splitting.
    """
    added_tokens = [token["content"].encode() for token in settings["added_tokens"]]
    ambiguous_bytes = _WHITESPACE_LEAD_BYTES + bytes(token[0] for token in added_tokens)
    byte_classes = bytes(
        _LETTER * bytes([byte]).isalpha()
        + _PUNCTUATION * (byte in b".,;:!?)\n")
        + _SPACE * (byte == ord(" "))
        + _WORD_START * (byte > ord(" ") and byte not in ambiguous_bytes)
        for byte in range(256)
    )
    pre_tokenizer = settings["pre_tokenizer"] or {}
    context_rules = ("lstrip", "rstrip", "single_word")
    is_safe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or settings["normalizer"])
        and all(byte in settings["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token[rule] for token in settings["added_tokens"] for rule in context_rules
        )
        and not any(
            _find_split_points(token, byte_classes)[0].any() for token in added_tokens
        )
    )
    return byte_classes if is_safe else bytes(256)
