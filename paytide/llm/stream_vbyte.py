"""Stream VByte codec: each integer takes one to four bytes, with lengths stored in separate control bytes.

A control byte holds ``length - 1`` for four integers, starting from its two least significant bits
(Lemire, Kurz and Rupp, 2018). The last group of four is zero-padded.
"""

import numpy as np

_BYTE_LENGTH_TABLE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# For each control byte, a mask of which of the 16 bytes of its four little-endian integers are stored.
_BYTE_MASK_TABLE = (np.arange(4) < _BYTE_LENGTH_TABLE[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    padded = np.zeros(control_byte_count(len(values)) * 4, "<u4")
    padded[: len(values)] = values
    length_codes = sum(
        (padded >= limit).view(np.uint8) for limit in (2**8, 2**16, 2**24)
    )
    control = (
        length_codes[::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes(),
        padded.view(np.uint8)[_stored_byte_indices(control)].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers, using a lookup table to find each data byte's output position."""
    padded = np.zeros(len(control) * 16, np.uint8)
    padded[_stored_byte_indices(np.frombuffer(control, np.uint8))] = np.frombuffer(
        data, np.uint8
    )
    return padded.view("<u4")[:count]


def control_byte_count(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return -(-count // 4)


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASK_TABLE.take(control, axis=0))
