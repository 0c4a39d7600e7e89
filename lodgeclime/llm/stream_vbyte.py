"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, at two bits per value and four values per control byte.
Decoding is branchless: lookup tables map each control byte to its values' offsets and lengths.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, which of the 16 bytes of its four little-endian values are stored.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_DATA_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes and data bytes of the numbers, padded with zeros to a multiple of four."""
    quads = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4)).reshape(
        -1, 4
    )
    extra_bytes = sum((quads >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, i] << 2 * i for i in range(4))
    return control, quads.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values."""
    sizes = _DATA_BYTES.take(control)
    if sizes.sum() != len(data):
        raise ValueError("the control bytes don't describe this many data bytes")
    starts = _STARTS.take(control, axis=0)
    starts += (np.cumsum(sizes) - sizes)[:, None]
    uint32_at_offset = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=1)
    return (uint32_at_offset.take(starts) & _MASKS.take(control, axis=0)).ravel()[
        :count
    ]
