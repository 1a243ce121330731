"""Hilbert curve indices in any number of dimensions, using Skilling's transpose algorithm."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> list[bytes]:
    """Return a byte key per row that sorts in Hilbert order. Coordinates must be below ``2 ** bits`` (at most 256)."""
    axes = np.array(coordinates.T, np.uint8, order="C")
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            is_bit_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    return [
        key.tobytes()
        for key in np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    ]
