"""Vectorised Hilbert curve encoding (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, given ``n_bits`` bits per coordinate.

    Cells with consecutive keys share a face, so a range of keys is a compact region.
    """
    axes = cells.T.astype(np.int64)
    for level in range(n_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask

    gray = np.zeros(len(cells), np.int64)
    for level in reversed(range(n_bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
