"""Positions on Hilbert curves."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """How far along the Hilbert curve each row of ``cells`` lies.

    Rows are points of a grid with ``2 ** bits`` cells a side; points that follow one
    another on the curve are neighbours.  Skilling's method: undo the rotations
    and reflections of the coordinates from the coarsest bit on, then read the Gray code.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(axes)):
            set_here = (axes[axis] >> bit & 1).astype(bool)
            swapped = np.where(set_here, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(set_here, low, swapped)
            axes[axis] ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    axes ^= flips
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
