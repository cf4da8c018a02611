"""Places along a Hilbert curve, which keep points that are near each other mostly together."""

from __future__ import annotations

import numpy as np


def curve_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of every row of ``points`` (whole numbers under ``2 ** bits``), as signed 64-bit integers.

    Follows Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    ``bits`` times the number of columns may be 63 at most.
    """
    axes = [np.array(column, np.int64) for column in np.asarray(points).T]
    if bits * len(axes) > 63:
        raise ValueError("the place on the curve must fit into 63 bits")
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for k, axis in enumerate(axes):
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[k] = axis ^ swap
            axes[0] = axes[0] ^ np.where(turned, below, swap)
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    places = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            places = places << 1 | (axis ^ flips) >> bit & 1
    return places
