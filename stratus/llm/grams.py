"""Hashed byte n-gram counts of texts."""

from __future__ import annotations

import numpy as np

_SPREAD = np.uint32(2654435761)


def gram_counts(data: np.ndarray, bounds: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """A row per text with the counts of its n-grams of all ``sizes``, hashed into 2**bits columns."""
    out = np.zeros((len(bounds) - 1, 1 << bits), np.float32)
    code = np.zeros(len(data), np.uint32)
    for size in range(1, max(sizes) + 1):
        code = code[: len(data) - size + 1] * np.uint32(257) + data[size - 1 :]
        if size not in sizes:
            continue
        cell = (code * _SPREAD + np.uint32(size * 0x9E3779B9 & 0xFFFFFFFF)) >> np.uint32(32 - bits)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if b - a >= size:
                out[i] += np.bincount(cell[a : b - size + 1], minlength=1 << bits)
    return out


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-12)
