"""Exact convolutions of integer sequences by a number-theoretic transform."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PRIME = 3 * (1 << 30) + 1   # products fit 64 bits, and transforms may have up to 2^30 places
GENERATOR = 5
_P = np.uint64(PRIME)


@lru_cache(maxsize=64)
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P))
    return powers


def _forward(rows: np.ndarray) -> np.ndarray:
    """Transform every row, in place; the places come out in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        difference = (a + _P - b) % _P * _powers(half, False) % _P
        pairs[:, :, 0] = (a + b) % _P
        pairs[:, :, 1] = difference
        half //= 2
    return rows


def _backward(rows: np.ndarray) -> np.ndarray:
    """Undo ``_forward``, in place."""
    half, size = 1, rows.shape[1]
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0].copy(), pairs[:, :, 1] * _powers(half, True) % _P
        pairs[:, :, 0] = (a + b) % _P
        pairs[:, :, 1] = (a + _P - b) % _P
        half *= 2
    rows *= np.uint64(pow(size, -1, PRIME))
    rows %= _P
    return rows


def convolve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cyclic convolution modulo ``PRIME`` of each row of ``x`` with that of ``y``: unsigned, below it, a power of two long."""
    return _backward(_forward(x.copy()) * _forward(y.copy()) % _P)


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo ``PRIME``, of each block to its window at every shift.

    Blocks of length n, a power of two, meet windows of length 2n - 1 at n
    shifts. All values are unsigned and below ``PRIME``.
    """
    n = blocks.shape[1]
    x, y = np.zeros((2, len(blocks), 2 * n), np.uint64)
    x[:, :n], y[:, :-1] = blocks[:, ::-1], windows
    products = convolve(x, y)[:, n - 1:2 * n - 1]
    squares = np.zeros((len(blocks), 2 * n), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(axis=1, keepdims=True)
    return (own + squares[:, n:] - squares[:, :n] + np.uint64(2) * (_P - products)) % _P
