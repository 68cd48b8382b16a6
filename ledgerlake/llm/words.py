"""Words and word windows of a text column as numpy arrays.

Hashing works on the bytes of a whole Arrow batch, so no Python step runs per
word. A word's hash depends on its bytes alone, never on its position. Hashes
have 64 bits: two different windows of one comparison agree by chance about
once in 10^19 times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 17  # bytes hashed at a time; bounds the working memory for any text length
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

SPACES = " \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES.encode())] = False
# Letters, digits and everything beyond ASCII: words without their punctuation.
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset at which each text begins, plus the end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
    return data, offsets - first


def word_hashes(texts: pa.Array, lower: bool = False, punctuation: bool = True, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and where each text's words begin in that array, plus the end.

    Words are runs of characters other than ASCII white space, or without
    ``punctuation`` runs of digits, letters and characters beyond ASCII.
    ``lower`` folds A-Z first. With ``prefixes`` the hashes have a row for whole
    words and one for the first so many bytes of each, which equals the whole
    word's hash if the word is no longer.
    """
    is_word = _IS_WORD if punctuation else _IS_LETTER
    data, offsets = text_bytes(texts)
    hashes, starts, lo = [], [], 0
    while lo < len(data):
        hi = _cut(data, offsets, lo)
        piece = data[lo:hi]
        word = is_word[piece]
        cuts = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        begins[cuts] = word[cuts]
        ends[cuts[cuts > 0] - 1] = word[cuts[cuts > 0] - 1]
        s, e = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _powers(max(PIECE, 1 << (hi - lo).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(((_LOWER[piece] if lower else piece).astype(np.uint64) + np.uint64(1)) * up[:len(piece)], out=sums[1:])
        hashes.append(mixed((np.stack([sums[e], *(sums[np.minimum(s + k, e)] for k in prefixes)]) - sums[s]) * down[s]))
        starts.append(s + lo)
        lo = hi
    starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    joined = np.concatenate(hashes, axis=1) if hashes else np.empty((1 + len(prefixes), 0), np.uint64)
    return joined if prefixes else joined[0], np.searchsorted(starts, offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, lo: int) -> int:
    """End of the piece that begins at ``lo``: about PIECE bytes on, where no word is cut."""
    hi = lo + PIECE
    if hi >= len(data):
        return len(data)
    gaps = np.flatnonzero(~_IS_WORD[data[lo:hi]])
    text = int(offsets[np.searchsorted(offsets, hi, "right") - 1])
    best = max(text, lo + int(gaps[-1]) + 1 if len(gaps) else lo)
    if best > lo:
        return best
    text = int(offsets[np.searchsorted(offsets, hi)])
    while hi < text and _IS_WORD[data[hi]]:
        hi += 1
    return hi


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; fewer words give one hash of the whole run, none give none."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * _BASE + hashes[k:n + k]
    return mixed(out + np.uint64(width))


def text_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """``windows`` of every text in turn, from the two results of ``word_hashes``."""
    runs = windows(hashes, width) if len(hashes) >= width else hashes
    for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
        yield runs[first:last - width + 1] if last - first >= width else windows(hashes[first:last], width)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
