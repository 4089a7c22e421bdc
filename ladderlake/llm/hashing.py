"""Hashes of the words of many texts at once, with NumPy on the bytes of an Arrow column."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19
_RANDOM = np.random.default_rng(20_240_601)
#: A random value for each byte, the same for A-Z and a-z.
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of a string column with about ``BLOCK_BYTES`` bytes each; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES)))
        yield texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and where each text's words end among them.

    Words are runs of bytes other than ASCII white space; A-Z equal a-z.  With
    ``last``, only that many bytes at the end of each word count.
    """
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    # A line break after each text keeps the words of neighbours apart.
    ended = pc.binary_join_element_wise(texts, *pa.array(["", "\n"], pa.large_string()))
    data = np.frombuffer(ended.buffers()[2], np.uint8, count=int(lengths.sum()) + len(texts))
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.searchsorted(starts, np.cumsum(lengths + 1) - 1)
    if last:
        starts = np.maximum(starts, ends - last)
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, text_ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the windows of ``size`` words of one text; of all its words if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    shingles = np.full(count, np.uint64(size), np.uint64)
    for k in range(size):
        shingles = mix(shingles ^ words[k : k + count])
    return np.unique(shingles)
