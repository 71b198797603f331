"""Hashing the words of many texts at once with numpy.

A batch of texts lies in one UTF-8 buffer. Words are runs of bytes of a given
class, so ASCII rules hold exactly and every byte of a non-ASCII character counts
as one class. Word hashes are polynomial hashes taken from one running sum over
the buffer, which avoids a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, to keep the temporary arrays small.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Which of the 256 byte values belong to words, given the excluded ranges (both ends included)."""
    kept = np.ones(256, dtype=bool)
    for first, last in excluded:
        kept[first : last + 1] = False
    return kept


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        if len(factors) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, text offsets into the bytes); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield first, data[own[0] : own[-1]], own - own[0]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word with A-Z in lower case.

    Returns the hashes, the first byte and the end of each word, and for each text
    (and the end) the number of the first word at or after it.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    word = in_word[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & (edge[:-1] | np.concatenate(([True], ~word[:-1]))))
    ends = np.flatnonzero(word & (edge[1:] | np.concatenate((~word[1:], [True])))) + 1
    lower = np.arange(256)
    lower[65:91] += 32
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[lower][data] * _powers_of(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, n)[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def join_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` neighbouring values; runs over the end of a text are the caller's to drop."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)
