"""Hashes of the words of many texts at once, with numpy inside a task.

A word is an unbroken run of characters other than white space, control
characters and ASCII punctuation, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20_011)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
WORD_BYTES = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread over all 64 places."""
    out = hashes ^ (hashes >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    return out ^ (out >> np.uint64(32))


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of ``texts`` of about ``max_bytes`` each (one text at least), with their start."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Per word its 64-bit hash; where each text's words begin (one more entry than texts); then per
    length in ``stems`` the hash of each word's first so many bytes.

    Null texts have no words.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return (np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), *[np.zeros(0, np.uint64) for _ in stems])
    text = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(len(text) + 1, bool)
    inside[:-1] = WORD_BYTES[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds] = inside[bounds]
    ends = ~inside
    ends[bounds] = True
    ends[1:] &= inside[:-1]
    ends[0] = False
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    powers = np.full(len(text), BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * powers, out=sums[1:])
    powers[1:] = INVERSE
    np.multiply.accumulate(powers, out=powers)
    back = powers[begins]
    found = [mixed((sums[e] - sums[begins]) * back) for e in (ends, *[np.minimum(begins + n, ends) for n in stems])]
    return (found[0], np.searchsorted(begins, bounds), *found[1:])


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin (one more entry than texts).

    A text with fewer words has one run of all its words; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, counts > 0)
    starts = np.concatenate([[0], np.cumsum(runs)])
    from_word = np.repeat(bounds[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    last = np.repeat(bounds[1:], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(from_word), np.uint64)
    for k in range(size):
        total = total * BASE + np.where(from_word + k < last, padded[from_word + k], np.uint64(0))
    return mixed(total), starts
