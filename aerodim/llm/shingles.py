"""Word and shingle hashes of whole Arrow columns, computed with numpy.

All texts of a batch are hashed together.  With ``S[i]`` the running sum of
``value(byte) * R**i`` modulo 2**64, the hash of any word is a difference of two
sums, scaled by a power of the inverse of ``R``; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
_R = np.uint64(0x9E3779B97F4A7C15)
_R_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of R and of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        for name, r in (("up", _R), ("down", _R_INVERSE)):
            steps = np.full(n, r)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each text's first word as an offset.

    Words are the runs of characters other than space and U+0009 to U+000D.
    The offsets have one entry more than ``texts``; a null text has no words.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    black = ~_WHITE[data]
    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    before = np.concatenate(([False], black[:-1])) if len(black) else black
    starts = np.flatnonzero(black & (~before | first[:-1]))
    after = np.concatenate((black[1:], [False])) if len(black) else black
    stops = np.flatnonzero(black & (~after | first[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # pieces bound the memory for sums and powers
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + _PIECE, "right")))
        low = starts[at]
        up, down = _powers(max(_PIECE, int(stops[to - 1] - low)))
        piece = data[low:stops[to - 1]]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[piece] * up[:len(piece)])))
        hashes[at:to] = (sums[stops[at:to] - low] - sums[starts[at:to] - low]) * down[starts[at:to] - low]
        at = to
    return mix(hashes), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle; one
    without words has none.
    """
    words, offsets = word_hashes(texts)
    windows = sequence_hashes(words, width)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= width:
            yield np.unique(windows[a:b - width + 1])
        else:
            yield sequence_hashes(words[a:b], b - a) if b > a else windows[:0]


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; runs of other widths hash differently."""
    n = max(0, len(words) - width + 1)
    total = np.full(n, mix(np.array([width], np.uint64))[0])
    for k in range(width):
        total = mix(total + words[k:k + n])
    return total


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < len(total):
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, to - at)
            at = to
