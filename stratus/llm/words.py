"""Words of a batch of texts as vectors of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Every operator on words shares this form: a batch of texts becomes a few NumPy
arrays, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_CHUNK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


_UP, _DOWN = _powers(_BASE, _CHUNK), _powers(pow(_BASE, -1, 1 << 64), _CHUNK)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each piece."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + size
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and each text's start, with the total length last."""
    lengths = _lengths(texts)
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if data is None or not bounds[-1]:
        return np.empty(0, np.uint8), bounds
    first = int(np.frombuffer(offsets, kind, count=texts.offset + 1)[texts.offset])
    return np.frombuffer(data, np.uint8, count=int(bounds[-1]), offset=first), bounds


class Words(NamedTuple):
    """Words of a batch: hashes, first byte, end byte, and each text's first word index."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap.

    A polynomial hash is read off running sums, chunk by chunk, so that the
    working arrays stay in the processor's cache.
    """
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        at = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, at + _CHUNK - 1, "right")))
        n = int(end[j - 1]) - at
        up, down = (_UP, _DOWN) if n < _CHUNK else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data[at : at + n]] * up[:n], out=sums[1:])
        s = start[i:j] - at
        out[i:j] = (sums[end[i:j] - at] - sums[s]) * down[s]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def words(texts: pa.Array) -> Words:
    """Split every text into lower-cased words; null and blank texts have none."""
    data, bounds = raw_bytes(texts)
    return words_of(LOWER[data], bounds)


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The same for bytes as they are, with each text's start in ``bounds``."""
    inside = ~SPACE[data]
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = ~inside[:-1]
    first[bounds] = True
    start = np.flatnonzero(inside & first[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:]
    last[bounds[(bounds > 0)] - 1] = True
    end = np.flatnonzero(inside & last) + 1
    return Words(hash_spans(data, start, end), start, end, np.searchsorted(start, bounds))


_TAPS = mix(np.arange(1000, 1256, dtype=np.uint64)) | np.uint64(1)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive words, and the text each belongs to.

    A text with fewer words counts as one shingle of them all; one without
    words has none.
    """
    counts, n = found.counts(), len(found.hashes)
    owner = found.owner()
    if n >= size:
        sums = found.hashes[: n - size + 1] * _TAPS[0]
        for k in range(1, size):
            sums = sums + found.hashes[k : n - size + 1 + k] * _TAPS[k]
        whole = owner[: n - size + 1] == owner[size - 1 :]
        sums, of = sums[whole], owner[: n - size + 1][whole]
    else:
        sums, of = np.empty(0, np.uint64), np.empty(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        more = np.array(
            [sum(int(h) * int(t) for h, t in zip(found.hashes[a:b], _TAPS, strict=False)) + int(b - a) & _MASK for a, b in zip(found.bounds[short], found.bounds[short + 1], strict=True)],
            np.uint64,
        )
        sums, of = np.concatenate([sums, more]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        sums, of = sums[order], of[order]
    return mix(sums), of


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    hashes, of = shingles(found, size)
    ends = np.searchsorted(of, np.arange(len(found.bounds)))
    return [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
