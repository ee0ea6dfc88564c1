"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the controls U+0009 to U+000D.
All of these separators are single bytes in UTF-8, so words are found on the
encoded text with array operations instead of a loop over words.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from tonetide.llm.batches import forget_after_job

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
#: Words above this many bytes get a cryptographic hash: the sums below equal
#: each other for some long strings that differ.
LONG_WORD = 32
#: Separates letters and digits from everything else in ASCII.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b)]))
        for b in (_BASE, _BASE_INVERSE)
    )


forget_after_job(_powers.cache_clear)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values.  Sorting is many times faster here than the hash
    table of ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and
    the last ends.  Null counts as empty."""
    data = [t.encode() if t else b"" for t in texts.to_pylist()]
    ends = np.concatenate([[0], np.cumsum([len(t) for t in data], dtype=np.int64)]).astype(np.int64)
    return np.frombuffer(b"".join(data), dtype=np.uint8), ends


class ByteHashes:
    """Hashes of any stretch of ``data`` from one pass over its bytes."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.up, self.down = _powers(max(16, len(data).bit_length()))
        table = _BYTES[_LOWER] if lower else _BYTES
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(table[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def ranks(self, size: int) -> np.ndarray:
        """32 hashed bits for the ``size`` bytes from each position on."""
        n = len(self.sums) - size
        return (((self.sums[size:] - self.sums[:n]) * self.down[:n]) >> np.uint64(32)).astype(np.uint32)


class Words:
    """The words of a batch of texts: ``starts`` and ``ends`` in ``data``,
    ``hashes``, and ``bounds`` so that text i has the words
    ``bounds[i]:bounds[i + 1]``.  ``between`` marks the bytes that separate
    words, ``lower`` turns A-Z into lower case."""

    def __init__(self, texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE):
        self.data, self.offsets = text_bytes(texts)
        n = len(self.data)
        inside = ~between[self.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[0 : n and 1] = True
        edge[self.offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:n]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:n]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = ByteHashes(self.data, lower).of(self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():
            word = self.data[self.starts[i] : self.ends[i]].tobytes()
            digest = blake2b(word.lower() if lower else word, digest_size=8).digest()
            self.hashes[i] = int.from_bytes(digest, "little")

    def runs(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on (wrapping past the
        end of a text; the caller picks the valid ones)."""
        out = np.zeros(len(self.hashes), dtype=np.uint64)
        for i in range(min(size, len(out))):
            out[: len(out) - i] = mix(out[: len(out) - i] * _BASE + self.hashes[i:] + np.uint64(i))
        return out

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """For each text the sorted distinct hashes of its ``size``-word
        shingles; a shorter text is one shingle, a text without words none."""
        by_size = {size: self.runs(size)}
        out = []
        for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            n = min(size, b - a)
            if n == 0:
                out.append(np.zeros(0, dtype=np.uint64))
                continue
            if n not in by_size:
                by_size[n] = mix(self.runs(n) + np.uint64(n))
            out.append(distinct(by_size[n][a : b - n + 1]))
        return out
