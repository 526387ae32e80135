"""Words of whole texts as hashes, for functions that run inside Arrow tasks.

A slice of texts is joined into one byte buffer and handled with numpy, in blocks cut between words.  A word's 64-bit hash is the sum
of a random value per byte times a power of an odd number for its place, then mixed; a run of words is
hashed the same way over the hashes of its words.  Two different runs share a hash with a chance of
about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BLOCK = 1 << 18
BATCH_BYTES = 4 << 20
_ODD = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words, and whether A-Z counts as a-z."""

    separators: bytes = SPACES
    lower: bool = False


PLAIN = Alphabet()
LOWER = Alphabet(lower=True)
#: Digits, letters and everything beyond ASCII; A-Z as a-z.
ALPHANUMERIC = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@cache
def _tables(alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if alphabet.lower:
        values[65:91] = values[97:123]
    inside = np.ones(256, bool)
    inside[list(alphabet.separators)] = False
    values[~inside] = 0
    return values, inside


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BLOCK, _ODD), _powers(BLOCK, pow(_ODD, -1, 1 << 64))


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each piece of ``data``, given in ascending order; ``values``: the random value of each byte."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        block = data[first:int(ends[to - 1])]
        n = len(block)
        up, down = _block_powers() if n <= BLOCK else (_powers(n, _ODD), _powers(n, pow(_ODD, -1, 1 << 64)))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[block] * up[:n], out=total[1:])
        begin = starts[at:to] - first
        out[at:to] = (total[ends[at:to] - first] - total[begin]) * down[np.minimum(begin, n - 1)]
        at = to
    return mix(out)


def hash_words(data: np.ndarray, alphabet: Alphabet = PLAIN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word in ``data`` (uint8)."""
    values, inside = _tables(alphabet)
    within = np.zeros(len(data) + 2, bool)
    within[1:-1] = inside[data]
    edges = np.flatnonzero(within[1:] != within[:-1])
    starts, ends = edges[::2], edges[1::2]
    return hash_pieces(data, starts, ends, values), starts, ends


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Hash of given parts of words, such as their first letters."""
    return hash_pieces(data, starts, ends, _tables(alphabet)[0])


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last ``length - 1`` words begin none."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = np.random.default_rng(11).integers(1, 1 << 62, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = words[:n] * factors[0]
    for i in range(1, length):
        out += words[i:n + i] * factors[i]
    return mix(out)


@dataclass
class Texts:
    """Some texts joined by line feeds; text i holds the words bounds[i] up to bounds[i + 1]."""

    rows: pa.RecordBatch
    data: bytes
    offsets: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Word index and hash of every run of ``length`` words that lies in one text."""
        hashes = hash_runs(self.words, length)
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        at = np.flatnonzero(text[:len(hashes)] == text[length - 1:]) if len(hashes) else np.zeros(0, np.int64)
        return at, hashes[at]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows in slices of about ``size`` text bytes, one row at least, with their UTF-8 texts (null: empty)."""
    for batch in batches:
        texts = [x or b"" for x in batch[column].cast(pa.binary()).to_pylist()]
        first = held = 0
        for i, x in enumerate(texts):
            if held and held + len(x) > size:
                yield batch.slice(first, i - first), texts[first:i]
                first, held = i, 0
            held += len(x) + 1
        if texts:
            yield batch.slice(first), texts[first:]


def hashed(batches: Iterable[pa.RecordBatch], alphabet: Alphabet = PLAIN, column: str = "text") -> Iterator[Texts]:
    """The words of every text, slice by slice."""
    for rows, texts in slices(batches, column):
        data = b"\n".join(texts)
        offsets = np.cumsum([0, *(len(x) + 1 for x in texts)])
        words, starts, ends = hash_words(np.frombuffer(data, np.uint8), alphabet)
        yield Texts(rows, data, offsets, words, starts, ends, np.searchsorted(starts, offsets))
