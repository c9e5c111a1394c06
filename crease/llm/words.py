"""Words of many texts at once, as numpy arrays.

Splitting a corpus into Python strings costs far more than anything done with
them afterwards.  These helpers find the words of a whole Arrow column on its
UTF-8 bytes and give each word a 64-bit hash, which stands for the word in
shingles, postings and lookups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words delimited by white space, and of words made of letters and digits only.
#: Bytes from 0x80 belong to non-ASCII characters, which are word characters in both.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_STEP = 1 << 19  # bytes hashed at a time


@dataclass(frozen=True)
class Words:
    """Words of a column of texts: byte ranges in ``data`` and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry more than there are texts

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same on every machine."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, base + _STEP, "right")))
            size = int(self.ends[to - 1] - base)
            codes, powers, inverse = _tables(1 << max(size, _STEP).bit_length())
            total = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(codes[self.data[base:base + size]] * powers[:size], out=total[1:])
            s = self.starts[at:to] - base
            out[at:to] = (total[self.ends[at:to] - base] - total[s]) * inverse[s]
            at = to
        return mix(out)


def find_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """Words of each text after A-Z became a-z; a null text has none.

    ``kind`` is the table of word bytes: :data:`SPACED` or :data:`ALPHANUMERIC`.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = (np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None
            else np.zeros(0, dtype=np.uint8))
    offsets = offsets - offsets[0]
    data = _LOWER[data]
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # no word runs into the next text
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by the run's first word."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k:k + n]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random code per byte, and the powers of an odd number and of its inverse."""
    codes = np.random.Generator(np.random.PCG64(20)).integers(
        0, 1 << 64, 256, dtype=np.uint64, endpoint=False)
    base = 0xD1342543DE82EF95
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, b, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return codes, *out


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with plain column names: ``mapInArrow`` cannot take names that hold dots."""
    return df.toDF(*[f"c{k}" for k in range(len(df.columns))])
