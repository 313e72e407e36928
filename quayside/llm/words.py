"""Word arrays of whole texts: numpy views over Arrow string columns.

Operators that compare runs of words share this tokenizer. A word is a maximal run of bytes
other than space and ``\\x09-\\x0D``; these bytes never occur inside a multi-byte UTF-8
character, so splitting bytes equals splitting characters. Words become 64-bit hashes and no
Python string is made for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once inside a task; one longer text is handled alone.
CHUNK_BYTES = 1 << 20


def is_separator(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with ``A-Z`` in lower case."""
    return data + ((data - np.uint8(ord("A")) < 26) * np.uint8(32))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (xor-shift and multiply, a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ODD = np.uint64(0x9E3779B97F4A7C15)


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept for the process."""
    if not _POWERS or len(_POWERS[0]) < size:
        odd = int(_ODD)
        length = max(size, CHUNK_BYTES + 1)
        _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(length, base, dtype=np.uint64)], dtype=np.uint64)
                      for base in (odd, pow(odd, -1, 1 << 64))]
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """Words of several texts, in order. Text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray    # bytes of the texts, one after the other
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash for each word, from differences of a running polynomial sum."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        word = 0
        while word < len(out):
            base = self.starts[word]
            last = max(int(np.searchsorted(self.ends, base + CHUNK_BYTES, side="right")), word + 1)
            span = int(self.ends[last - 1] - base)
            power, inverse = _powers(span)
            total = np.empty(span + 1, dtype=np.uint64)
            total[0] = 0
            data = self.data[base:base + span]
            np.cumsum((folded(data) if fold_case else data) * power[:span], out=total[1:])
            begin, end = self.starts[word:last] - base, self.ends[word:last] - base
            size = (end - begin).astype(np.uint64)
            out[word:last] = (total[end] - total[begin]) * inverse[begin] + size * _ODD
            word = last
        return mix(out)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(data: np.ndarray, bounds: np.ndarray, separates: Callable[[np.ndarray], np.ndarray] = is_separator) -> Words:
    """Maximal runs of bytes that don't separate words; these must all be ASCII."""
    gap = separates(data)
    before = np.empty(len(data) + 1, dtype=bool)
    before[0], before[1:] = True, gap
    cut = bounds[bounds < len(data)]
    before[cut] = True                       # a text never continues the word before it
    starts = np.flatnonzero(before[:-1] & ~gap)
    after = np.empty(len(data) + 1, dtype=bool)
    after[:-1], after[-1] = gap, True
    after[cut] = True
    ends = np.flatnonzero(after[1:] & ~gap) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of a string column without copying; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and bounds of a column of number lists without copying; there may be no nulls."""
    bounds = column.offsets.to_numpy()
    return column.values.to_numpy()[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of whole rows holding about ``limit`` text bytes each."""
    _, bounds = string_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def words_of(batch: pa.RecordBatch, column: str) -> Words:
    return find_words(*string_bytes(batch.column(column)))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` hashes, by doubling; runs may cross texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    block, size, done, power, factor = hashes, 1, 0, 0xD1342543DE82EF95, 1
    while True:
        if width & size:
            total += np.uint64(factor) * block[done:done + n]
            done += size
            factor = factor * power % (1 << 64)
        if done == width:
            return mix(total)
        block = block[:-size] + np.uint64(power) * block[size:]
        power = power * power % (1 << 64)
        size *= 2


def runs_inside(first: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a run of ``width`` words stays inside its text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    starts = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return starts + np.arange(int(counts.sum()))
