"""Words of Arrow text columns as numpy arrays.

Texts are cut into words on their UTF-8 bytes: every separator is an ASCII
character, so no byte of a longer character can be taken for one.  A word is
known by a 64-bit hash of its bytes.  All functions work on whole texts; long
columns are taken in slices of a few megabytes so that the arrays stay small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but a space or the control characters tab to carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTER_OR_DIGIT = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))

_BYTE_VALUES = np.random.default_rng(20240615).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED_VALUES = _BYTE_VALUES[np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)]
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for at least ``n`` exponents."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any span of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values) + 1)[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64), len(sums))[starts])


@dataclass
class Words:
    """``first[i]:first[i + 1]`` are the words of text i; starts and ends are byte offsets in ``data``."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        return span_hash(running_hash((_LOWERED_VALUES if lower else _BYTE_VALUES)[self.data]), self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; a null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    data, rows = text_bytes(texts)
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = rows[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, rows, starts, ends, np.searchsorted(starts, rows))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges with up to ``limit`` bytes each; a longer text is a range of its own."""
    rows = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(rows, rows[at] + limit, "right")) - 1)
        yield at, to
        at = to


def sliced(work: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array, like: pa.DataType) -> pa.Array:
    """``work`` on one slice of rows after another, as one column."""
    parts = [work(texts[a:b], *(o[a:b] for o in others)) for a, b in slices(texts)]
    return pa.concat_arrays([p.cast(like) for p in parts]) if parts else pa.array([], like)


def lists(values: pa.Array, row: np.ndarray, n_rows: int) -> pa.ListArray:
    """One list per row from ``values`` whose ascending row numbers are ``row``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n_rows + 1)), pa.int32()), values)
