"""Vectorised splitting and hashing of the words of a batch of texts.

A batch of texts arrives from Spark as one UTF-8 buffer with offsets. Splitting
and hashing work on that buffer as a whole, so no Python object is made per
word. Words are compared by 64-bit hashes, seeded and fixed across executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PERIOD = 4096
_SLICE = 1 << 20
_random = np.random.Generator(np.random.PCG64(20240501))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _random.integers(1, 2**63, _PERIOD, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(separators: bytes) -> np.ndarray:
    """Flags by byte value: true for the bytes of words, false for ``separators``."""
    flags = np.ones(256, dtype=bool)
    flags[list(separators)] = False
    return flags


#: Words are runs of anything but ASCII white space.
SPACED = byte_class(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
# Bytes that begin no white space: ASCII white space and the lead bytes of the rest are left out.
_FOLLOWS_SPACE = byte_class(b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class Words:
    """Words of a batch: hashes, byte ranges in ``data``, and ``bounds[i]:bounds[i + 1]`` for text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` (text, bytes or lists) has about ``size`` bytes or items in each; a row stays whole."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(np.asarray(pc.fill_null(lengths, 0)), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def _hash_spans(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next; bytes of code 0 count as absent."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    if not len(starts):
        return hashes
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _SLICE)), len(starts)))
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        low = starts[first]
        high = starts[last] if last < len(starts) else len(data)
        local = starts[first:last] - low
        place = np.arange(high - low) - np.repeat(local, np.diff(np.append(local, high - low)))
        value = codes[data[low:high]] * _PLACE_CODES[place & (_PERIOD - 1)]
        if place.max() >= _PERIOD:
            value *= (place // _PERIOD * 2 + 1).astype(np.uint64)
        hashes[first:last] = np.add.reduceat(value, local)
    return mix(hashes)


def split_words(column: pa.Array, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Words of each text: runs of ``word_bytes``, with A-Z taken as a-z if ``fold_case``."""
    data, offsets = text_buffer(column)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[~word_bytes] = 0
    return Words(_hash_spans(data, starts, codes), starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets), data)


def split_marked(column: pa.Array) -> Words:
    """Pieces that each begin with a run of spaces, and together make up the whole text."""
    data, offsets = text_buffer(column)
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return Words(_hash_spans(data, starts, _BYTE_CODES), starts, ends, np.searchsorted(starts, offsets), data)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` (up to 256) consecutive words, by its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:count] * _GRAM_CODES[0]
    for k in range(1, size):
        total += hashes[k : k + count] * _GRAM_CODES[k]
    return mix(total)


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def split_spaced(column: pa.Array) -> Words:
    """Pieces that together make up the whole text, cut before each space that a word follows.

    Spaces before other white space, or before characters whose first byte such white
    space may have, are no cuts.
    """
    data, offsets = text_buffer(column)
    begins = data == 32
    begins[:-1] &= _FOLLOWS_SPACE[data[1:]]
    begins[offsets[1:][offsets[1:] > 0] - 1] = False
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return Words(_hash_spans(data, starts, _BYTE_CODES), starts, ends, np.searchsorted(starts, offsets), data)
