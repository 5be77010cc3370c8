"""Word-aligned packing of token ids (Simple-8b).

Each 64-bit word holds a 4-bit selector and as many ids as fit into the other 60
bits at one width. An id too wide for the regular widths escapes into a word of
its own. Ids are packed in frames of ``FRAME`` ids; the word offset of each frame
is kept, so frames pack and unpack side by side or one by one.
"""

from __future__ import annotations

import numpy as np

FRAME = 4096
#: Ids in a word and bits for each, by selector; selector 0 is the escape for one wide id.
SELECTORS = ((1, 60), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
_COUNTS = np.array([count for count, _ in SELECTORS])
_BY_COUNT = np.zeros(61, dtype=np.uint64)
_BY_COUNT[_COUNTS] = np.arange(len(SELECTORS))
_WIDEST = SELECTORS[-1][0]
_TOO_WIDE = np.uint32(2**32 - 1)


def _longest_fits(ids: np.ndarray) -> np.ndarray:
    """For each place, how many of the ids from there on go into one word."""
    counts = np.ones(ids.shape, dtype=np.uint8)
    most = {1: ids}  # the largest of so many ids from each place on

    def largest(size: int) -> np.ndarray:
        if size not in most:
            half = 1 << ((size - 1).bit_length() - 1)
            first, rest = largest(half), largest(size - half)
            joined = np.full_like(ids, _TOO_WIDE)
            np.maximum(first[:, :-half], rest[:, half:], out=joined[:, :-half])
            most[size] = joined
        return most[size]

    for count, bits in SELECTORS[1:]:
        fits = largest(count) < (1 << bits)
        if not fits.any():
            continue
        counts[fits] = count
    return counts


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack 32-bit ids; returns the words and the word offset of each frame, with the end as the last."""
    frames = -(-len(ids) // FRAME)
    if not frames:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    table = np.full((frames, FRAME + _WIDEST), _TOO_WIDE, dtype=np.uint32)
    filled = np.zeros(frames * FRAME, dtype=np.uint32)
    filled[: len(ids)] = ids
    table[:, :FRAME] = filled.reshape(frames, FRAME)
    sizes = np.full(frames, FRAME)
    sizes[-1] = len(ids) - (frames - 1) * FRAME
    table[-1, sizes[-1] :] = _TOO_WIDE
    counts = _longest_fits(table)
    row, place, taken = np.arange(frames), np.zeros(frames, dtype=np.int64), []
    while len(row):  # one word of every frame at a time
        step = counts[row, place]
        taken.append((row, place, step))
        place = place + step
        open_ = place < sizes[row]
        row, place = row[open_], place[open_]
    row, place, step = (np.concatenate(x) for x in zip(*taken, strict=True))
    order = np.argsort(row, kind="stable")
    row, place, step = row[order], place[order], step[order]
    flat, start = table.reshape(-1), row * table.shape[1] + place
    words = _BY_COUNT[step] << np.uint64(60)
    for count, bits in SELECTORS:
        at = np.flatnonzero(step == count)
        for k in range(count if len(at) else 0):
            words[at] |= flat[start[at] + k].astype(np.uint64) << np.uint64(k * bits)
    return words, np.searchsorted(row, np.arange(frames + 1))


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of whole frames' words, in order."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    ends = np.cumsum(counts)
    ids = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint32)
    for selector, (count, bits) in enumerate(SELECTORS):
        at = np.flatnonzero(selectors == selector)
        start, packed = ends[at] - count, words[at]
        for k in range(count if len(at) else 0):
            ids[start + k] = (packed >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids
