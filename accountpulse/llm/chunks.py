"""A table of distinct text chunks with their token ids, filled as texts arrive.

When no token crosses a chunk boundary, a text's ids are its chunks' ids in
order. Each distinct chunk then goes through the tokenizer once, and the ids of
a batch are taken from the table by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from accountpulse.llm.words import Words, take_runs


class ChunkTable:
    """Token ids by chunk hash, for one Python worker.

    ``encode`` turns a list of chunk texts into lists of ids. The table starts
    afresh when it would exceed ``capacity`` chunks, which bounds its memory and
    changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], capacity: int = 2_000_000):
        self._encode = encode
        self._capacity = capacity
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _add(self, keys: np.ndarray, texts: list[str]) -> None:
        lists = self._encode(texts)
        lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        ids = np.fromiter((i for ids in lists for i in ids), dtype=np.int32, count=int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths + len(self._ids)
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.insert(self._starts, at, starts)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._ids = np.concatenate([self._ids, ids])

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset at which each text's ids begin (and the last end)."""
        keys, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._capacity:
            self._clear()
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        if not known.all():
            new = first[~known]
            data = words.data.tobytes()
            spans = zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)
            self._add(keys[~known], [data[a:b].decode() for a, b in spans])
            at = np.searchsorted(self._keys, keys)
        at = at[where]
        lengths = self._lengths[at]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
        return take_runs(self._ids, self._starts[at], lengths), bounds
