"""Find benchmark texts inside documents by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item. Of every window's
``GRAM``-word grams the one with the smallest hash is kept as a fingerprint, on
both sides, so two texts that share a window share a fingerprint. Each shared
fingerprint is then extended word by word to both sides, and counts only if at
least a whole window agrees. An item shorter than a window is looked up whole.

The benchmark is indexed in blocks of bounded size; documents are scanned once
for each block, in place, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.words import ALPHANUMERIC, gram_hashes, small_batches, split_words

WINDOW, GRAM = 13, 5
_REACH = WINDOW - GRAM  # words to either side of a fingerprint within one window
_BLOCK_BYTES = 64 << 20
_FILTER_BITS = 20
_COLUMNS = "n_words long, n_hit long, hit_spans array<struct<start:int,end:int>>, items array<string>"


class _Lookup:
    """Values by 64-bit key, with repeated keys, behind a small filter that most absent keys fail."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.values = keys[order], values[order]
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``keys`` and a value with that key."""
        places = np.flatnonzero(self.seen[keys >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.keys, keys[places], side="left")
        counts = np.searchsorted(self.keys, keys[places], side="right") - low
        ends = np.cumsum(counts)
        at = np.repeat(low - ends + counts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)
        return np.repeat(places, counts), self.values[at]


def _owners(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams with the smallest hash in some window."""
    grams = gram_hashes(hashes, GRAM)
    if len(hashes) < WINDOW:
        return np.zeros(0, dtype=np.int64), grams[:0]
    windows = sliding_window_view(grams, _REACH + 1)
    places = np.arange(len(windows)) + windows.argmin(axis=1)
    places = places[np.append(True, np.diff(places) > 0)]
    return places, grams[places]


@dataclass
class _Block:
    """Benchmark items of one block: their words, fingerprints, and short items by length."""

    ids: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    fingerprints: _Lookup
    short: dict[int, _Lookup]

    @staticmethod
    def of(ids: list[str | None], texts: list[str | None]) -> _Block:
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        sizes = np.diff(words.bounds)
        places, keys = _fingerprints(words.hashes)
        short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < WINDOW)]).tolist():
            items = np.flatnonzero(sizes == size)
            short[size] = _Lookup(gram_hashes(words.hashes, size)[words.bounds[items]], items)
        return _Block(np.array(ids, dtype=object), words.hashes, _owners(words.bounds), _Lookup(keys, places), short)

    def hits(self, hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Agreeing stretches in the words of documents: first word, end, and item."""
        places, keys = _fingerprints(hashes)
        at, there = self.fingerprints.find(keys)
        here = places[at]

        def agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            inside = (a >= 0) & (b >= 0) & (a < len(hashes)) & (b < len(self.hashes))
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            same_text = (owners[a] == owners[here]) & (self.owners[b] == self.owners[there])
            return inside & same_text & (hashes[a] == self.hashes[b])

        whole = np.ones(len(here), dtype=bool)
        for step in range(GRAM):
            whole &= agree(here + step, there + step)
        here, there = here[whole], there[whole]
        before, after = np.zeros(len(here), dtype=np.int64), np.zeros(len(here), dtype=np.int64)
        for step in range(1, _REACH + 1):
            before += (before == step - 1) & agree(here - step, there - step)
            after += (after == step - 1) & agree(here + GRAM - 1 + step, there + GRAM - 1 + step)
        long = before + after >= _REACH
        found = [((here - before)[long], (here + GRAM + after)[long], self.owners[there[long]])]
        for size, lookup in self.short.items():
            start, item = lookup.find(gram_hashes(hashes, size))
            inside = owners[start] == owners[start + size - 1]
            found.append((start[inside], start[inside] + size, item[inside]))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[_Block]:
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator()
    for id_, text_ in rows:
        ids.append(id_)
        texts.append(text_)
        size += len(text_ or "")
        if size >= _BLOCK_BYTES:
            yield _Block.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _Block.of(ids, texts)


def _lists(owners: np.ndarray, texts: int, values: pa.Array) -> pa.Array:
    offsets = np.searchsorted(owners, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _scan(block: _Block | None, batch: pa.RecordBatch, text: str) -> list[pa.Array]:
    """Word and hit counts, hit spans and items for each row, added to what earlier blocks found."""
    columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
    words = split_words(columns[text], ALPHANUMERIC)
    rows, bounds = len(batch), words.bounds
    owners = _owners(bounds)
    earlier = columns["hit_spans"].flatten()
    first = np.repeat(bounds[:-1], np.asarray(columns["hit_spans"].value_lengths()))
    start, end = first + np.asarray(earlier.field(0)), first + np.asarray(earlier.field(1))
    names = [set(x) for x in columns["items"].to_pylist()]
    if block:
        new_start, new_end, item = block.hits(words.hashes, owners)
        start, end = np.append(start, new_start), np.append(end, new_end)
        pairs = np.unique(owners[new_start] * len(block.ids) + item)
        for row, k in zip((pairs // len(block.ids)).tolist(), (pairs % len(block.ids)).tolist(), strict=True):
            if block.ids[k] is not None:
                names[row].add(block.ids[k])
    depth = np.bincount(start, minlength=len(owners) + 1) - np.bincount(end, minlength=len(owners) + 1)
    hit = np.append(np.cumsum(depth)[:-1] > 0, False)
    edge = np.zeros(len(hit), dtype=bool)
    edge[bounds] = True  # a span never runs on into the next text
    starts = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
    ends = np.flatnonzero(hit[:-1] & (edge[1:] | ~hit[1:])) + 1
    row = owners[starts]
    spans = pa.StructArray.from_arrays(
        [pa.array((x - bounds[row]).astype(np.int32)) for x in (starts, ends)], names=["start", "end"]
    )
    n_hit = np.diff(np.append(0, np.cumsum(hit))[bounds])
    return [pa.array(np.diff(bounds)), pa.array(n_hit), _lists(row, rows, spans), pa.array(list(map(sorted, names)), pa.list_(pa.string()))]


def find_benchmark(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add to each document what it shares with the benchmark's items.

    New columns: ``n_words``; ``n_hit``, its words inside shared windows;
    ``hit_spans``, their ranges in words; ``items``, the distinct ids of the items,
    as text in order. Columns of these names are replaced; all rows stay. Null and
    wordless texts have no words; such items occur nowhere. An item without an id
    marks words but isn't listed.
    """
    names = ["n_words", "n_hit", "hit_spans", "items"]
    rows = documents.drop(*names).select(
        "*",
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hit_spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    context, done = documents.sparkSession.sparkContext, False
    for block in _blocks(benchmark, item_id, item_text):
        rows, done = _scan_all(rows.checkpoint() if done else rows, context.broadcast(block), text), True
    return rows if done else _scan_all(rows, context.broadcast(None), text)


def _scan_all(rows: DataFrame, block, text: str) -> DataFrame:
    kept = [name for name in rows.columns if name not in ("n_words", "n_hit", "hit_spans", "items")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            made = _scan(block.value, batch, text)
            columns = [batch.column(batch.schema.get_field_index(name)) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, *made], [*kept, "n_words", "n_hit", "hit_spans", "items"])

    schema = T.StructType([*rows.select(*kept).schema.fields, *T.StructType.fromDDL(_COLUMNS).fields])
    return rows.mapInArrow(work, schema)


def is_contaminated() -> Column:
    """True for documents of which at least one word in twenty lies in shared windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those inside benchmark windows, the items found and whether it is contaminated."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
