"""Passages that repeat across documents, found with a sparse suffix array spread over tasks.

The array holds suffixes in the order of the hashes of their first 50 words, so
suffixes that begin with the same passage are neighbours. Only suffixes that may have
such a neighbour enter it: of every 41 consecutive ten-word grams the one with the
smallest hash is kept, which is the same gram in all copies of a passage, and suffixes
whose kept gram no other document has are left out.

Both the kept grams and the array are cut into ranges of equal size, and a gram or
passage with very many copies goes on over several tasks. What such a passage's
smallest and largest documents are is put together from the ends of the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.words import ALPHANUMERIC, gram_hashes, mix, small_batches, split_words, take_runs

PASSAGE, GRAM = 50, 10
_REACH = PASSAGE - GRAM
_SHARD_TEXT = 8 << 20  # bytes of text whose kept grams, or suffixes, go to one task
_SPANS = "array<struct<start:int,end:int>>"


def _kept_grams(grams: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the grams with the smallest hash in the passages that begin at ``inside``, and each one's first passage and their number.

    The passages of a gram follow one another in ``inside``.
    """
    windows = sliding_window_view(grams, _REACH + 1)
    least = [windows[i : i + 32_768].argmin(axis=1) for i in range(0, len(windows), 32_768)]  # argmin copies the windows
    return np.unique(inside + np.concatenate(least)[inside], return_index=True, return_counts=True)


def _group(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the smallest and largest document of each, and the number of each row's key."""
    order = np.lexsort([docs, keys])
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys))[: len(first)] - 1
    numbers = np.empty(len(keys), dtype=np.int64)
    numbers[order] = np.cumsum(new) - 1
    return keys[order][first], docs[order][first], docs[order][last], numbers


def _columns(batches: Iterator[pa.RecordBatch]) -> list[pa.Array]:
    """The columns of all batches of a task, each in one piece; none if there are no rows."""
    found = [batch for batch in batches if len(batch)]
    return [pa.concat_arrays([batch.column(i) for batch in found]) for i in range(found[0].num_columns)] if found else []


def merge_spans(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, count: int) -> pa.ListArray:
    """For each of ``count`` rows its ranges in order, with those that touch or overlap as one; ranges that end at 0 are none."""
    order = np.lexsort([starts, rows])
    order = order[ends[order] > 0]
    rows, starts, ends = rows[order], starts[order], ends[order]
    shift = rows * (ends.max(initial=0) + 2)  # puts the rows one after another, so that none overlap
    reach = np.maximum.accumulate(ends + shift)
    first = np.flatnonzero(np.append(True, (starts + shift)[1:] > reach[:-1])[: len(rows)])
    last = np.append(first[1:], len(rows))[: len(first)] - 1
    ranges = [pa.array(x.astype(np.int32)) for x in (starts[first], reach[last] - shift[last])]
    bounds = np.searchsorted(rows[first], np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(ranges, ["start", "end"]))


def suffix_array(texts: DataFrame, ranges: int) -> DataFrame:
    """The suffixes of ``texts`` (``doc_id``, ``text``) that begin with a repeated passage, in order, cut into equal ranges.

    A row is a range: packed documents and first words of its suffixes, and whether an
    earlier document has the passage. The range's first and last passage may go on in
    others. They are marked 1 and 2 in ``end``, and given with the smallest and largest
    document that they have here.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column(1), ALPHANUMERIC)
            owners = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            inside = np.flatnonzero(owners[: 1 - PASSAGE] == owners[PASSAGE - 1 :])
            if not len(inside):
                continue
            grams = gram_hashes(words.hashes, GRAM)
            places, first, counts = _kept_grams(grams, inside)
            suffixes = gram_hashes(words.hashes, PASSAGE)[inside]
            offsets = pa.py_buffer((np.append(first, len(inside)) * 8).astype(np.int32))
            columns = [
                pa.array(grams[places].view(np.int64)),
                pa.array(np.asarray(batch.column(0))[owners[places]]),
                pa.array((inside[first] - words.bounds[owners[places]]).astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(places), [None, offsets, pa.py_buffer(suffixes)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_id", "start", "suffixes"])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (columns := _columns(batches)):
            return
        grams, docs, starts = (np.asarray(column) for column in columns[:3])
        _, low, high, numbers = _group(grams, docs)
        shared = low < high
        shared[[0, -1]] = True  # these may go on in the tasks before and after
        chosen = np.flatnonzero(shared[numbers])
        offsets = np.frombuffer(columns[3].buffers()[1], dtype=np.int32)[columns[3].offset :][: len(grams) + 1] // 8
        suffixes = np.frombuffer(columns[3].buffers()[2], dtype=np.int64)
        for i in range(0, len(chosen), 8192):
            some = chosen[i : i + 8192]
            counts = offsets[some + 1] - offsets[some]
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found = [take_runs(suffixes, offsets[some], counts), np.repeat(docs[some], counts), (np.repeat(starts[some], counts) + nth).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["suffix", "doc_id", "start"])

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (columns := _columns(batches)):
            return
        suffixes, docs, starts = (np.asarray(column) for column in columns)
        names, low, high, numbers = _group(suffixes, docs)
        ends = [0, len(names) - 1]
        shared = low < high
        shared[ends] = True
        chosen = np.flatnonzero(shared[numbers])
        numbers, docs, starts = numbers[chosen], docs[chosen], starts[chosen]
        end = np.where(numbers == 0, 1, np.where(numbers == ends[1], 2, 0)).astype(np.int8)
        earlier = low[numbers] < docs
        edges = [pa.array([column[ends].tolist()], pa.list_(pa.int64())) for column in (names, low, high)]
        packed = [pa.array([column.tobytes()], pa.binary()) for column in (docs, starts, end, earlier)]
        yield pa.RecordBatch.from_arrays([*edges, *packed], ["names", "low", "high", "docs", "starts", "end", "earlier"])

    kept = texts.mapInArrow(keep, "gram long, doc_id long, start int, suffixes binary")
    suffixes = kept.repartitionByRange(ranges, "gram", "doc_id", "start").mapInArrow(select, "suffix long, doc_id long, start int")
    schema = "names array<long>, low array<long>, high array<long>, docs binary, starts binary, end binary, earlier binary"
    return suffixes.repartitionByRange(ranges, "suffix", "doc_id", "start").mapInArrow(order, schema)


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that share a passage of at least 50 words with another document.

    Returns ``doc_id``, ``repeated`` (the word ranges of such passages) and ``surplus``
    (those ranges that a document with a smaller id has, too). Words are runs of
    letters and digits, with A-Z taken as a-z. Documents without such passages, null
    and short texts among them, give no row. Rows that share an id are one document.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // _SHARD_TEXT

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, *packed in zip(*(batch.column(name) for name in ("names", "docs", "starts", "end", "earlier")), strict=True):
                docs, starts, end, earlier = (np.frombuffer(x.as_buffer(), dtype=kind) for x, kind in zip(packed, ("<i8", "<i4", "i1", "?"), strict=True))
                low, high = np.array([(0, 1), *(extremes[name] for name in names.as_py())]).T
                shared = low[end] < high[end]
                earlier = np.where(end > 0, low[end] < docs, earlier)[shared]
                docs, starts = docs[shared], starts[shared]
                shard = ((mix(docs.view(np.uint64)) >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
                by_shard = np.argsort(shard, kind="stable")
                numbers, first = np.unique(shard[by_shard], return_index=True)
                for number, rows in zip(numbers.tolist(), np.split(by_shard, first[1:]), strict=True):
                    pieces = [pa.array([column[rows].tobytes()], pa.binary()) for column in (docs, starts, earlier)]
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *pieces], ["shard", "docs", "starts", "earlier"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (columns := _columns(batches)):
            return
        docs, starts, earlier = (np.frombuffer(b"".join(column.to_pylist()), dtype=kind) for column, kind in zip(columns[1:], ("<i8", "<i4", "?"), strict=True))
        found, rows = np.unique(docs, return_inverse=True)
        starts = starts.astype(np.int64)
        lists = [merge_spans(rows, starts, ends, len(found)) for ends in (starts + PASSAGE, np.where(earlier, starts + PASSAGE, 0))]
        for i in range(0, len(found), 1024):
            yield pa.RecordBatch.from_arrays([pa.array(found[i : i + 1024]), *(spans[i : i + 1024] for spans in lists)], ["doc_id", "repeated", "surplus"])

    ordered = suffix_array(texts, shards).checkpoint()
    extremes: dict[int, tuple[int, int]] = {}
    for row in ordered.select("names", "low", "high").collect():
        for name, low, high in zip(*row, strict=True):
            before = extremes.get(name, (low, high))
            extremes[name] = min(low, before[0]), max(high, before[1])
    settled = ordered.mapInArrow(settle, "shard int, docs binary, starts binary, earlier binary")
    return settled.repartitionById(shards, F.col("shard")).mapInArrow(merge, f"doc_id long, repeated {_SPANS}, surplus {_SPANS}")


def cut_passages(documents: DataFrame, passages: DataFrame, spans: str = "surplus", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the word ranges in column ``spans`` of ``passages`` out of the texts; all rows and columns stay.

    Of rows that share an id but not the text, each is cut only where its own text goes on to the range's end.
    """
    schema = documents.schema
    chosen = passages.select(F.col("doc_id").alias("_passage_doc"), F.col(spans).alias("_passage_spans"))
    joined = documents.join(chosen, documents[doc_id] == F.col("_passage_doc"), "left").drop("_passage_doc")
    at = schema.fieldNames().index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            cuts, texts = batch.column(len(schema)).to_pylist(), batch.column(at).to_pylist()
            for row in (i for i, found in enumerate(cuts) if found):
                words = split_words(pa.array([texts[row]], pa.string()), ALPHANUMERIC)
                data, edges = words.data.tobytes(), np.append(words.starts, len(words.data)).tolist()
                kept, after = [], 0
                for span in (span for span in cuts[row] if span["end"] < len(edges)):
                    kept.append(data[after : edges[span["start"]]])
                    after = edges[span["end"]]
                texts[row] = b"".join([*kept, data[after:]]).decode()
            columns = list(batch.columns[: len(schema)])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return joined.mapInArrow(work, T.StructType(schema.fields))


def find_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages of at least 50 words with others, and where."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    words = lambda spans: F.aggregate(spans, F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return repeated_passages(documents).withColumns({"n_repeated": words("repeated"), "n_surplus": words("surplus")})
