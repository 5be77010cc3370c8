"""Token-id files: tokenized documents in id order, packed into 64-bit words.

A file is a row of records, and all of it is little-endian 64-bit words, so a
reader can map it into memory. A record holds:

    magic | documents D | ids N | frames F | D document ids | D id counts |
    F + 1 frame offsets | packed words | end mark

The frame offsets count words from the first packed word; frame ``i`` holds the
ids from ``4096 * i`` on (see :mod:`accountpulse.llm.simple8b`), so any stretch of
ids can be unpacked alone. A null document id is stored as the smallest integer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accountpulse.llm.binary_files import read_files, write_records
from accountpulse.llm.chunks import ChunkTable
from accountpulse.llm.simple8b import pack, unpack
from accountpulse.llm.words import byte_class, small_batches, split_words
from accountpulse.sources.storage import new_location

MAGIC, END = b"TOKENS01", b"TOKENEND"
TOKENIZER_FILE = "word_bpe_49k.json"
_NO_ID = -(2**63)
_RECORD_IDS = 1 << 20
_RECORDS_PER_FILE = 16


class _Encoder:
    """A tokenizer that ignores white space, with its table of distinct chunks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_chunk = ids("One two\nthree") == ids("One") + ids("two") + ids("three")
        self.fold_case = self.by_chunk and ids("ONE Z") == ids("one z")
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.table = ChunkTable(self._encode)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, column: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        column = pc.fill_null(column, "")
        whole = pa.array([not self.by_chunk] * len(column), pa.bool_())
        for token in self.special:  # these match as they are written, also inside a chunk
            whole = pc.or_(whole, pc.match_substring(column, token, ignore_case=True))
        ids, bounds = self.table.ids(split_words(pc.if_else(whole, "", column), byte_class(b" \n"), self.fold_case))
        rows = np.flatnonzero(np.asarray(whole))
        lists = self._encode(column.take(pa.array(rows)).to_pylist()) if len(rows) else []
        counts = np.diff(bounds)
        counts[rows] = [len(x) for x in lists]
        if lists:
            ids = np.insert(ids, np.repeat(bounds[rows], counts[rows]), [i for x in lists for i in x])
        if end_id is not None:
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
        return ids, counts


@lru_cache(maxsize=1)
def _encoder(name: str) -> _Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Encoder(SparkFiles.get(name))


def _records(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """Records of whole documents with about ``_RECORD_IDS`` ids; a longer document has its own."""
    ends = np.cumsum(counts)
    first = 0
    while first < len(counts):
        low = ends[first] - counts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _RECORD_IDS, side="right")))
        words, frames = pack(ids[low : ends[last - 1]])
        sizes = np.array([last - first, ends[last - 1] - low, len(frames) - 1], dtype=np.int64)
        parts = [sizes, doc_ids[first:last].astype(np.int64), counts[first:last].astype(np.int64), frames.astype(np.int64)]
        yield b"".join([MAGIC, *(part.astype("<i8").tobytes() for part in parts), words.astype("<u8").tobytes()])
        first = last


def write_token_files(
    documents: DataFrame, tokenizer_path: str, path: str, doc_id: str = "doc_id", text: str = "text", end_id: int | None = None
) -> None:
    """Tokenize ``text`` and write the ids to files under ``path``, in ascending order of the integer ``doc_id``.

    A null text counts as empty, and ``end_id`` follows each document's ids if
    given. Null document ids come first; rows with equal ids all stay. The
    special tokens' strings in a text are taken as the tokenizer takes them.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            ids, counts = _encoder(name).encode(batch.column(1), end_id)
            for record in _records(np.asarray(pc.fill_null(batch.column(0), _NO_ID)), counts, ids):
                yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    ordered = (
        documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_records(F.col("record"), ordered.mapInArrow(work, "record binary"), path, END, _RECORDS_PER_FILE)


def parse_records(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, id counts and ids of each record of a token-id file."""
    words, at = np.frombuffer(content, dtype="<u8"), 0
    while at < len(words):
        if words[at : at + 1].tobytes() != MAGIC:
            raise ValueError(f"no record at byte {8 * at}")
        documents, total, frames = words[at + 1 : at + 4].astype(np.int64)
        at += 4
        doc_ids = words[at : at + documents].astype(np.int64)
        counts = words[at + documents : at + 2 * documents].astype(np.int64)
        at += 2 * documents + frames + 1
        packed = int(words[at - 1])
        ids = unpack(words[at : at + packed])
        if len(ids) != total or words[at + packed : at + packed + 1].tobytes() != END:
            raise ValueError("damaged record")
        yield doc_ids, counts, ids
        at += packed + 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token-id files under ``path``.

    Columns: ``file``, ``doc_id``, ``file_start`` (ids before the document in its
    file), ``n_tokens`` and ``ids``, the ids as little-endian unsigned 32-bit integers.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                before = 0
                for doc_ids, counts, ids in parse_records(content.as_buffer()):
                    bounds = np.concatenate([[0], np.cumsum(counts)])
                    data = pa.py_buffer(ids.astype("<u4").tobytes())
                    columns = [
                        pa.array([file] * len(counts), pa.string()),
                        pa.array(doc_ids, mask=doc_ids == _NO_ID),
                        pa.array(bounds[:-1] + before),
                        pa.array(counts),
                        pa.Array.from_buffers(
                            pa.binary(), len(counts), [None, pa.py_buffer((4 * bounds).astype(np.int32).tobytes()), data]
                        ),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "file_start", "n_tokens", "ids"])
                    before += int(bounds[-1])

    schema = "file string, doc_id long, file_start long, n_tokens long, ids binary"
    return read_files(spark, path).mapInArrow(work, schema)


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """Turn ``file_start`` of documents read from token-id files into ``start``, the ids before each in all files."""
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("size"), F.min(F.struct("doc_id", "file")).alias("first"))
    # One row per file: the running sum is over a table of as many rows as there are files.
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    start = (F.col("file_start") + F.col("offset")).alias("start")
    return documents.join(offsets, "file").select("*", start).drop("file", "file_start", "offset")


def write_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document into token-id files and read them back; per document its place, size and checksum."""
    path = new_location(spark, "token-files")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path, end_id=2)
    read = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_corpus_start(read.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")
