"""SentencePiece encoding and decoding of text columns.

The model's pieces never continue across a whitespace marker, so a text splits
into marked words (a run of spaces and what follows it) that are segmented
independently. Each distinct marked word is segmented once per Python worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.chunks import ChunkTable
from accountpulse.llm.words import small_batches, split_marked, take_runs

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"


class _Codec:
    """A loaded model with its chunk table and the bytes of each piece."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
            raise ValueError("this model has pieces that cross whitespace markers")
        plain = [not (self.processor.is_control(i) or self.processor.is_unknown(i)) for i in range(size)]
        spoken = [
            bytes([int(piece[3:-1], 16)]) if self.processor.is_byte(i) else piece.replace(_MARK, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.plain = np.array(plain)
        self.lengths = np.array([len(x) for x in spoken], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spoken), dtype=np.uint8)
        self.table = ChunkTable(self._segment)

    def _segment(self, chunks: list[str]) -> list[list[int]]:
        # The processor itself puts a marker before each text that isn't empty, in place of the chunk's first space.
        lists = self.processor.encode([chunk[1:] for chunk in chunks], num_threads=1)
        return [ids or [self.processor.piece_to_id(_MARK)] for ids in lists]

    def encode(self, column: pa.Array) -> pa.Array:
        column = pc.replace_substring(pc.fill_null(column, ""), _MARK, " ")
        marked = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
        ids, bounds = self.table.ids(split_marked(marked))
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))

    def decode(self, column: pa.Array) -> pa.Array:
        column = pc.fill_null(column, [])
        bounds = np.asarray(column.offsets).astype(np.int64)
        ids = np.asarray(column.values)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        spoken = take_runs(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()
        edges = np.concatenate([[0], np.cumsum(self.lengths[ids])])[bounds].tolist()
        odd = np.concatenate([[0], np.cumsum(~self.plain[ids])])[bounds]
        texts = []
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            try:
                if odd[i + 1] > odd[i]:
                    raise ValueError("control or unknown pieces")
                texts.append(spoken[low + (spoken[low : low + 1] == b" ") : high].decode())
            except ValueError:  # byte pieces that are no UTF-8, too: the processor has rules for them
                texts.append(self.processor.decode(ids[bounds[i] : bounds[i + 1]].tolist()))
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _codec(name: str) -> _Codec:
    with open(SparkFiles.get(name), "rb") as file:
        return _Codec(file.read())


def _share(spark: SparkSession, model_path: str) -> str:
    """Hand the model file to all executors; returns its name there."""
    spark.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encode_pieces(texts: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the model's piece ids of ``text``, without begin and end ids.

    A null or empty text has no ids. All rows and other columns stay as they are;
    a column already named ``ids`` is replaced.
    """
    name = _share(texts.sparkSession, model_path)
    return _with_column(texts, text, ids, T.ArrayType(T.IntegerType(), False), lambda column: _codec(name).encode(column))


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: the text that the model's piece ids in ``ids`` stand for.

    A null or empty list gives an empty text. All rows and other columns stay as
    they are; a column already named ``text`` is replaced.
    """
    name = _share(encoded.sparkSession, model_path)
    return _with_column(encoded, ids, text, T.StringType(), lambda column: _codec(name).decode(column))


def _with_column(df: DataFrame, source: str, target: str, kind: T.DataType, compute) -> DataFrame:
    if source == target:
        raise ValueError("source and target columns must differ")
    rows = df.drop(target)
    schema = T.StructType([*rows.schema.fields, T.StructField(target, kind)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, source):
            made = compute(batch.column(batch.schema.get_field_index(source)))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, target])

    return rows.mapInArrow(work, schema)


def round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; per document the number of ids and digests of ids and text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(documents, model).drop("text")
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
