"""Alignment of the tokens that two tokenizers cut a text into.

Both tokenizers cut the same bytes, so their tokens line up wherever one of each
ends at the same byte. The work on a batch of texts is columnar: token lists are
flattened, running sums of token lengths give each token's end in its text, and a
hash join on (text, end) finds the ends that both have. Pairs of tokens that end
together are counted in each task, and Spark adds up the counts.

Of two tokens that end together, one is a suffix of the other. So a corpus of any
size has at most as many distinct pairs as the two vocabularies have bytes, which
is what lets :func:`score_links` hand the counts to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from accountpulse.llm.chunks import ChunkTable
from accountpulse.llm.sentencepieces import MODEL_FILE as PIECE_FILE
from accountpulse.llm.sentencepieces import _codec as piece_codec
from accountpulse.llm.words import small_batches, split_spaced, take_runs, text_buffer
from accountpulse.sources.storage import new_location

BYTE_FILE = "byte_bpe_50k.json"
_BATCH = 1 << 19  # bytes of text, or links, that are worked on at a time
_LINK = "struct<a:int,b:int>"
ALIGNMENT = f"struct<n_a:long,n_b:long,n_groups:long,groups:string,links:array<{_LINK}>>"


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are
    written as the characters from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Tokens:
    """The bytes and decimal names of a vocabulary's ids."""

    def __init__(self, lengths: np.ndarray, starts: np.ndarray, data: np.ndarray):
        self.lengths, self.starts, self.data = lengths, starts, data
        self.spans = pa.array(lengths, pa.int64())
        self.names = pa.array(range(len(lengths)), pa.int32()).cast(pa.string())

    def spell(self, ids: pa.ListArray) -> np.ndarray:
        flat = np.asarray(ids.flatten())
        return take_runs(self.data, self.starts[flat], self.lengths[flat])


class _ByteLevel:
    """A byte-level tokenizer with its table of distinct chunks; special tokens' strings are plain text to it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        alphabet = _byte_alphabet()
        special = self.tokenizer.get_added_tokens_decoder()
        spoken = [
            b"" if i in special else bytes(alphabet[c] for c in self.tokenizer.id_to_token(i))
            for i in range(self.tokenizer.get_vocab_size())
        ]
        lengths = np.array([len(x) for x in spoken], dtype=np.int64)
        self.tokens = _Tokens(lengths, np.cumsum(lengths) - lengths, np.frombuffer(b"".join(spoken), dtype=np.uint8))
        self.table = ChunkTable(lambda texts: [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], 500_000)

    def encode(self, column: pa.Array) -> pa.ListArray:
        ids, bounds = self.table.ids(split_spaced(column))
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=1)
def _tokenizers(byte_name: str, piece_name: str):
    pieces = piece_codec(piece_name)
    return _ByteLevel(SparkFiles.get(byte_name)), pieces, _Tokens(pieces.lengths, pieces.starts, pieces.bytes)


def _same_bytes(ids: pa.ListArray, tokens: _Tokens, texts: pa.Array) -> np.ndarray:
    """For each text, whether its tokens' bytes joined are its own."""
    data, offsets = text_buffer(texts)
    bounds = np.asarray(ids.offsets)
    ends = np.append(0, np.cumsum(tokens.lengths[np.asarray(ids.flatten())]))[bounds]
    same = np.diff(ends) == np.diff(offsets)
    if same.all():
        differs = np.append(0, np.cumsum(tokens.spell(ids) != data))[offsets]
        return np.diff(differs) == 0
    rows = np.flatnonzero(same)
    if len(rows):
        chosen = pa.array(rows)
        same[rows] = _same_bytes(ids.take(chosen), tokens, texts.take(chosen))
    return same


def _token_ends(ids: pa.ListArray, tokens: _Tokens) -> pa.Table:
    """For the tokens of all texts, their place ``at`` in the row of all, and ``end``: their text and the byte they end at, packed."""
    flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids)
    total = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(tokens.spans.take(flat))])
    before = total.take(ids.offsets.slice(0, len(ids))).take(text)
    end = pc.add(pc.shift_left(text, pa.scalar(40, pa.int64())), pc.subtract(total.slice(1), before))
    return pa.table({"end": end, "at": pa.array(np.arange(len(flat), dtype=np.int32))})


def _join_groups(ids: pa.Array, names: pa.Array, last: np.ndarray) -> pa.Array:
    """The ids of each group, comma-joined; ``last`` has the place of each group's last token."""
    bounds = pa.array(np.append(np.int32(0), last + np.int32(1)))
    return pc.binary_join(pa.ListArray.from_arrays(bounds, names.take(ids)), ",")


def _align(texts: pa.Array, byte_level: _ByteLevel, pieces, piece_tokens: _Tokens) -> pa.StructArray:
    spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "")
    a_ids, b_ids = byte_level.encode(spaced), pieces.encode(texts)
    fits = _same_bytes(a_ids, byte_level.tokens, spaced) & _same_bytes(b_ids, piece_tokens, spaced)
    if not fits.all():  # texts that don't come back as they were have no tokens
        none = pa.scalar([], a_ids.type)
        a_ids, b_ids = (pc.if_else(pa.array(fits), ids, none) for ids in (a_ids, b_ids))
    a, b = _token_ends(a_ids, byte_level.tokens), _token_ends(b_ids, piece_tokens)
    links = a.join(b, "end", join_type="inner", right_suffix="_b", use_threads=False)
    ends, at_a, at_b = (np.asarray(links[name]) for name in ("end", "at", "at_b"))
    if (ends[1:] < ends[:-1]).any():
        order = np.lexsort([at_b, at_a, ends])
        ends, at_a, at_b = ends[order], at_a[order], at_b[order]
    last = np.append(ends[1:] != ends[:-1], True)[: len(ends)]
    edges = np.arange(len(texts) + 1, dtype=np.int64) << 40
    group_bounds = np.searchsorted(ends[last], edges).astype(np.int32)
    link_bounds = np.searchsorted(ends, edges).astype(np.int32)
    flat_a, flat_b = a_ids.flatten(), b_ids.flatten()
    groups = pc.binary_join_element_wise(
        _join_groups(flat_a, byte_level.tokens.names, at_a[last]), _join_groups(flat_b, piece_tokens.names, at_b[last]), "|"
    )
    pairs = pa.StructArray.from_arrays([flat_a.take(pa.array(at_a)), flat_b.take(pa.array(at_b))], ["a", "b"])
    columns = [
        pc.list_value_length(a_ids).cast(pa.int64()),
        pc.list_value_length(b_ids).cast(pa.int64()),
        pa.array(np.diff(group_bounds).astype(np.int64)),
        pc.binary_join(pa.ListArray.from_arrays(pa.array(group_bounds), groups), ";"),
        pa.ListArray.from_arrays(pa.array(link_bounds), pairs),
    ]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(texts: DataFrame, byte_path: str, piece_path: str, text: str = "text", alignment: str = "alignment") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a SentencePiece model (b) in each text.

    Column ``alignment`` takes the place of ``text``: the number of tokens of each
    tokenizer, the groups that common token ends cut them into, written as
    ``a1,a2|b1;a3|b2``, and the pairs of tokens that end together. Both tokenizers see a
    space before the text. Null and empty texts, and texts whose tokens do not join to
    the same bytes, have no tokens. All rows and other columns stay; a column already
    named ``alignment`` is replaced.
    """
    context = texts.sparkSession.sparkContext
    for path in (byte_path, piece_path):
        context.addFile(path)
    names = os.path.basename(byte_path), os.path.basename(piece_path)
    rows = texts.select(F.col(text).alias("text"), F.struct(*[c for c in texts.columns if c not in (text, alignment)] or [F.lit(None).alias("_none")]).alias("rest"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH):
            column = batch.column(0)
            yield pa.RecordBatch.from_arrays([batch.column(1), _align(column, *_tokenizers(*names))], ["rest", "alignment"])

    schema = T.StructType([rows.schema["rest"], T.StructField("alignment", T._parse_datatype_string(ALIGNMENT))])
    kept = [F.col("rest")[c].alias(c) for c in texts.columns if c not in (text, alignment)]
    return rows.mapInArrow(work, schema).select(*kept, F.col("alignment").alias(alignment))


def _release_tokenizers() -> None:
    """Free what an earlier stage has left in this Python worker."""
    _tokenizers.cache_clear()
    piece_codec.cache_clear()
    pa.default_memory_pool().release_unused()


def _add_up(tables: list[pa.Table]) -> list[pa.Table]:
    return [pa.concat_tables(tables).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])]


def count_links(aligned: DataFrame, alignment: str = "alignment") -> DataFrame:
    """How often each pair of tokens ends together: ``a``, ``b``, ``n``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_tokenizers()
        found: list[pa.Table] = []
        for batch in small_batches(batches, "links", _BATCH):
            a, b = batch.column(0).flatten().flatten()
            found = _add_up([*found, pa.table({"a": a, "b": b, "n": pa.repeat(pa.scalar(1, pa.int64()), len(a))})])
        for table in found:
            yield from table.to_batches()

    links = aligned.select(F.col(f"{alignment}.links").alias("links"))
    return links.mapInArrow(work, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame, alignment: str = "alignment") -> DataFrame:
    """Rate each text's links by the corpus-wide ``counts`` of their pairs.

    Adds ``n_links``, ``n_best`` (links whose pair is the most frequent one of its ``b``
    token, ties included) and ``count_sum``, and drops ``alignment``. Other columns of
    these names are replaced.
    """
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    rated = counts.join(best, "b").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    # At most one row for each byte of the two vocabularies, see above.
    known = aligned.sparkSession.sparkContext.broadcast(rated.toArrow())
    added = ["n_links", "n_best", "count_sum"]
    kept = [c for c in aligned.columns if c not in (alignment, *added)]
    rows = aligned.select(F.col(f"{alignment}.links").alias("links"), F.struct(*kept).alias("rest"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "links", _BATCH):
            links = batch.column(0)
            a, b = links.flatten().flatten()
            table = pa.table({"row": pc.list_parent_indices(links), "a": a, "b": b})
            joined = table.join(known.value, ["a", "b"], join_type="inner", use_threads=False)
            sums = joined.group_by("row", use_threads=False).aggregate([("n", "count"), ("best", "sum"), ("n", "sum")])
            columns = []
            for name in ("n_count", "best_sum", "n_sum"):
                values = np.zeros(len(batch), dtype=np.int64)
                values[np.asarray(sums["row"])] = np.asarray(sums[name])
                columns.append(pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(1), *columns], ["rest", *added])

    schema = T.StructType([rows.schema["rest"], *(T.StructField(name, T.LongType()) for name in added)])
    return rows.mapInArrow(work, schema).select("rest.*", *added)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both tokenizers' tokens in every document, with digests of the groups and scores of the links."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(documents, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    groups = F.col("alignment.groups")
    digest = F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    stored = new_location(spark, "aligned-tokens")
    aligned.select(
        "doc_id", "alignment.n_a", "alignment.n_b", "alignment.n_groups", digest.alias("groups_sha256"), F.struct("alignment.links").alias("alignment")
    ).write.parquet(stored)
    aligned = spark.read.parquet(stored)
    scored = score_links(aligned, count_links(aligned))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
