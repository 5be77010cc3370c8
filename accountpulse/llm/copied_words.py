"""Removal of word sequences that occurred before, with anchors chosen by a difference cover.

Whether a stretch of 20 words occurred before needs a comparison with every other
stretch, but few need to be looked at. Only sequences of 8 words that begin at
positions 0, 1, 3 or 9 of each 13 words are hashed. The differences of these four
residues cover all residues modulo 13, so two equal stretches of 20 words, wherever
they begin, share such an anchor at the same distance from their starts. Around
anchors that occur more than once, the stretches are extended to their full 20 words
and compared with all others, and all but the first one of each kind are removed.

Texts that are copies of a whole earlier text need no such comparison; their digests
tell. Each task compares what it holds before anything is shuffled. So a passage that a
third of all documents share sends one row for each batch of texts, not one for each
document, to the task that settles which one is first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.words import SPACED, Words, gram_hashes, mix, small_batches, split_words, take_runs

WINDOW, PERIOD, RESIDUES = 20, 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
_BATCH_BYTES = 1 << 22
_TAGS = 1 << 16  # enough to tell the few texts apart that may share an id
# What changes least from row to row comes first, and what changes most comes last, which halves the shuffled size.
_PLACES = "doc_id long, tag int, known boolean, hash long, start int"


def _words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a batch, the text of each, and its position in that text."""
    words = split_words(column, SPACED, fold_case=False)
    owners = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    return words, owners, np.arange(len(owners)) - words.bounds[owners]


def _runs(owners: np.ndarray, size: int) -> np.ndarray:
    """For each of the first words, whether ``size`` words from it on belong to one text."""
    return owners[: max(0, len(owners) - size + 1)] == owners[size - 1 :]


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of moderate size, without the rows that have no id or a null in the last column."""
    for batch in small_batches(batches, "text", _BATCH_BYTES):
        wanted = pc.and_(batch.column(0).is_valid(), batch.column(batch.num_columns - 1).is_valid())
        if wanted.true_count:
            yield batch.filter(wanted)


def _spread(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes for rows that need no comparison any more."""
    return mix(mix(ids.view(np.uint64)) ^ starts.view(np.uint64))


def _batch(ids: np.ndarray, tags: np.ndarray, known: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(x) for x in (ids, tags, known, hashes.view(np.int64), starts.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "known", "hash", "start"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes at cover positions. Those that the batch has twice are known to repeat; one of each goes on under its hash."""
    for batch in _identified(batches):
        words, owners, starts = _words(batch.column(2))
        inside = _runs(owners, ANCHOR)
        chosen = np.flatnonzero(inside & np.isin(starts[: len(inside)] % PERIOD, RESIDUES))
        hashes = gram_hashes(words.hashes, ANCHOR)[chosen]
        ids, tags = (np.asarray(batch.column(i))[owners[chosen]] for i in (0, 1))
        # 48 bits will do: equal by chance, an anchor only costs a comparison.
        hashes &= np.uint64((1 << 48) - 1)
        _, first, numbers, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        other = np.ones(len(hashes), dtype=bool)
        other[first] = False
        yield _batch(ids, tags, counts[numbers] > 1, np.where(other, _spread(ids, starts[chosen]), hashes), starts[chosen])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full stretches around repeated anchors. Of equal ones only the batch's first is left to compare; the rest is known to be copied."""
    for batch in _identified(batches):
        words, owners, starts = _words(batch.column(2))
        inside = _runs(owners, WINDOW)
        anchors = batch.column(3)
        at = np.asarray(anchors.flatten()) + np.repeat(words.bounds[:-1], np.diff(np.asarray(anchors.offsets)))
        near = np.zeros(len(owners) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(at - PERIOD + 1, words.bounds[owners[at]]), 1)
        np.add.at(near, at + 1, -1)
        chosen = np.flatnonzero(inside & (np.cumsum(near)[: len(inside)] > 0))
        hashes = gram_hashes(words.hashes, WINDOW)[chosen]
        ids, tags = (np.asarray(batch.column(i))[owners[chosen]] for i in (0, 1))
        starts = starts[chosen]
        order = np.lexsort([tags, starts, ids, hashes])
        ordered = hashes[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        first = np.empty_like(order)
        first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        known = (ids != ids[first]) | (starts != starts[first]) | (tags != tags[first])
        rows = np.flatnonzero(known | (first == np.arange(len(first))))
        yield _batch(ids[rows], tags[rows], known[rows], np.where(known, _spread(ids, starts), hashes)[rows], starts[rows])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of copied stretches, with the number of words before and of those removed.

    All words go from a text that is a copy, if it has a full stretch.
    """
    for batch in small_batches(batches, "text", _BATCH_BYTES):
        words, owners, _ = _words(batch.column(2))
        copied = batch.column(4).fill_null([])
        at = np.asarray(copied.flatten()) + np.repeat(words.bounds[:-1], np.diff(np.asarray(copied.offsets)))
        covered = np.zeros(len(owners) + 1, dtype=np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW, -1)
        whole = np.asarray(batch.column(3)) & (np.diff(words.bounds) >= WINDOW)
        keep = (np.cumsum(covered)[:-1] == 0) & ~whole[owners]
        lengths = (words.ends - words.starts)[keep] + 1
        text = take_runs(np.append(words.data, np.uint8(32)), words.starts[keep], lengths)
        ends = np.cumsum(lengths)
        text[ends - 1] = 32  # what follows a word becomes a space, and goes after a text's last word
        kept = np.bincount(owners[keep], minlength=len(batch))
        last = np.cumsum(kept)[kept > 0] - 1
        text = np.delete(text, ends[last] - 1)
        sizes = np.zeros(len(batch), dtype=np.int64)
        sizes[kept > 0] = np.diff(np.append(0, ends[last])) - 1
        offsets = np.append(0, np.cumsum(sizes))
        texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())
        count = np.diff(words.bounds)
        columns = [texts, pa.array(count.astype(np.int64)), pa.array((count - kept).astype(np.int64))]
        yield pa.RecordBatch.from_arrays([*batch.columns[5:], *columns], [*batch.schema.names[5:], "kept", "n_words", "n_removed"])


def _by_text(places: DataFrame, keep: Column, name: str) -> DataFrame:
    """The starts of the rows to ``keep``, as one list for each text."""
    return places.where(keep).groupBy("doc_id", "tag").agg(F.collect_list("start").alias(name))


def cut_copied_words(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a stretch of 20 words which also starts earlier.

    Earlier is a smaller ``doc_id``, or an earlier start in the same document. Words
    are runs of anything but ASCII white space, compared as they are. ``text`` becomes
    the words that are left, joined by single spaces (empty for null texts), and
    ``n_words`` and ``n_removed`` are added; other columns of these names are replaced.
    All rows stay. Equal rows are one document. Different texts with the same id are
    ordered by the starts of their stretches, then by a hash. Texts without an id stay
    whole, and others are not compared with them.
    """
    added = ["n_words", "n_removed"]
    rest = [F.col(c).alias(f"_{i}") for i, c in enumerate(documents.columns) if c not in (doc_id, text, *added)]
    tag = F.pmod(F.xxhash64(text), F.lit(_TAGS)).cast("int")
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), tag.alias("tag"), F.col(text).alias("text"), *rest)
    digests = texts.where("doc_id is not null").select("doc_id", "tag", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    whole = digests.join(first, "digest").where("doc_id > first").select("doc_id", "tag", F.lit(True).alias("whole")).distinct()
    # All joins are left joins from the same columns, so that they use one shuffle of the texts.
    compared = texts.select("doc_id", "tag", "text")
    others = compared.join(whole, ["doc_id", "tag"], "left")
    others = others.select("doc_id", "tag", "text", F.when(F.col("whole").isNull(), True).alias("unlike"))

    same = Window.partitionBy("hash")
    anchors = others.mapInArrow(_anchors, _PLACES).withColumn("count", F.count(F.lit(1)).over(same))
    near = _by_text(anchors, F.expr("known or count > 1"), "anchors")
    around = compared.join(near, ["doc_id", "tag"], "left").select("doc_id", "tag", "text", "anchors")
    ranked = around.mapInArrow(_stretches, _PLACES).withColumn("rank", F.rank().over(same.orderBy("doc_id", "start", "tag")))
    copied = _by_text(ranked, F.expr("known or rank > 1"), "copied")

    joined = texts.join(copied, ["doc_id", "tag"], "left").join(whole, ["doc_id", "tag"], "left")
    more = [c for c in texts.columns if c not in ("doc_id", "tag", "text")]
    is_whole = F.coalesce("whole", F.lit(False)).alias("whole")
    joined = joined.select("doc_id", "tag", "text", is_whole, "copied", F.col("doc_id").alias("_doc_id"), *more)
    fields = [T.StructField("_doc_id", T.LongType()), *(texts.schema[c] for c in more)]
    fields += [T.StructField("kept", T.StringType()), *(T.StructField(c, T.LongType()) for c in added)]
    numbers = {c: f"_{i}" for i, c in enumerate(documents.columns)} | {doc_id: "_doc_id", text: "kept"}
    kept = [F.col(numbers[c]).alias(c) for c in documents.columns if c not in added]
    return joined.mapInArrow(_cut, T.StructType(fields)).select(*kept, *added)


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut copied words from every document; per document the number of words, those removed, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return cut_copied_words(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
