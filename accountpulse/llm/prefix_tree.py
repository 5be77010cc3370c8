"""The tree of shared beginnings of conversations, built by halving its depth.

A tree whose depth is up to ``2**k`` is cut at half depth into an upper tree and the
lower trees that hang below the cut, and each of these is cut again. All cuts of one
level are worked on at once, so the number of steps grows with the logarithm of the
longest conversation.

On the way down, blocks of 1, 2, 4 and more turns get names, and the name of a
beginning at a cut is made of the name at the cut above and that of the block
between. On the way up, the totals of each lower tree are grafted onto its cut node
and all nodes above it in the upper tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountpulse.sources.storage import storage_root

_IDS_IN_PIECE = 1 << 16


def _name(*parts: Column) -> Column:
    """A 16-byte name for a sequence of names or texts."""
    return F.unhex(F.md5(F.concat(*parts)))


def _beginnings(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, int]:
    """Each beginning of each conversation: ``node`` (its name), ``parent``, ``level`` (1 for the root), the last text's length.

    Also returns the largest level. A conversation is read in order by one task, in
    Spark's windows, which spill.
    """
    spoken = turns.select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).where("conv_id is not null")
    kind_of_turn = spoken.schema["turn"].dataType
    roots = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
    roots = roots.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(kind_of_turn).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "text")
    rows = spoken.union(roots).select(
        "conv_id",
        F.row_number().over(in_order).alias("level"),
        _name(F.unhex(F.md5("role")), F.unhex(F.md5("text"))).alias("block0"),
        F.length("text").cast("long").alias("chars"),
    ).checkpoint()
    deepest = rows.agg(F.max("level")).first()[0] or 0

    by_level = Window.partitionBy("conv_id").orderBy("level")
    before = lambda column, distance: F.lag(column, distance).over(by_level)
    halvings = range(1, max(deepest, 1).bit_length())
    for k in halvings:
        half = 1 << k - 1
        rows = rows.withColumn(f"left{k}", before(f"block{k - 1}", half))
        rows = rows.withColumn(f"block{k}", F.when(F.col("level") % (2 * half) == 0, _name(F.col(f"left{k}"), F.col(f"block{k - 1}"))))
    rows = rows.withColumn("node", F.lit(None).cast("binary"))
    for k in reversed([0, *halvings]):
        size = 1 << k
        rows = rows.withColumn("above", before("node", size))
        named = F.when(F.col("level") == size, F.col(f"block{k}")).otherwise(_name(F.col("above"), F.col(f"block{k}")))
        rows = rows.withColumn("node", F.when(F.col("level") % (2 * size) == size, named).otherwise(F.col("node")))
    last = F.lead("level").over(by_level).isNull()
    return rows.select("conv_id", "level", "node", before("node", 1).alias("parent"), "chars", last.alias("is_end")).checkpoint(), deepest


def _grafted(nodes: DataFrame, beginnings: DataFrame, deepest: int, totals: list[str]) -> DataFrame:
    """Turn each node's own values in ``totals`` into sums over its subtree."""
    for k in range(max(deepest - 1, 0).bit_length()):
        half = 1 << k
        # The tops of the lower trees add up to what each cut node gains. A top's conversation also passes the nodes above it.
        tops = nodes.where((F.col("level") - 1) % (2 * half) == half)
        gains = tops.groupBy("parent").agg(
            F.min("conv_id").alias("conv_id"), F.min(F.col("level") - 1).alias("cut"), *[F.sum(c).alias(f"more_{c}") for c in totals]
        )
        upper = beginnings.where(F.shiftright(F.col("level") - 1, k) % 2 == 0)
        upper = upper.select("conv_id", "node", F.shiftleft(F.shiftright(F.col("level") - 1, k) + 1, k).alias("cut"))
        gains = upper.join(gains, ["conv_id", "cut"]).groupBy("node").agg(*[F.sum(f"more_{c}").alias(f"more_{c}") for c in totals])
        added = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in totals}
        nodes = nodes.join(gains, "node", "left").withColumns(added).select(*nodes.columns).checkpoint()
    return nodes


def _digest_ends(beginnings: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in order.

    Ids are joined in pieces by range, so that a node at which very many conversations
    end is spread over tasks; one task then only hashes its pieces, one after another.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _IDS_IN_PIECE):
                nodes, ids = batch.slice(start, _IDS_IN_PIECE).columns
                names = np.array(nodes.to_pylist(), dtype="S16")
                bounds = np.append(np.flatnonzero(np.append(True, names[1:] != names[:-1])), len(names)).astype(np.int32)
                pieces = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), ids.cast(pa.string())), ",")
                first = pa.array(bounds[:-1])
                yield pa.RecordBatch.from_arrays([nodes.take(first), ids.take(first), pieces], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if node != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ends = beginnings.where("is_end").select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ends.mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (the first turns) of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns are ordered by ``turn``, those without one first, and
    ties by role and text, so repeated rows are repeated turns. A null role or text is
    empty, and rows without ``conv_id`` are left out. ``conversations`` may name more
    ``conv_id``, which have no turns. Without any conversation there are no rows.

    A node is known by the smallest ``conv_id`` that begins so and its ``depth`` in
    turns; the root, at depth 0, is the beginning of all. ``saved_tokens`` counts the
    characters that conversations in the subtree share with others: for each node, those
    of its last text times all its conversations but one. ``ends_sha256`` tells which
    conversations end at the node.
    """
    storage_root(turns.sparkSession)
    beginnings, deepest = _beginnings(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    nodes = beginnings.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("level").alias("level"),
        F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("chars").alias("chars"),
    ).checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars"),
    }).checkpoint()
    totals = _grafted(own, beginnings, deepest, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = totals.join(parents, "parent", "left").join(_digest_ends(beginnings), "node", "left")
    return full.select(
        "conv_id", (F.col("level") - 1).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
