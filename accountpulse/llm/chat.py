"""Chat transcripts from event logs, rendered for training.

A conversation is logged as events: a message begins with its text, grows by
streamed deltas, and may be edited or generated anew. Events are partitioned by
conversation and sorted by message and sequence, so that one pass with the state of
a single message folds them into final messages and renders these in turn.

In the rendered text a turn reads ``### role: text</turn>`` and a line break.
Backslashes and control strings inside roles and texts are escaped, so the template
can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>\n"
KINDS = ("message", "delta", "edit", "regenerate")
_CONTROL = re.compile(r"\\|(?<=##)#|(?<=<)/turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into each control string of ``text``, and before each backslash."""
    return _CONTROL.sub(lambda found: "\\" + found[0], text)


def escape_role(role: str) -> str:
    return escape(role).replace(BETWEEN, BETWEEN[0] + "\\" + BETWEEN[1])


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def fold_events(events: Iterable[tuple]) -> Iterator[tuple]:
    """Final messages ``(conversation, role, text)`` from events sorted by conversation, message and sequence.

    Each event is ``(conversation, message, sequence, kind, role, text)``. Starting a
    message anew ("regenerate") also takes back all later messages' events up to then.
    """
    for conversation, log in groupby(events, key=lambda event: event[0]):
        taken_back = None  # the latest sequence at which an earlier message was generated anew
        for _, own in groupby(log, key=lambda event: event[1]):
            role, parts, latest = None, None, taken_back
            for _, _, sequence, kind, said_by, text in own:
                if taken_back is not None and sequence is not None and sequence < taken_back:
                    continue
                if kind == "message" and parts is not None:  # another row for the same turn is a turn of its own
                    yield conversation, role or "", "".join(parts)
                    role, parts = None, None
                role = said_by if said_by is not None else role
                if kind == "delta" and parts is not None:
                    parts.append(text or "")
                else:
                    parts = [text or ""]
                if kind == "regenerate" and sequence is not None:
                    latest = sequence if latest is None else max(latest, sequence)
            taken_back = latest
            if parts is not None:
                yield conversation, role or "", "".join(parts)


def render_conversations(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Fold an event log into rendered turns, in order within each conversation and partition.

    ``events`` has ``conv_id``, ``message`` (the turn's place), ``sequence`` (of the
    event), ``kind`` (one of ``KINDS``; null is "message"), ``role`` and ``text``. Returns ``conv_id``,
    ``turn`` from 0, ``start`` (code points of the conversation before the turn),
    ``formatted``, and the range ``loss_start``, ``loss_end`` within ``formatted`` to
    learn from, null for other roles than ``learn_from``. The conversation's text is
    its turns' texts joined. Null roles and texts count as empty; null places come
    first; ties go by role and text. Events without a conversation id form one.
    """
    keys = ["conv_id", "message", "sequence", "role", "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in range(0, len(batch), 1000):
                yield from zip(*(column.to_pylist() for column in batch.slice(part, 1000).columns), strict=True)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size, last, turn, start = [], 0, (), 0, 0
        for conversation, role, text in fold_events(rows(batches)):
            if last != (conversation,):
                last, turn, start = (conversation,), 0, 0
            head, body = OPEN + escape_role(role) + BETWEEN, escape(text)
            span = (len(head), len(head) + len(body)) if role == learn_from else (None, None)
            made.append((conversation, turn, start, head + body + CLOSE, *span))
            turn, start, size = turn + 1, start + len(made[-1][3]), size + len(made[-1][3])
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*made, strict=True), types, strict=True)], names)
                made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*made, strict=True), types, strict=True)], names)

    names = ["conv_id", "turn", "start", "formatted", "loss_start", "loss_end"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    schema = "conv_id long, turn long, start long, formatted string, loss_start long, loss_end long"
    kind = F.coalesce("kind", F.lit("message")).alias("kind")
    ordered = events.select(F.col("conv_id").cast("long"), "message", "sequence", kind, "role", "text")
    return ordered.repartition("conv_id").sortWithinPartitions(*keys).mapInArrow(work, schema)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    if not (formatted.startswith(OPEN) and formatted.endswith(CLOSE)):
        raise ValueError("not a rendered turn")
    role, text = formatted[len(OPEN) : -len(CLOSE)].split(BETWEEN, 1)
    return unescape(role), unescape(text)


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Read rendered turns back; per conversation the number of turns, digests of all turns and of what is learned from.

    ``rendered`` comes straight from :func:`render_conversations`, whose partitions
    hold whole conversations in order; the digests grow turn by turn.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found = []
        for conversation, own in groupby(turns, key=lambda row: row[0]):
            count, chars, learned, all_turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for _, _, _, formatted, low, high in own:
                role, text = parse_turn(formatted)
                all_turns.update(f"{role}\n{text}\n".encode())
                if low is not None:
                    text = unescape(formatted[low:high])
                    loss.update(text.encode())
                    learned += len(text)
                count, chars = count + 1, chars + len(formatted)
            found.append((conversation, count, all_turns.hexdigest(), learned, loss.hexdigest(), chars))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)], names)
                found = []
        if found:
            columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rendered.mapInArrow(work, schema)
