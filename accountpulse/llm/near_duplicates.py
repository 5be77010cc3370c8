"""Exact Jaccard join of documents on their word shingles, by universe partition.

Two documents link when the sets of their 5-word shingles have a Jaccard
similarity of at least 3/4. Sets that similar differ in at most a seventh of their
joint size. The hashes of all possible shingles are cut into slightly more
segments than that, so similar sets agree in at least one segment.

* Segments depend on the size band of the larger set; a set also serves the next
  band if it may have partners there.
* A segment that tolerates one difference is indexed by its content and by the
  content less each one shingle, and counts twice. How many segments do so follows
  from the number of sets in the band: it costs rows and saves false candidates.
* Shingles that very many documents share select nothing. They are left out of the
  segments, and a set that has too little besides them is indexed with them too.

Similar sets share most of their entries, so the pairs found in the first few shards
are not reported again by the others. Sets that share an index entry form candidate
groups. Sketches, which are small, split these groups before the sets themselves are
sent around, and what is left is verified exactly. Within a group only as many pairs
are compared and reported as it takes to know its components. All work between
documents runs on packed arrays of hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm.components import connected_components
from accountpulse.llm.words import SPACED, gram_hashes, mix, small_batches, split_words, take_runs
from accountpulse.sources.storage import storage_root

SHINGLE = 5
_SHARD_ENTRIES = 2_000_000
_COMMON_BITS = 27  # of the filter for common shingles: 16 MB at any corpus size
_COMMON_FROM = 64  # documents
_FIRST_BAND = 8
_GROUP_SHINGLES = 4_000_000
_GROUP_SKETCHES = 1 << 14
_KNOWN_PAIRS = 1 << 21  # at most so many codes of pairs, 16 MB, go to all tasks; other pairs may come up more than once
_EARLY_PART = 16  # of the shards, the part that is searched first
_BUCKETS = 256
_SMALL_ENTRY = 8  # sets of an index entry up to which each pair is a candidate of its own
_CHANCE = 0.02  # that a set holds a given shingle of another, for the more frequent shingles


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, their bounds, and a 64-bit id of each set.

    A text of fewer than five words has one shingle, its whole sequence of words; one without words has none.
    """
    words = split_words(column, SPACED)
    grams = gram_hashes(words.hashes, SHINGLE)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= SHINGLE:
            sets.append(np.unique(grams[first : last - SHINGLE + 1]))
        else:
            sets.append(gram_hashes(words.hashes[first:last], last - first) if last > first else grams[:0])
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    bounds = np.append(0, np.cumsum(sizes))
    flat = np.concatenate([*sets, grams[:0]])
    sums = np.append(np.uint64(0), np.cumsum(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
    return flat, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))


def sketches(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per set, how many hashes fall into each bucket; sets differ in at least as much as their sketches do."""
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = owners * _BUCKETS + (flat >> np.uint64(20)).astype(np.int64) % _BUCKETS
    counts = np.bincount(at, minlength=(len(bounds) - 1) * _BUCKETS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, _BUCKETS)


def _band(size: int) -> int:
    return max(0, int(size // _FIRST_BAND).bit_length())


def _band_end(band: int) -> int:
    return (_FIRST_BAND << band) - 1


def tolerant_segments(band: int, sets: int) -> int:
    """How many of a band's segments tolerate one difference, at the least cost for so many sets.

    The cost of an index entry is 1, and so is that of a false candidate.
    """
    need, size = 2 * _band_end(band) // 7 + 1, 0.75 * _band_end(band)

    def cost(tolerant: int) -> float:
        exact = need - 2 * tolerant
        content = size / (exact + tolerant)
        return exact * (1 + sets * _CHANCE**content) + tolerant * (content + 2) * (1 + sets * _CHANCE ** max(content - 1, 1))

    return min(range(0, need // 2 + 1, max(1, need // 8)), key=cost)


class Signatures:
    """Index entries of shingle sets, for given numbers of sets by band."""

    def __init__(self, sets_by_band: dict[int, int]):
        self.tolerant = {band: tolerant_segments(band, sets) for band, sets in sets_by_band.items()}

    def _segments(self, values: np.ndarray, band: int, scheme: int, need: int) -> tuple[np.ndarray, bool]:
        """Entries of the first segments that together tolerate ``need - 1`` differences; whether there are enough."""
        if not len(values):
            return values, False
        tolerant = self.tolerant.get(band, 0) if scheme < 2 else 0
        if scheme < 2:  # the hash's upper half picks the segment, so sorted hashes lie segment by segment
            total = 2 * _band_end(band) // 7 + 1
            count = int((total - tolerant) * 1.15) + 2
            segment = ((values >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        else:
            segment = values
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        sizes = np.diff(np.append(starts, len(values)))
        tolerates = segment[starts] < tolerant if tolerant else np.zeros(len(starts), dtype=bool)
        weight = np.cumsum(np.where(tolerates, 2 * (sizes > 1), 1))
        kept = int(np.searchsorted(weight, need)) + 1
        enough = kept <= len(starts)
        starts, sizes, tolerates = starts[:kept], sizes[:kept], tolerates[:kept]
        codes = mix(values * np.uint64(0x9E3779B97F4A7C15))
        ends = int(starts[-1] + sizes[-1])
        sums = np.add.reduceat(codes[:ends], starts)
        place = mix(segment[starts] * np.uint64(256) + np.uint64(4 * band + scheme))
        entries = [mix(sums + place)]
        if tolerates.any():
            inside = np.repeat(tolerates & (sizes > 1), sizes)
            owner = np.repeat(np.arange(len(starts)), sizes)[inside]
            entries.append(mix(sums[owner] - codes[:ends][inside] + place[owner]))
        return np.concatenate(entries), enough

    def of(self, values: np.ndarray, common: np.ndarray) -> np.ndarray:
        """All entries of one set of sorted hashes, of which ``common`` flags those that many documents share."""
        size, entries = len(values), []
        if not size:
            return values
        largest = 4 * size // 3
        for band in range(_band(size), _band(largest) + 1):
            need = (size + min(largest, _band_end(band))) // 7 + 1
            for scheme, kept in enumerate((values[~common], values, values)):
                found, enough = self._segments(kept, band, scheme, need)
                entries.append(found)
                if enough:
                    break
        return np.concatenate(entries)


class _Filter:
    """A bit for each hash value of a fixed number of bits; absent keys may pass."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64((1 << _COMMON_BITS) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def _filter_of(places: DataFrame) -> _Filter:
    """Gather rows of ``place`` (little-endian 32-bit bit numbers) into a filter."""
    bits = np.zeros(1 << (_COMMON_BITS - 3), dtype=np.uint8)
    for (place,) in places.toLocalIterator():
        place = np.frombuffer(place, dtype="<u4")
        np.bitwise_or.at(bits, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
    return _Filter(bits)


def _by_shard(keys: np.ndarray, shards: int, columns: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    """Cut columns into one piece of bytes for each shard of the keys' upper half."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    columns = [column[order] for column in columns]
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        yield i, [column[bounds[i] : bounds[i + 1]].tobytes() for column in columns]


def _map_sets(texts: DataFrame, schema: str, work: Callable[..., Iterator[list]]) -> DataFrame:
    """Apply ``work(ids, hashes, bounds, set_ids)`` to the distinct sets of small batches of ``texts`` (one text column)."""
    names, text = [field.split()[0] for field in schema.split(", ")], texts.columns[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            for columns in work(batch, *shingle_sets(batch.column(batch.num_columns - 1))):
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(run, schema)


def _gather(rows: DataFrame, shards: int, schema: str, work: Callable[[list[pa.RecordBatch]], Iterator[list]]) -> DataFrame:
    """Apply ``work`` to all rows of each shard; shards are sized so that each fits into a task."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work([batch for batch in batches if len(batch)]):
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.repartitionById(shards, F.col("shard")).mapInArrow(run, schema)


def _joined(batches: list[pa.RecordBatch], column: str, kind: str) -> np.ndarray:
    pieces = [value.as_buffer() for batch in batches for value in batch.column(batch.schema.get_field_index(column))]
    return np.concatenate([np.frombuffer(piece, dtype=kind) for piece in pieces] or [np.zeros(0, dtype=kind)])


def _common_shingles(texts: DataFrame, total: int) -> _Filter:
    """A filter of the shingles that many documents share, from counts over all documents."""
    shards = max(1, total // (4 * _SHARD_ENTRIES))
    least = max(_COMMON_FROM, total >> (_COMMON_BITS - 3))  # so that at most one bit in eight is set

    def spread(_, hashes, bounds, set_ids):
        low = (hashes & np.uint64(0xFFFFFFFF)).astype("<u4")
        for shard, (piece,) in _by_shard(hashes, shards, [low]):
            yield [pa.array([shard], pa.int32()), pa.array([piece], pa.binary())]

    def count(batches):
        values = np.sort(_joined(batches, "low", "<u4"))
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, dtype=int)
        often = values[starts[np.diff(np.append(starts, len(values))) >= least]]
        yield [pa.array([np.unique(often & np.uint32((1 << _COMMON_BITS) - 1)).astype("<u4").tobytes()], pa.binary())]

    return _filter_of(_gather(_map_sets(texts, "shard int, low binary", spread), shards, "place binary", count))


def _pair_codes(a: np.ndarray, b: np.ndarray, alone: np.ndarray | bool) -> np.ndarray:
    return mix(mix(a.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)) ^ np.asarray(alone, dtype=np.uint64)


def _candidates(texts: DataFrame, total: int, signatures: Signatures, common) -> DataFrame:
    """Pairs of ids of sets that share an index entry.

    An entry of few sets gives each pair, which then counts ``alone``; one of many
    sets gives the pairs of its smallest id with the others, which stand for all.
    """
    shards = max(1, total // (2 * _SHARD_ENTRIES))
    early = -(-shards // _EARLY_PART)
    context, none = texts.sparkSession.sparkContext, np.zeros(0, dtype=np.uint64)
    found = _matches(texts, shards, range(early), signatures, common, context.broadcast(none)).distinct().checkpoint()
    if early == shards:
        return found
    rows = found.limit(_KNOWN_PAIRS).toArrow()
    known = context.broadcast(_pair_codes(*(np.asarray(rows[name]) for name in ("a", "b", "alone"))))
    return found.union(_matches(texts, shards, range(early, shards), signatures, common, known)).distinct()


def _matches(texts: DataFrame, shards: int, chosen: range, signatures: Signatures, common, known) -> DataFrame:
    """Pairs that the ``chosen`` shards find, less the ``known`` ones; a pair may come from several shards."""

    def spread(_, hashes, bounds, set_ids):
        flags = common.value.has(hashes)
        distinct, first = np.unique(set_ids, return_index=True)
        entries = [signatures.of(hashes[a:b], flags[a:b]) for a, b in zip(bounds[first], bounds[first + 1], strict=True)]
        owners = np.repeat(np.arange(len(first), dtype="<u4"), [len(x) for x in entries])
        flat = np.concatenate([*entries, hashes[:0]])
        for shard, (entry, owner) in _by_shard(flat, shards, [flat.astype("<u8"), owners]):
            if shard in chosen:
                used, place = np.unique(np.frombuffer(owner, dtype="<u4"), return_inverse=True)
                pieces = entry, place.astype("<u4").tobytes(), distinct[used].astype("<u8").tobytes()
                yield [pa.array([shard - chosen.start], pa.int32()), *(pa.array([x], pa.binary()) for x in pieces)]

    def match(batches):
        entries, owners = _joined(batches, "entry", "<u8"), []
        for batch in batches:
            for owner, ids in zip(batch.column(2), batch.column(3), strict=True):
                owners.append(np.frombuffer(ids.as_buffer(), dtype="<u8")[np.frombuffer(owner.as_buffer(), dtype="<u4")])
        if not owners:
            return
        owners, order = np.concatenate(owners), np.argsort(entries)
        entries, owners = entries[order], owners[order]
        same = np.append(False, entries[1:] == entries[:-1])
        shared = same | np.append(same[1:], False)  # most entries belong to one set
        entries, owners = entries[shared], owners[shared]
        order = np.lexsort([owners, entries])
        entries, owners = entries[order], owners[order]
        distinct = np.append(True, (entries[1:] != entries[:-1]) | (owners[1:] != owners[:-1]))[: len(entries)]
        entries, owners = entries[distinct], owners[distinct]
        if not len(entries):
            return
        starts = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
        members = np.diff(np.append(starts, len(entries)))
        first = np.repeat(starts, members)
        star = (first != np.arange(len(owners))) & np.repeat(members > _SMALL_ENTRY, members)
        yield from _edges(owners[first[star]], owners[star], False, known.value)
        last = np.repeat(starts + members, np.where(members > _SMALL_ENTRY, 0, members))
        place = np.flatnonzero(np.repeat(members <= _SMALL_ENTRY, members))
        found = [np.zeros((0, 2), dtype=np.uint64)]
        for step in range(1, _SMALL_ENTRY):
            near = place + step < last
            place, last = place[near], last[near]
            found.append(np.unique(np.stack([owners[place], owners[place + step]], axis=1), axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        yield from _edges(found[:, 0], found[:, 1], True, known.value)

    rows = _map_sets(texts, "shard int, entry binary, owner binary, ids binary", spread)
    return _gather(rows, len(chosen), "a long, b long, alone boolean", match)


def _edges(a: np.ndarray, b: np.ndarray, alone: bool, known: np.ndarray) -> Iterator[list[pa.Array]]:
    pairs = np.unique(np.stack([a, b], axis=1), axis=0)
    pairs = pairs[np.isin(_pair_codes(pairs[:, 0].copy(), pairs[:, 1].copy(), alone), known, invert=True)].view(np.int64)
    yield [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(np.full(len(pairs), alone))]


def _may_link(pairs: DataFrame) -> DataFrame:
    """Keep the pairs whose sizes and sketches allow them to be similar."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8) for i in (2, 3))
            apart = np.abs(one.astype(np.int16) - other).reshape(-1, _BUCKETS).sum(axis=1)
            near = 7 * apart <= np.asarray(batch.column(4))
            yield batch.select([0, 1]).filter(pa.array(near))

    return pairs.mapInArrow(work, "a long, b long")


def link_sketches(sketches: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of sets that connect all sets which pairs of near enough sketches and sizes connect."""
    order = np.argsort(sizes, kind="stable")
    sketches, sizes = sketches[order].astype(np.int16), sizes[order]
    component, links = np.arange(len(sizes)), []
    for one, end in enumerate(np.searchsorted(sizes, 4 * sizes // 3, side="right").tolist()):
        others = one + 1 + np.flatnonzero(component[one + 1 : end] != component[one])
        apart = np.abs(sketches[others] - sketches[one]).sum(axis=1)
        near = others[7 * apart <= sizes[others] + sizes[one]]
        if len(near):
            joined, at = np.unique(component[near], return_index=True)
            links += [(int(order[one]), int(order[other])) for other in near[at]]
            component[np.isin(component, joined)] = component[one]
    return links


def link_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect, without listing all pairs.

    A list of owners for each shingle gives what a set shares with all others at
    once. A set is not tested if it already belongs to the largest component, for
    all sets outside that component are.
    """
    sizes = np.array([len(x) for x in sets])
    starts = np.append(0, np.cumsum(sizes))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes, minlength=len(values))
    firsts = np.cumsum(counts) - counts
    component, members = np.arange(len(sets)), {i: [i] for i in range(len(sets))}
    tested, largest, links = np.zeros(len(sets), dtype=bool), 0, []
    while True:
        left = np.flatnonzero(~tested & (component != largest)).tolist()
        if not left:
            return links
        for one in left:
            if component[one] == largest:
                continue
            tested[one] = True
            held = codes[starts[one] : starts[one + 1]]
            held = held[counts[held] > 1]
            others, shared = np.unique(take_runs(owners, firsts[held], counts[held]), return_counts=True)
            similar = others[4 * shared >= 3 * (sizes[others] + sizes[one] - shared)]
            for other in similar[np.unique(component[similar], return_index=True)[1]].tolist():
                mine, label = int(component[one]), int(component[other])
                if label == mine:
                    continue
                links.append((one, other))
                kept, gone = (mine, label) if len(members[mine]) >= len(members[label]) else (label, mine)
                component[members[gone]] = kept
                members[kept] += members.pop(gone)
                if len(members[kept]) > len(members[largest] if largest in members else ()):
                    largest = kept


def _link_groups(sets: DataFrame, totals: DataFrame, most: int, link: Callable[[list[bytes], np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Edges that ``link`` finds within each ``label`` of ``sets`` (``node``, ``label``, ``size``, ``value``).

    Groups whose ``total`` exceeds ``most`` are cut into blocks, and each two blocks are linked by a call of their own.
    """
    blocks = totals.select("label", F.greatest(F.ceil(F.col("total") / F.lit(most)).cast("int"), F.lit(1)).alias("blocks"))
    parts = (
        sets.join(blocks, "label")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "node", "size", "value")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            nodes, sizes, values = zip(*(row[3:] for row in group), strict=True)
            links = link(list(values), np.array(sizes)) if len(nodes) > 1 else []
            if links:
                ends = [pa.array([nodes[pair[k]] for pair in links], pa.int64()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    keys = ["label", "x", "y"]
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").checkpoint()


def _near_sketches(sets: DataFrame) -> DataFrame:
    """Edges between sets of one ``label`` whose sizes and sketches (``value``) allow them to be similar."""

    def link(values: list[bytes], sizes: np.ndarray) -> list[tuple[int, int]]:
        return link_sketches(np.frombuffer(b"".join(values), dtype=np.uint8).reshape(-1, _BUCKETS), sizes)

    return _link_groups(sets, sets.groupBy("label").agg(F.count(F.lit(1)).alias("total")), _GROUP_SKETCHES, link)


def _verified(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Edges between similar sets among those that ``labels`` puts into one candidate group."""
    low = F.col("node").bitwiseAND(F.lit((1 << _COMMON_BITS) - 1)).cast("int")
    wanted = labels.select(low.alias("bit")).groupBy((F.col("bit") % 4096).alias("part")).agg(F.collect_set("bit").alias("bits"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.asarray(batch.column(0).flatten()).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([places], pa.binary())], ["place"])

    chosen = texts.sparkSession.sparkContext.broadcast(_filter_of(wanted.select("bits").mapInArrow(packed, "place binary")))

    def select(_, hashes, bounds, set_ids):
        distinct, first = np.unique(set_ids, return_index=True)
        kept = chosen.value.has(distinct)
        sets = [hashes[a:b].astype("<u8").tobytes() for a, b in zip(bounds[first[kept]], bounds[first[kept] + 1], strict=True)]
        yield [pa.array(distinct[kept].view(np.int64)), pa.array(sets, pa.binary())]

    def link(values: list[bytes], sizes: np.ndarray) -> list[tuple[int, int]]:
        return link_sets([np.frombuffer(value, dtype="<u8") for value in values])

    sets = _map_sets(texts, "node long, value binary", select).dropDuplicates(["node"]).join(labels, "node")
    links = _link_groups(sets, labels.groupBy("label").agg(F.sum("size").alias("total")), _GROUP_SHINGLES, link)
    chosen.destroy()
    return links


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by similar shingle sets: one row per document with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest document id that links lead to, the document's
    own included. Words are runs of anything but ASCII white space, with A-Z taken as
    a-z. Null, empty and wordless texts have no shingles and link with nothing.
    Repeated rows stay. Sets are told apart by 64-bit hashes.
    """
    storage_root(documents.sparkSession)
    texts = documents.select(F.col(text))
    with_id = documents.select(F.col(doc_id).alias("doc_id"), F.col(text))

    def measure(batch, hashes, bounds, set_ids):
        sketch = pa.array([row.tobytes() for row in sketches(hashes, bounds)], pa.binary())
        yield [batch.column(0).cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(set_ids.view(np.int64)), sketch]

    measured = _map_sets(with_id, "doc_id long, n_shingles long, node long, sketch binary", measure).checkpoint()
    band = F.floor(F.log2(F.floor(F.col("n_shingles") / _FIRST_BAND)) + 1)
    bands = measured.where("n_shingles > 0").groupBy(F.coalesce(band, F.lit(0)).alias("band"))
    counts = bands.agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("total")).collect()
    total = sum(row.total for row in counts)
    common = documents.sparkSession.sparkContext.broadcast(_common_shingles(texts, total))
    pairs = _candidates(texts, total, Signatures({row.band: row.sets for row in counts}), common).checkpoint()
    common.destroy()
    sizes = measured.groupBy("node").agg(F.max("n_shingles").alias("size"))
    sets = measured.groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    one, other = (sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(x * 2)) for x in "ab")
    both = pairs.where("alone").join(one, "a").where("size_a > 0").join(other, "b")
    both = both.where("4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b)")
    alone = _may_link(both.select("a", "b", "aa", "bb", (F.col("size_a") + F.col("size_b")).alias("joint")))
    edges = pairs.where("not alone").select("a", "b").union(alone)
    grouped = connected_components(edges).join(sets.withColumnRenamed("sketch", "value"), "node").checkpoint()
    labels = connected_components(_near_sketches(grouped)).join(sizes, "node").checkpoint()
    linked = connected_components(_verified(texts, labels))
    classes = measured.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    classes = classes.join(linked, "node", "left").withColumn("label", F.coalesce("label", "node")).checkpoint()
    first = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    found = classes.join(first, "label").select("node", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return measured.join(found, "node", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
