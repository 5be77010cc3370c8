import random
import re

import numpy as np
import pytest

from accountpulse.llm import components, near_duplicates
from accountpulse.llm.components import connected_components
from accountpulse.llm.near_duplicates import Signatures, link_sketches, near_duplicate_groups, sketches


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 4 * len(a & sets[j]) >= 3 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        first[g] = min(first.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), first[g]) for (doc_id, _), s, g in zip(rows, sets, group, strict=True))


def made_up_documents(seed: int):
    """Random texts of many lengths, copies with a few words changed or cut, and a passage that most texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgÉé", k=3))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "One", "one", "one two", "a b c d e", "A b c d e"]
    for _ in range(60):
        base = [word() for _ in range(rng.choice([3, 6, 9, 15, 40, 120, 400]))] + passage * rng.randint(0, 1)
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: rng.randint(len(copy) * 3 // 4, len(copy))]))
    rows = list(enumerate(texts + texts[:30]))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"_COMMON_FROM": 3, "_GROUP_SHINGLES": 500},
        {"_CHANCE": 0.5, "_SHARD_ENTRIES": 3000},
        {"_SHARD_ENTRIES": 500, "_GROUP_SKETCHES": 5, "_KNOWN_PAIRS": 20},
    ],
)
def test_equals_comparing_all_pairs(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rows = made_up_documents(len(settings))
    df = spark.createDataFrame([(i, 1, t) for i, t in rows], "doc_id long, node int, text string").repartition(3)
    assert sorted(map(tuple, near_duplicate_groups(df).collect())) == brute_force(rows)


def test_similar_sets_always_share_an_entry():
    rng = np.random.default_rng(2)
    for sets in (10, 10**13):
        signatures = Signatures(dict.fromkeys(range(12), sets))
        for _ in range(3000):
            size = int(rng.integers(1, 200))
            shared = np.sort(rng.integers(0, 2**64 - 1, size, dtype=np.uint64))
            rest = int(rng.integers(0, size // 3 + 1))
            cut = int(rng.integers(0, rest + 1))
            other = rng.integers(0, 2**64 - 1, rest, dtype=np.uint64)
            a, b = np.sort(np.append(shared, other[:cut])), np.sort(np.append(shared, other[cut:]))
            often = rng.random() < 0.7
            found = [set(signatures.of(x, (x % np.uint64(3) > 0) & often).tolist()) for x in (a, b)]
            assert found[0] & found[1]
    assert Signatures({5: 10**13}).tolerant[5] > Signatures({5: 10}).tolerant[5] == 0


def test_components_of_long_chains(spark):
    nodes = random.Random(1).sample(range(10**6), 300)
    edges = spark.createDataFrame([(nodes[i], nodes[i + 1]) for i in range(299) if i % 100 != 99] + [(5, 5)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert len(labels) == 300
    assert [len({labels[n] for n in nodes[i : i + 100]}) for i in (0, 100, 200)] == [1, 1, 1]
    assert len(set(labels.values())) == 3


def test_rounds_label_graphs_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "FEW_EDGES", 20)
    test_components_of_long_chains(spark)


def test_small_graphs_take_few_jobs(spark):
    edges = spark.createDataFrame([(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(1000)], "a long, b long")
    spark.sparkContext.setJobGroup("small graph", "")
    try:
        assert connected_components(edges).select("label").distinct().count() == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small graph")) < 15


def test_shards_do_not_repeat_the_pairs_of_others(spark, monkeypatch):
    rng, gather, reported = random.Random(3), near_duplicates._gather, []

    def noted(rows, shards, schema, work):
        found = gather(rows, shards, schema, work)
        if "alone" in schema:
            found = found.checkpoint()
            reported.append((shards, found))
        return found

    monkeypatch.setattr(near_duplicates, "_gather", noted)
    monkeypatch.setattr(near_duplicates, "_SHARD_ENTRIES", 500)
    texts = [[str(rng.random()) for _ in range(300)] for _ in range(100)]
    rows = [(i, " ".join(text[cut:])) for i, text in enumerate(texts) for cut in (0, 1)]
    near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(shards for shards, _ in reported) > 50
    assert 100 <= sum(found.count() for _, found in reported) < 500


def test_sketches_split_groups_like_comparing_all_pairs():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 2**64 - 1, int(rng.integers(1, 600)), dtype=np.uint64)
        sets += [np.sort(base[: int(rng.integers(len(base) * 3 // 4, len(base) + 1))]) for _ in range(3)]
    sizes = np.array([len(x) for x in sets])
    found = sketches(np.concatenate(sets), np.append(0, np.cumsum(sizes))).astype(int)
    near = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if 7 * np.abs(found[i] - found[j]).sum() <= sizes[i] + sizes[j] and 4 * min(sizes[i], sizes[j]) >= 3 * max(sizes[i], sizes[j])
    ]
    links = link_sketches(found.astype(np.uint8), sizes)
    assert len(links) < len(near)
    expected, linked = (components.label_nodes(*np.array(pairs).T) for pairs in (near, links))
    assert [x.tolist() for x in expected] == [x.tolist() for x in linked]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
