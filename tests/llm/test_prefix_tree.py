import hashlib
import random
from collections import defaultdict

import pytest

from accountpulse.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def expected(rows, ids):
    """The tree by plain loops over all beginnings."""
    talks = {i: [] for i in ids} | {r[0]: [] for r in rows if r[0] is not None}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    found = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x and y for y in members)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        found.add((convs[0], len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def compare(spark, rows, ids=()):
    others = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), others).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, ids)


@pytest.mark.parametrize("longest", [2, 21])
def test_equals_the_tree_built_by_loops(spark, longest):
    rng = random.Random(longest)
    rows = []
    for conv in range(60):  # made-up turns, few enough to coincide
        for turn in range(rng.randint(1, longest)):
            rows.append((conv * 7, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["a", "a", "a", "é b"]), "x"))
    compare(spark, rows, [3, 1000])


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, None, "user", "first", None), (1, 0, None, None, None), (1, 0, None, None, None),
        (2, 5, "user", "first", None), (2, 7, "", "", None), (2, 7, "b", "", None),
        (-3, 1, "user", "x" * 100_000, None), (None, 1, "user", "no conversation", None),
    ]
    compare(spark, rows)
    compare(spark, [], [])
    compare(spark, [], [5, 6])


def test_many_conversations_that_end_at_one_node(spark):
    compare(spark, [(i, 0, "user", "hello", None) for i in range(0, 3000, 3)])
