import random
import re

import pytest

from accountpulse.llm import contamination
from accountpulse.llm.contamination import find_benchmark, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item_text in items:
        item = words(item_text)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


def made_up_tables(seed: int):
    """Random texts over few words, so that windows repeat, with passages copied from items."""
    rng = random.Random(seed)
    say = lambda n: "".join(rng.choice(["The", "of", "é", "7", "x-y", "AND", "日本", "w1", "w2"]) + rng.choice([" ", ". ", "\n"]) for _ in range(n))
    items = [(i, say(rng.choice([0, 1, 3, 12, 13, 14, 40]))) for i in range(40)]
    items += [(None, say(20)), (77, None), (5, items[5][1]), (90, items[6][1])]
    docs = [None, "", "...", say(5000)]
    for _ in range(300):
        parts = [say(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            copied = words(rng.choice(items)[1])
            first = rng.randint(0, len(copied))
            parts += [" ".join(copied[first : first + rng.randint(1, 30)]), " ", say(rng.randint(0, 60))]
        docs.append("".join(parts))
    return docs + docs[:20], items


@pytest.mark.parametrize("block_bytes", [64 << 20, 600])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "_BLOCK_BYTES", block_bytes)
    docs, items = made_up_tables(block_bytes)
    df = spark.createDataFrame(list(enumerate(docs)), "items int, text string").withColumnRenamed("items", "id")
    found = find_benchmark(df, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("*", is_contaminated().alias("flag")).collect()
    assert len(rows) == len(docs)
    for row in rows:
        n_words, n_hit, names = brute_force(docs[row.id], items)
        assert (row.n_words, row.n_hit, row["items"]) == (n_words, n_hit, names)
        assert sum(s.end - s.start for s in row.hit_spans) == n_hit
        assert row.flag == (n_hit > 0 and 20 * n_hit >= n_words)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark(docs, items).collect()] == [(2, 0)]
    assert find_benchmark(docs.limit(0), items).collect() == []
