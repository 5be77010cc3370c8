import random
import re

import numpy as np
import pytest

from accountpulse.llm import repeats
from accountpulse.llm.repeats import cut_passages, repeated_passages


def windows(words):
    return {tuple(words[i : i + 50]) for i in range(len(words) - 49)}


@pytest.mark.parametrize("seed", [1, 2])
def test_finds_exactly_the_documents_that_share_passages(spark, seed):
    rng = random.Random(seed)
    say = lambda n: [rng.choice("abcdefghijkl") + rng.choice("aeiou") for _ in range(n)]
    passages = [say(n) for n in (49, 50, 51, 60, 60, 200)]
    docs = [[], say(10), say(49), say(3000)]
    for _ in range(250):
        words = say(rng.randint(0, 120))
        for _ in range(rng.randint(0, 2)):
            words = words + rng.choice(passages) + say(rng.randint(0, 70))
        docs.append(words)
    texts = [None] + [" ".join(words).capitalize() + rng.choice(["", ".", "\n"]) for words in docs]
    words = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, surplus string")
    found = repeated_passages(df.repartition(4)).cache()
    rows = {r.doc_id: r for r in found.collect()}
    own = [windows(w) for w in words]
    count = {}
    for one in own:
        for window in one:
            count[window] = count.get(window, 0) + 1
    assert sorted(rows) == [i for i, one in enumerate(own) if any(count[w] > 1 for w in one)]
    for doc_id, row in rows.items():
        spans = [range(s.start, s.end) for s in row.repeated]
        for i in range(len(words[doc_id]) - 49):
            if count[tuple(words[doc_id][i : i + 50])] > 1:
                assert any(i + 25 in span for span in spans)
        assert all(len(span) >= 50 for span in spans)
    kept = {r.doc_id: r for r in cut_passages(df, found).collect()}
    assert len(kept) == len(texts) and kept[0].text is None and kept[1].surplus == "x"
    before = [" ".join(one) for one in words]
    after = [" ".join(re.findall(r"\w+", (kept[i].text or "").lower())) for i in range(len(texts))]
    for passage in map(" ".join, passages[1:]):
        assert sum(passage in text for text in before) > 1 >= sum(passage in text for text in after) > 0
    assert sum(len(kept[i].text or "") for i in kept) < sum(len(t or "") for t in texts)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    found = repeated_passages(df)
    assert found.collect() == [] and cut_passages(df, found).collect() == []


def test_all_copies_but_the_first_are_surplus_beside_an_earlier_variant(spark):
    """An earlier notice with another name filled in has the same grams, but not the passage."""
    rng = random.Random(3)
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    notice = say(60)
    variant = notice[:30] + ["other"] + notice[31:]
    docs = [say(60) + (notice if i else variant) + say(60) for i in range(200)]
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string")
    found = {r.doc_id: ([tuple(s) for s in r.repeated], [tuple(s) for s in r.surplus]) for r in repeated_passages(df).collect()}
    assert found == {i: ([(60, 120)], [(60, 120)] if i > 1 else []) for i in range(1, 200)}


def test_copies_of_one_passage_are_spread_over_ranges(spark, monkeypatch):
    rng = random.Random(4)
    say = lambda n: [rng.choice("abcdefghijkl") + rng.choice("aeiou") for _ in range(n)]
    hot, rare = say(55), say(70)
    docs = [say(rng.randint(0, 60)) + (rare if i % 100 == 7 else hot) + say(rng.randint(0, 60)) for i in range(1500)]
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string").repartition(4).cache()
    sizes = [len(np.frombuffer(r.docs, dtype="<i8")) for r in repeats.suffix_array(df, 16).collect()]
    assert sum(sizes) >= 1485 * 6 and max(sizes) < sum(sizes) / 5
    in_one = {r.doc_id: r for r in repeated_passages(df).collect()}
    monkeypatch.setattr(repeats, "_SHARD_TEXT", 20_000)
    assert {r.doc_id: r for r in repeated_passages(df).collect()} == in_one
    assert len(in_one) == 1500 and [i for i in in_one if not in_one[i].surplus] == [0, 7]


def test_rows_that_share_an_id_but_not_the_text(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, passage), (2, f"own {passage}"), (2, "short"), (2, None)], "doc_id long, text string")
    found = cut_passages(df, repeated_passages(df))
    assert sorted((r.doc_id, r.text or "") for r in found.collect()) == [(1, passage), (2, ""), (2, "own "), (2, "short")]
