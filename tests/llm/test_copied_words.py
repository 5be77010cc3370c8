import random
import re

import pytest

from accountpulse.llm.copied_words import PERIOD, RESIDUES, cut_copied_words

SCHEMA = "doc_id long, text string, n_words string, hash string"


def expected(rows):
    """Cut words by comparing all stretches of 20 words."""
    words = {i: re.findall(r"[^ \t-\r]+", text or "") for i, text in rows}
    seen, found = set(), {}
    for i in sorted(words):
        cut = set()
        for start in range(len(words[i]) - 19):
            stretch = tuple(words[i][start : start + 20])
            if stretch in seen:
                cut |= set(range(start, start + 20))
            seen.add(stretch)
        found[i] = (len(words[i]), len(cut), " ".join(w for k, w in enumerate(words[i]) if k not in cut))
    return found


def run(spark, rows):
    df = spark.createDataFrame([(i, text, "x", "h") for i, text in rows], SCHEMA).repartition(3)
    result = cut_copied_words(df)
    assert result.columns == ["doc_id", "text", "hash", "n_words", "n_removed"]
    return [(r.doc_id, (r.n_words, r.n_removed, r.text)) for r in result.collect() if r.hash == "h"]


def test_residues_cover_all_differences():
    assert {(a - b) % PERIOD for a in RESIDUES for b in RESIDUES} == set(range(PERIOD))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_comparison_of_all_stretches(spark, seed):
    rng = random.Random(seed)
    say = lambda n: [rng.choice("abcdefghijkl") + rng.choice(["a", "é", "O."]) for _ in range(n)]
    passages = [say(n) for n in (19, 20, 21, 22, 33, 150)]
    rows = [(-5, None), (0, ""), (1, " \n "), (2, " ".join(["again"] * 60)), (3, " ".join(say(20_000)))]
    for i in range(10, 310):
        words = say(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            words = words + rng.choice(passages) + say(rng.randint(0, 9))
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
        if i % 20 == 0:
            rows += [(i + 1000, rows[-1][1]), (i + 2000, rows[-1][1])]
    found = run(spark, rows)
    assert len(found) == len(rows) and dict(found) == expected(rows)
    assert sum(removed for _, removed, _ in dict(found).values()) > 5000


def test_rows_that_share_or_lack_an_id(spark):
    text, other = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(1, text), (1, text), (1, other), (2, text + " " + other), (None, text), (None, None)]
    found = sorted(run(spark, rows), key=repr)
    assert found == sorted([(1, (30, 0, text)), (1, (30, 0, text)), (1, (30, 0, other)), (2, (60, 60, "")), (None, (30, 0, text)), (None, (0, 0, ""))], key=repr)


def test_empty_table(spark):
    assert run(spark, []) == []
