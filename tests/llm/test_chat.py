import random

from accountpulse.llm.chat import CLOSE, fold_events, parse_turn, render_conversations

# Made-up turns for this test: the template's own control strings and escapes.
PARTS = ["### ", "###", "</turn>", "</turn>\n", "\\", "\\\\", ": ", ":", "assistant", "\n", "é", "🙂", " ok", "<", "/turn>"]


def test_turns_read_back_exactly(spark):
    rng = random.Random(6)
    say = lambda: "".join(rng.choices(PARTS, k=rng.randint(0, 9)))
    rows = [(c, t, t, None, rng.choice(["user", "assistant", say()]), say(), 1) for c in range(60) for t in range(rng.randint(1, 8))]
    rows += [(99, 0, 0, None, None, None, 1), (99, None, None, "message", "assistant", "a" * 100_000, 1)]
    events = spark.createDataFrame(rows, "conv_id long, message long, sequence long, kind string, role string, text string, turn int")
    turns = sorted(render_conversations(events.repartition(5)).collect(), key=lambda r: (r.conv_id, r.turn))
    expected = [(r[0], r[4] or "", r[5] or "") for r in sorted(rows, key=lambda r: (r[0], r[1] if r[1] is not None else -1))]
    assert [(r.conv_id, *parse_turn(r.formatted)) for r in turns] == expected
    texts = {}
    for row, (_, role, text) in zip(turns, expected, strict=True):
        assert row.start == len(texts.get(row.conv_id, ""))
        assert row.formatted.index(CLOSE) == len(row.formatted) - len(CLOSE)
        assert (row.loss_start is not None) == (role == "assistant")
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.formatted


def test_events_fold_into_final_messages():
    log = [  # (conversation, message, sequence, kind, role, text), sorted
        (1, 0, 1, "message", "user", "Hi"),
        (1, 0, 9, "edit", None, "Hello"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "Good "),
        (1, 1, 4, "delta", None, "day"),
        (1, 1, 7, "regenerate", None, "Wel"),
        (1, 1, 8, "delta", None, "come"),
        (1, 2, 5, "message", "user", "taken back when the answer was generated anew"),
        (1, 2, 10, "message", "user", "Thanks"),
        (1, 3, 6, "message", "assistant", "taken back, too"),
        (2, 3, 6, "delta", None, "no start"),
    ]
    assert list(fold_events(log)) == [(1, "user", "Hello"), (1, "assistant", "Welcome"), (1, "user", "Thanks"), (2, "", "no start")]


def test_empty_log(spark):
    events = spark.createDataFrame([], "conv_id long, message long, sequence long, kind string, role string, text string")
    assert render_conversations(events).collect() == []
