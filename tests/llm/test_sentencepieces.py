import os
import random

import sentencepiece

from accountpulse.llm.sentencepieces import MODEL_FILE, decode_pieces, encode_pieces

# Made-up strings for these tests: runs of spaces, markers, control characters, emoji and accents.
PARTS = ["the", " ", "  ", "\n", "\t", "▁", "▁▁", "é", "é", "日本", "🙂", "\x00", "\x01", "<s>", "</s>", "<unk>", "<0x0A>", ".", "Word", " ", "　"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(1500)]
    return [None, "", " ", "  ", "\n", "a ", " a", "x" * 20_000, "ab " * 20_000, *texts, *texts[:50]]


def test_equals_the_library(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, ids string")
    rows = decode_pieces(encode_pieces(df, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.id] or ""), repr(texts[row.id])
        assert row.decoded == library.decode(row.ids), repr(texts[row.id])


def test_decodes_any_ids_as_the_library_does(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    lists = [[rng.choice([0, 1, 2, 200, 230, 259, 28705, 300, 5000]) for _ in range(rng.randint(0, 8))] for _ in range(400)]
    df = spark.createDataFrame([(ids,) for ids in [*lists, None]], "ids array<int>")
    for row in decode_pieces(df, path).collect():
        assert row.decoded == library.decode(row.ids or []), row.ids


def test_empty_table(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, MODEL_FILE)
    df = spark.createDataFrame([], "id int, text string")
    assert decode_pieces(encode_pieces(df, path), path).collect() == []
