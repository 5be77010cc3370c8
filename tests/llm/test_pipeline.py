"""Each stage of the corpus pipeline on small tables that the tests make up."""

import random

import pytest
import sentencepiece

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def say(rng, count, of=400):
    return " ".join(f"w{rng.randrange(of)}" for _ in range(count))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)


def kept(df):
    return {row.doc_id: row for row in df.collect()}


def test_quality_stage_drops_junk_and_texts_without_words(spark, tmp_path):
    rng = random.Random(1)
    good = [(i, say(rng, 200)) for i in range(80)]
    junk = [(100 + i, " ".join(f"{rng.random()}##" for _ in range(100))) for i in range(10)]
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [*good, *junk, (200, None), (201, " ")])
    found = pipeline.keep_good_text(spark, docs, str(tmp_path))
    assert found.columns == docs.columns and set(kept(found)) == set(range(80))


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark):
    rng = random.Random(2)
    one, other = say(rng, 100), say(rng, 100)
    docs = documents(spark, [(1, one), (2, one + " more"), (3, other), (3, other), (4, other), (5, None), (6, "")])
    found = pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns and sorted(row.doc_id for row in found.collect()) == [1, 3, 5, 6]


def test_passage_stage_cuts_all_copies_but_the_first(spark):
    rng = random.Random(3)
    passage, own = say(rng, 60), [say(rng, 30) for _ in range(3)]
    docs = documents(spark, [*((i, f"{text} {passage}") for i, text in enumerate(own)), (3, None), (4, "short")])
    found = pipeline.cut_repeated_passages(spark, docs, "")
    rows = kept(found)
    assert found.columns == docs.columns
    assert {i: row.text for i, row in rows.items()} == {0: f"{own[0]} {passage}", 1: own[1] + " ", 2: own[2] + " ", 3: None, 4: "short"}
    assert all(row.n_chars == len(row.text) for row in rows.values() if row.text is not None)


def test_benchmark_stage_drops_copies_only(spark, tmp_path):
    rng = random.Random(4)
    item = say(rng, 20)
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, f"{say(rng, 50)} {item}"), (2, say(rng, 50)), (3, f"{say(rng, 900)} {item}"), (4, None), (5, "")])
    found = pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert found.columns == docs.columns and set(kept(found)) == {2, 3, 4, 5}


def test_last_stage_gives_the_ids_of_the_tokenizer(spark, tokenizer_dir):
    texts = [(1, "Some words, and  more."), (2, ""), (3, None)]
    rows = kept(pipeline.tokenize(spark, documents(spark, texts), ""))
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/{pipeline.MODEL_FILE}")
    ids = model.encode(texts[0][1])
    assert any(value == ids for value in rows[1].asDict().values()) and rows[1].text == model.decode(ids)
    assert len(rows) == 3


def test_stages_follow_one_another(spark, data_root):
    found = pipeline.run(spark, f"{data_root}/sf0.001")
    total = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert 0.5 * total < found.count() < total
    assert found.count() == pytest.approx(found.select("doc_id").distinct().count())
