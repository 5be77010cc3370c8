import numpy as np
import pytest

from accountpulse.llm.toxicity import ToxicityModel, score_documents, score_toxicity, train_toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    model = ToxicityModel.new(np.arange(1, 40, dtype=np.uint64))
    model.weights = {name: value.astype(np.float64) for name, value in model.weights.items()}
    rows, bounds, labels = model.rows(rng.integers(1, 45, 60).astype(np.uint64)), np.array([0, 1, 20, 60]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = 1 / (1 + np.exp(-model.logits(rows, bounds)))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = model.gradients(rows, bounds, labels)
    for name, at in [("bias", (0,)), ("out", (3,)), ("out", (9,)), ("filter1", (0, 2, 1)), ("filter3", (2, 1, 4)), ("words", (int(rows.max()), 2))]:
        value = model.weights[name][at]
        model.weights[name][at] = value + 1e-3
        high = loss()
        model.weights[name][at] = value - 1e-3
        low = loss()
        model.weights[name][at] = value
        assert (high - low) / 2e-3 == pytest.approx(grads[name][at], abs=2e-4)


def test_held_out_accuracy(spark, data_root):
    scored = score_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    clean = [r for r in rows if r.toxic == 0]
    assert np.mean([r.predicted for r in toxic]) > 0.7
    assert np.mean([r.predicted for r in clean]) < 0.02
    assert np.mean([r.toxic_for_language for r in toxic]) > 0.7


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, None, 3), (2, "", "en", 3), (2, "a b", None, 3)], "doc_id long, text string, lang string, toxic int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    for used in (labels, labels.limit(0)):
        rows = score_toxicity(documents, train_toxicity(documents, used)).collect()
        assert len(rows) == 3 and all(0 <= r.toxicity <= 1 for r in rows)
    assert score_toxicity(documents.limit(0), train_toxicity(documents, labels)).collect() == []


def test_all_labels_set_the_threshold_of_a_rare_language(spark):
    """The texts are made up for the test; few or none of the rare language are in the training sample."""
    rows = []
    for i in range(4000):
        rare = i % 20 == 0
        toxic = i // 20 % 2 if rare else i % 2
        rows.append((i, f"w{i % 7} x{i % 11} " + ("bad" if toxic else "good"), "so" if rare else "en", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), limit=40)
    assert set(model.thresholds) == {"en", "so"}
    wrong = score_toxicity(table.withColumnRenamed("toxic", "label"), model).where("cast(toxic as int) <> label")
    assert wrong.count() == 0
