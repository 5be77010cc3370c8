import numpy as np

from accountpulse.llm.neighbours import nearest_neighbours


def exact(ids, vectors, query_id, query, k):
    scores = vectors @ query
    return [(int(ids[i]), scores[i]) for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[100:180] = vectors[0]
    rows = [(i, v.tolist(), 5) for i, v in enumerate(vectors)]
    odd = [(900, None, 5), (920, [], 5), (940, [0.0] * 8, 5), (960, [float("nan")] * 8, 5), (980, [None] * 8, 5), (None, [1.0] * 8, 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=20, share=1.0).collect()
    ids = np.arange(300)
    for query in range(0, 300, 20):
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        want = exact(ids, vectors, query, vectors[query], 20)
        assert [g[0] for g in got] == list(range(1, 21))
        assert np.allclose([g[2] for g in got], [w[1] for w in want], atol=1e-12)
        assert len({g[1] for g in got}) == 20
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    assert nearest_neighbours(df.limit(0), df, k=3).collect() == []


def test_recall(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = df.where("embedding is not null").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    found = {}
    for row in nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = [len(found[q] & {i for i, _ in exact(ids, vectors, q, vectors[n], 20)}) / 20 for n, q in enumerate(ids.tolist()) if q % 20 == 0]
    assert len(hits) == len(found) and np.mean(hits) >= 0.9


def test_recall_on_vectors_of_mixed_lengths(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    vectors *= np.random.default_rng(5).lognormal(0, 0.5, (len(ids), 1))
    df = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist(), strict=True)), "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(df, df.where("vec_id % 20 = 0")).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = [len(found[q] & {i for i, _ in exact(ids, vectors, q, vectors[n], 20)}) / 20 for n, q in enumerate(ids.tolist()) if q % 20 == 0]
    assert np.mean(hits) >= 0.9
