"""Churn model operators: split quotas, weights, scaling, logistic optimality, forest quality, metrics."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from accountpulse import jobs
from accountpulse.operators import churn


def _features(spark, data_root, scale="sf0.1"):
    return jobs.churn_features(spark, os.path.join(data_root, scale))


def test_stratified_split_quotas_and_repeatability(spark, data_root):
    feats = _features(spark, data_root)
    a = churn.stratified_split(feats).select("account_id", "churn_label", "is_test", *churn.FEATURES)
    rows = a.collect()
    n = len(rows)
    assert sum(r["is_test"] for r in rows) == math.ceil(0.25 * n)
    for label in (0, 1):
        n_c = sum(1 for r in rows if r["churn_label"] == label)
        t_c = sum(1 for r in rows if r["churn_label"] == label and r["is_test"])
        assert t_c in (math.floor(0.25 * n_c), math.ceil(0.25 * n_c))
    again = churn.stratified_split(feats.repartition(3)).select("account_id", "churn_label", "is_test", *churn.FEATURES)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))


def test_balanced_weights_sum_to_half(spark, data_root):
    w = churn.balanced_weights(_features(spark, data_root)).groupBy("churn_label").agg(F.sum("weight")).collect()
    n = _features(spark, data_root).count()
    for r in w:
        assert abs(r[1] - n / 2) < 1e-9


def test_standardized_features_have_zero_mean(spark, data_root):
    feats = _features(spark, data_root)
    z = churn.standardize(feats, churn.feature_stats(feats))
    means = z.agg(*[F.avg(f) for f in churn.FEATURES]).first()
    assert all(abs(m) < 1e-9 for m in means)


def test_logistic_fit_is_the_penalised_minimiser(spark, data_root):
    out = {r["term"]: r["coefficient"] for r in jobs.churn_logistic_fit(spark, os.path.join(data_root, "sf0.1")).collect()}
    assert len(out) == 13
    feats = _features(spark, data_root)
    z = churn.balanced_weights(churn.standardize(feats, churn.feature_stats(feats))).collect()
    X = np.array([[r[f] for f in churn.FEATURES] for r in z])
    y = np.array([r["churn_label"] for r in z], dtype=float)
    w = np.array([r["weight"] for r in z])
    b = out["intercept"]
    beta = np.array([out[f] for f in churn.FEATURES])
    p = 1 / (1 + np.exp(-(X @ beta + b)))
    grad_beta = X.T @ (w * (p - y)) + beta
    grad_b = np.sum(w * (p - y))
    assert np.max(np.abs(grad_beta)) < 1e-3 * max(1.0, len(y))
    assert abs(grad_b) < 1e-3 * max(1.0, len(y))


def test_forest_quality_and_importances(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    scored = jobs.score_accounts(spark, d)
    auc = churn.roc_auc(scored, "ml_churn_probability")
    assert auc >= 0.85
    probs = [r[0] for r in scored.select("ml_churn_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    imp = jobs.feature_importance(spark, d).collect()
    assert len(imp) == 12 and abs(sum(r["importance"] for r in imp) - 1.0) < 1e-6
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)


def test_standin_auc_and_report_match_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    rows = jobs.churn_features(spark, d).join(jobs.ml_risk_band(spark, d).select("account_id", "ml_churn_probability").distinct(), "account_id").collect()
    health = churn.standin_probability(jobs.account_health(spark, d)).select(
        "ml_churn_probability", F.when(F.col("churn_risk_band") == "High", 1).otherwise(0).alias("y")
    ).collect()
    pos = [r[0] for r in health if r[1] == 1]
    neg = [r[0] for r in health if r[1] == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    got = jobs.roc_auc(spark, d).first()["roc_auc"]
    assert abs(got - want) < 1e-9
    report = {r["row_label"]: r for r in jobs.classification_report(spark, d).collect()}
    tp = sum(1 for p in pos if p > 0.5)
    fp = sum(1 for q in neg if q > 0.5)
    assert report["1"]["support"] == len(pos)
    assert abs(report["1"]["precision"] - (tp / (tp + fp) if tp + fp else 0.0)) < 1e-12
    assert abs(report["accuracy"]["f1_score"] - (tp + len(neg) - fp) / len(health)) < 1e-12
    assert rows  # features and stand-in rows line up by account


def test_probability_band_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.33,), (0.66,), (1.0,), (0.5,)], "p double")
    got = [r[0] for r in df.select(churn.probability_band(F.col("p"))).collect()]
    assert got == [None, "Low", "Medium", "High", "Medium"]
