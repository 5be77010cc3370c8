"""Batch refreshes that publish the silver, gold and prediction tables.

Each refresh replaces its tables in full, so a rerun on the same inputs leaves
identical tables. Intermediate results are never written as staging tables:
the plan from raw scans to a published table stays one lazy Catalyst plan,
and a published table is read back (not recomputed) by the tables built on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.config import DEFAULT_CONFIG, ScoringConfig
from accountpulse.operators import churn, rollups, scoring, serving
from accountpulse.operators.outcomes import outcomes
from accountpulse.plans.history import health_at
from accountpulse.plans.pipeline import Silver, build_silver, features_from_silver
from accountpulse.sources.raw import RawTables
from accountpulse.sources.storage import ensure_layers, read_table, row_counts, write_table

SILVER_TABLES = (
    "silver_accounts", "silver_user_activity_30d", "silver_feature_adoption_30d",
    "silver_support_summary_30d", "silver_subscription_status", "silver_account_usage_daily",
)


GOLD_TABLES = ("gold_account_health", "gold_exec_kpis", "gold_risk_segments")


def _published_counts(spark: SparkSession, layer: str, names: tuple[str, ...]) -> DataFrame:
    return row_counts({name: read_table(spark, layer, name) for name in names})


def silver_refresh(raw: RawTables, as_of: str | dt.date) -> DataFrame:
    """Write the six silver tables for ``as_of``; return (table_name, row_count) of the written tables."""
    spark = raw.accounts.sparkSession
    ensure_layers(spark, ("silver",))
    for name, df in build_silver(raw, as_of).as_tables().items():
        write_table(df, "silver", name)
    return _published_counts(spark, "silver", SILVER_TABLES)


def read_silver(spark: SparkSession) -> Silver:
    t = {name: read_table(spark, "silver", name) for name in SILVER_TABLES}
    return Silver(
        accounts=t["silver_accounts"],
        user_activity=t["silver_user_activity_30d"],
        feature_adoption=t["silver_feature_adoption_30d"],
        support_summary=t["silver_support_summary_30d"],
        subscriptions=t["silver_subscription_status"],
        usage_daily=t["silver_account_usage_daily"],
    )


def gold_refresh(spark: SparkSession, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build gold health, KPI and segment tables from the published silver tables; return their row counts."""
    ensure_layers(spark, ("gold",))
    health = scoring.account_health(features_from_silver(read_silver(spark)), cfg)
    write_table(health, "gold", "gold_account_health")
    stored = read_table(spark, "gold", "gold_account_health")
    write_table(rollups.exec_kpis(stored), "gold", "gold_exec_kpis")
    write_table(rollups.risk_segments(stored), "gold", "gold_risk_segments")
    return _published_counts(spark, "gold", GOLD_TABLES)


def publish_predictions(predictions: DataFrame, name: str = "gold_account_risk_predictions") -> DataFrame:
    """Replace the prediction table with ``predictions`` and return it as stored."""
    spark = predictions.sparkSession
    write_table(predictions, "gold", name)
    return read_table(spark, "gold", name)


def churn_model_refresh(health: DataFrame, test: float = 0.25, seed: int = 42) -> DataFrame:
    """Train and evaluate both churn models on a hold-out, score every account and publish the predictions.

    Also publishes ``gold.churn_model_report`` (per-model classification
    report), ``gold.churn_model_summary`` (hold-out ROC-AUC per model, label
    distribution and agreement rate) and ``gold.churn_feature_importance``.
    """
    spark = health.sparkSession
    ensure_layers(spark, ("gold",))
    rows = _with_features(health)
    split = churn.stratified_split(rows, test, seed).persist()
    train = split.filter(~F.col("is_test")).drop("is_test")
    test_rows = split.filter(F.col("is_test")).drop("is_test")
    counts = churn.class_counts(train)

    reports, summary = [], []
    if len(counts) == 2:
        stats = churn.feature_stats(train)
        logistic = churn.fit_logistic(churn.balanced_weights(churn.standardize(train, stats), counts))
        lr_scored = churn.predict_probability(logistic, churn.standardize(test_rows, stats), "p")
        reports.append(_report("logistic_regression", lr_scored))
        summary.append(("logistic_regression", "roc_auc", churn.roc_auc(lr_scored, "p")))
    forest = churn.fit_forest(churn.balanced_weights(train, counts), seed=seed)
    rf_test = churn.predict_probability(forest, test_rows, "p")
    reports.append(_report("random_forest", rf_test))
    summary.append(("random_forest", "roc_auc", churn.roc_auc(rf_test, "p")))

    scored = churn.predict_probability(forest, split.drop("is_test"), "ml_churn_probability")
    banded = _restore_health(scored).withColumn("ml_risk_band", churn.probability_band(F.col("ml_churn_probability")))
    published = publish_predictions(churn.prediction_table(banded))

    labels = churn.label_distribution(rows.select("churn_label"))
    for r in labels.collect():
        summary.append(("labels", f"accounts_label_{r['churn_label']}", float(r["accounts"])))
        summary.append(("labels", "churn_rate", float(r["churn_rate"])))
    agreement = churn.risk_agreement(banded).first()
    summary.append(("random_forest", "agreement_rate", agreement["agreement_rate"]))
    write_table(_union(reports), "gold", "churn_model_report")
    write_table(
        spark.createDataFrame(sorted(set(summary), key=str), "model string, metric string, value double"),
        "gold", "churn_model_summary",
    )
    write_table(
        spark.createDataFrame(churn.feature_importance(forest), "feature string, importance double"),
        "gold", "churn_feature_importance",
    )
    split.unpersist()
    return published


def _with_features(health: DataFrame) -> DataFrame:
    payment = F.when(F.col("payment_status").isin("Overdue", "Failed"), 1.0).otherwise(0.0)
    extra = {
        f"f_{f}": F.coalesce((payment if f == "payment_issue" else F.col(f)).cast(T.DoubleType()), F.lit(0.0))
        for f in churn.FEATURES
    }
    out = health.withColumns(extra).withColumn("churn_label", churn._label())
    # Model features carry their plain names; the health columns of the same name keep theirs
    # under a prefix until the predictions are projected.
    for f in churn.FEATURES:
        if f in health.columns:
            out = out.withColumnRenamed(f, f"h_{f}")
        out = out.withColumnRenamed(f"f_{f}", f)
    return out


def _restore_health(df: DataFrame) -> DataFrame:
    """Put the health columns that share a name with a model feature back under their own names."""
    for f in churn.FEATURES:
        if f"h_{f}" in df.columns:
            df = df.drop(f).withColumnRenamed(f"h_{f}", f)
    return df


def _report(model: str, scored: DataFrame) -> DataFrame:
    pred = scored.select("churn_label", F.when(F.col("p") > 0.5, 1).otherwise(0).alias("prediction"))
    return churn.classification_report(pred).select(F.lit(model).alias("model"), "*")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def health_backfill(raw: RawTables, dates: list[str | dt.date], cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Health as of each date, using only what was known then; one snapshot per date in ``gold.health_history``.

    Each date's snapshot is a partition of its own, and a rerun replaces it, also if no
    account is left. All dates are scored from one scan of the raw tables.
    """
    spark = raw.accounts.sparkSession
    days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    columns = ["account_id", "health_score", "churn_risk_band", "risk_reason", "as_of"]
    # A row without an account marks each date as written, so that an empty snapshot replaces an earlier one.
    marks = spark.createDataFrame([(d,) for d in days], "as_of date").select(*[F.col("as_of") if c == "as_of" else F.lit(None).alias(c) for c in columns])
    ensure_layers(spark, ("gold",))
    (
        health_at(raw, days, cfg).select(*columns).union(marks)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of")
        .format("parquet").save(_history_path(spark))
    )
    stored = spark.read.schema(
        "account_id string, health_score double, churn_risk_band string, risk_reason string, as_of date"
    ).parquet(_history_path(spark)).where("account_id is not null")
    return stored.filter(F.col("as_of").isin(*days)).select("as_of", "account_id", "health_score", "churn_risk_band", "risk_reason")


def outcome_model_refresh(raw: RawTables, history: DataFrame, train: dt.date, test: dt.date, today: dt.date, seed: int = 42) -> DataFrame:
    """Train the forest on who churned within 30 days of ``train``, test it on ``test``, and score the accounts of ``today``.

    Each date's features are those known then, and only accounts that were customers on
    it take part. Publishes ``gold.churn_outcome_scores`` (today's scores) and
    ``gold.churn_outcome_report`` (precision, recall, F1 and ROC-AUC on the test date).
    Returns test and today's rows with ``churned_30d`` (null for today) and
    ``churn_probability``; without any training rows that is 0.
    """
    spark = raw.accounts.sparkSession
    ensure_layers(spark, ("gold",))
    known = health_at(raw, [train, test, today]).join(outcomes(history, [train, test, today]), ["as_of", "account_id"])
    write_table(known, "gold", "churn_outcome_rows")
    known = read_table(spark, "gold", "churn_outcome_rows")
    features = lambda day: churn.churn_features(known.where(F.col("as_of") == F.lit(day)), F.col("churned"))
    training = features(train)
    counts = churn.class_counts(training)
    if counts:
        model = churn.fit_forest(churn.balanced_weights(training, counts), seed=seed)
        score = lambda rows: churn.predict_probability(model, rows, "churn_probability")
    else:
        score = lambda rows: rows.withColumn("churn_probability", F.lit(0.0))
    columns = lambda day, label: [F.lit(day).alias("as_of"), "account_id", label.cast("int").alias("churned_30d"), "churn_probability"]
    tested = score(features(test)).select(*columns(test, F.col(churn.LABEL)))
    write_table(tested, "gold", "churn_outcome_test")
    write_table(score(features(today)).select(*columns(today, F.lit(None))), "gold", "churn_outcome_scores")
    tested = read_table(spark, "gold", "churn_outcome_test")
    predicted = tested.select(F.col("churned_30d").alias(churn.LABEL), (F.col("churn_probability") > 0.5).cast("int").alias("prediction"))
    report = churn.classification_report(predicted).where("row_label = '1'").select("precision", "recall", "f1_score", "support")
    auc = churn.roc_auc(tested, "churn_probability", "churned_30d")
    write_table(report.withColumn("roc_auc", F.lit(auc).cast("double")), "gold", "churn_outcome_report")
    return tested.union(read_table(spark, "gold", "churn_outcome_scores"))


def dashboard_refresh(health: DataFrame, **filters: list[str]) -> DataFrame:
    """All figures of the dashboard for one filter selection, from the published table ``health`` alone.

    Also writes ``gold.dashboard_accounts``, the chosen accounts with the worst health
    first, and ``gold.dashboard_points``, the points of the chart of scores and revenue.
    """
    chosen = serving.filter_accounts(health, **filters)
    write_table(serving.accounts_worst_first(chosen), "gold", "dashboard_accounts")
    write_table(serving.score_vs_arr(chosen), "gold", "dashboard_points")
    return serving.dashboard_figures(chosen)


def _history_path(spark: SparkSession) -> str:
    from accountpulse.sources.storage import table_location

    return table_location(spark, "gold", "health_history")
