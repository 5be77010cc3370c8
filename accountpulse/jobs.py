"""Runnable jobs: each reads the raw tables from a folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the five raw
exports as ``<name>.parquet``, and scores as of 2025-06-01 unless noted. They
are thin compositions of the operators; the jobs that publish tables write them
under the session's shared storage folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse import DEFAULT_AS_OF
from accountpulse.config import ScoringConfig
from accountpulse.operators import approx, churn, detection, outcomes, rollups, scoring, serving, signals
from accountpulse.plans import refresh
from accountpulse.plans.history import health_at
from accountpulse.plans.pipeline import build_features, build_health, build_silver
from accountpulse.sources import cleanup, ingest, load_raw, read_raw, storage

AS_OF = DEFAULT_AS_OF
DASHBOARD_FILTER = {
    "segments": ["Enterprise", "Mid-Market"],
    "plans": [],
    "regions": ["AMER", "EMEA"],
    "bands": ["High", "Medium"],
}


def _health(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_health(load_raw(spark, data_dir), AS_OF)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(load_raw(spark, data_dir), AS_OF)


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.filter_accounts(_health(spark, data_dir), **DASHBOARD_FILTER)


# --- silver -------------------------------------------------------------------

def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.clean_accounts(load_raw(spark, data_dir).accounts, AS_OF)


def user_activity_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.user_activity(load_raw(spark, data_dir).account_users, AS_OF)


def feature_adoption_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.feature_adoption(load_raw(spark, data_dir).product_events, AS_OF)


def support_summary_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.support_summary(load_raw(spark, data_dir).support_tickets, AS_OF)


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.clean_subscriptions(load_raw(spark, data_dir).subscriptions)


def account_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.account_usage_daily(load_raw(spark, data_dir).product_events, AS_OF)


# --- gold -----------------------------------------------------------------------

def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def usage_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.usage_score(_features(spark, data_dir))


def support_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.support_score(_features(spark, data_dir))


def growth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.growth_score(_features(spark, data_dir))


def relationship_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.relationship_score(_features(spark, data_dir))


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.health_score(_features(spark, data_dir))


def churn_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.churn_risk_band(_features(spark, data_dir))


def risk_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.risk_reason(_features(spark, data_dir))


def next_best_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.next_best_action(_features(spark, data_dir))


def account_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return _health(spark, data_dir)


def exec_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.exec_kpis(_health(spark, data_dir))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.risk_segments(_health(spark, data_dir))


def band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.band_profile(_health(spark, data_dir))


def csm_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.csm_portfolio(_health(spark, data_dir))


def renewal_risk_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.renewal_risk_calendar(_health(spark, data_dir), AS_OF)


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.reason_breakdown(_health(spark, data_dir))


def arr_at_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.arr_at_risk_by_segment(_health(spark, data_dir))


def arr_at_risk_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.arr_at_risk_by_plan(_health(spark, data_dir))


def arr_at_risk_by_plan_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.arr_at_risk_by_plan_band(_health(spark, data_dir))


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.risk_by_segment(_health(spark, data_dir))


# --- serving ----------------------------------------------------------------------

def accounts_worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.accounts_worst_first(_health(spark, data_dir))


def filter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filtered(spark, data_dir)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.filter_options(_health(spark, data_dir))


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.filtered_kpis(_filtered(spark, data_dir))


def exec_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.exec_summary(_filtered(spark, data_dir)).drop("_score10")


def exec_summary_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.exec_summary_narrative(serving.exec_summary(_filtered(spark, data_dir)))


def risk_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.risk_badge(_health(spark, data_dir))


def account_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.account_picker(_health(spark, data_dir))


def account_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.account_detail(_health(spark, data_dir))


def score_vs_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.score_vs_arr(_health(spark, data_dir))


def top_high_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_high_risk_accounts(_health(spark, data_dir))


def top_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = build_silver(load_raw(spark, data_dir), AS_OF)
    return serving.top_active_accounts(silver.accounts, silver.user_activity, silver.feature_adoption)


# --- detection and approximate aggregates -------------------------------------------

def dark_period_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_raw(spark, data_dir)
    return detection.dark_periods(raw.accounts, raw.product_events, AS_OF)


def usage_drop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_raw(spark, data_dir)
    return detection.usage_drops(raw.accounts, raw.product_events, AS_OF)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(load_raw(spark, data_dir).product_events, AS_OF)


def approx_session_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_minutes_quantiles(load_raw(spark, data_dir).product_events, AS_OF)


# --- raw layer: load checks, ingest and quality ----------------------------------------

def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.row_counts(load_raw(spark, data_dir).as_dict())


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.bronze_ingest(load_raw(spark, data_dir).as_dict())


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quality_checks(load_raw(spark, data_dir).as_dict())


def raw_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.conform_tables(load_raw(spark, data_dir).as_dict())


# --- churn models ------------------------------------------------------------------------

def _churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_features(_health(spark, data_dir))


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_label(_health(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.label_distribution(churn.churn_label(_health(spark, data_dir)))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _churn_features(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.stratified_split(_churn_features(spark, data_dir)).select("account_id", "churn_label", "is_test")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _churn_features(spark, data_dir)
    return churn.standardize(feats, churn.feature_stats(feats))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.balanced_weights(_churn_features(spark, data_dir)).select("account_id", "churn_label", "weight")


def churn_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _churn_features(spark, data_dir)
    counts = churn.class_counts(feats)
    schema = "term string, coefficient double"
    if len([c for c in counts.values() if c > 0]) < 2:
        return spark.createDataFrame([], schema)
    train = churn.balanced_weights(churn.standardize(feats, churn.feature_stats(feats)), counts)
    model = churn.fit_logistic(train)
    return spark.createDataFrame(churn.logistic_coefficients(model), schema)


def _forest(spark: SparkSession, data_dir: str):
    split = churn.stratified_split(_churn_features(spark, data_dir)).persist()
    train = split.filter(~split["is_test"]).drop("is_test")
    model = churn.fit_forest(churn.balanced_weights(train))
    return model, split


def churn_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model, split = _forest(spark, data_dir)
    test = split.filter(split["is_test"]).drop("is_test")
    scored = churn.predict_probability(model, test)
    return scored.select(
        "account_id", "churn_label", "probability",
        F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = _forest(spark, data_dir)
    return spark.createDataFrame(churn.feature_importance(model), "feature string, importance double")


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = _forest(spark, data_dir)
    scored = churn.predict_probability(model, _churn_features(spark, data_dir), "ml_churn_probability")
    return scored.select("account_id", "churn_label", "ml_churn_probability")


def _standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.standin_probability(_health(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _standin(spark, data_dir).select(
        churn._label().alias("churn_label"),
        F.when(F.col("ml_churn_probability") > 0.5, 1).otherwise(0).alias("prediction"),
    )
    return churn.classification_report(pred)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _standin(spark, data_dir).select("ml_churn_probability", churn._label().alias("churn_label"))
    auc = churn.roc_auc(scored, "ml_churn_probability")
    return spark.createDataFrame([(auc,)], "roc_auc double")


def ml_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standin(spark, data_dir).select("account_id", "ml_churn_probability", "ml_risk_band")


def risk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.risk_agreement(_standin(spark, data_dir))


def risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.publish_predictions(churn.prediction_table(_standin(spark, data_dir)), "account_risk_predictions_standin")


def top_churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.top_churn_probability(churn.prediction_table(_standin(spark, data_dir)))


# --- published refreshes --------------------------------------------------------------------

BACKFILL_DATES = ["2025-04-01", "2025-05-01", "2025-06-01"]


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.silver_refresh(load_raw(spark, data_dir), AS_OF)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    refresh.silver_refresh(load_raw(spark, data_dir), AS_OF)
    counts = refresh.gold_refresh(spark)
    for name in refresh.GOLD_TABLES:
        storage.set_source(spark, "gold", name, data_dir)
    return counts


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A gold table as last published from ``data_dir``; a refresh runs only if there is none."""
    if storage.source_of(spark, "gold", name) != data_dir:
        gold_refresh(spark, data_dir)
    return storage.read_table(spark, "gold", name)


def churn_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.churn_model_refresh(_health(spark, data_dir))


def health_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.health_backfill(load_raw(spark, data_dir), BACKFILL_DATES)


def bronze_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic accounts as the given account table holds, write them, report row counts."""
    from accountpulse.operators import generate

    n = load_raw(spark, data_dir).accounts.filter(F.col("account_id").isNotNull()).count()
    tables = generate.generate_bronze(spark, n, AS_OF)
    for name, df in tables.items():
        storage.write_table(df, "bronze", f"generated_{name}")
    return storage.row_counts({name: storage.read_table(spark, "bronze", f"generated_{name}") for name in tables})


def health_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.health_trend(health_at(load_raw(spark, data_dir), BACKFILL_DATES))


def weight_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moving weight from usage to growth and relationship would change."""
    usage, support, growth, relationship = (Fraction(n, 100) for n in (30, 30, 20, 20))
    proposed = ScoringConfig(usage_weight=usage, support_weight=support, growth_weight=growth, relationship_weight=relationship)
    return scoring.weight_change_impact(_features(spark, data_dir), proposed)


# --- dashboard reads of published tables ----------------------------------------------------

def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.account_overview(_health(spark, data_dir))


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.kpi_snapshot(_published(spark, data_dir, "gold_exec_kpis"))


def segment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "gold_risk_segments")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.dashboard_refresh(_published(spark, data_dir, "gold_account_health"))


# --- real churn outcomes ------------------------------------------------------------------------

def _status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "subscription_history")


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.monthly_churn(load_raw(spark, data_dir).accounts, _status_history(spark, data_dir), "2025-03", "2025-05")


def risk_band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk bands of two past dates against the accounts lost in the 30 days after them."""
    days = [dt.date(2025, 4, 1), dt.date(2025, 5, 1)]
    health = health_at(load_raw(spark, data_dir), days)
    return outcomes.band_backtest(health, outcomes.outcomes(_status_history(spark, data_dir), days))


def churn_outcome_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on April's churn, test on May's, and score the accounts of June 1."""
    days = [dt.date.fromisoformat(day) for day in BACKFILL_DATES]
    return refresh.outcome_model_refresh(load_raw(spark, data_dir), _status_history(spark, data_dir), *days)
