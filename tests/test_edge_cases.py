"""Rules that only show on empty, tiny or damaged inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accountpulse.operators import churn
from accountpulse.operators.approx import approx_daily_active_users
from accountpulse.operators.serving import filtered_kpis
from accountpulse.sources.ingest import reject_reason
from accountpulse.sources.storage import read_or_empty


def test_kpis_of_no_rows_are_zero(spark):
    health = spark.createDataFrame([], "arr long, health_score double, churn_risk_band string")
    assert tuple(filtered_kpis(health).first()) == (0, 0.0, 0.0, 0)


def test_small_daily_user_counts_are_exact(spark):
    users = spark.range(30_000).select(
        F.lit("2025-05-30T10:00:00").alias("event_time"),
        F.concat(F.lit("ACC-"), F.floor(F.col("id") / 5)).alias("account_id"),
        F.concat(F.lit("USR-"), F.col("id")).alias("user_id"),
    )
    found = approx_daily_active_users(users, dt.date(2025, 6, 1))
    assert [r[0] for r in found.select("approx_active_users").distinct().collect()] == [5]


def test_ids_of_white_space_are_rejected(spark):
    rows = spark.createDataFrame([(i,) for i in (None, "", " ", "\t\n", "ACC-1")], "account_id string")
    rows = rows.selectExpr("account_id", "'2025-01-01' start_date", "'2025-01-01' renewal_date")
    assert [r[0] is None for r in rows.select(reject_reason(rows, "accounts")).collect()] == [False] * 4 + [True]


def test_only_a_missing_path_counts_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "id long").collect() == []
    (tmp_path / "part.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="Parquet"):
        read_or_empty(spark, str(tmp_path), "id long").collect()


def _features(spark, label):
    values = [F.col("id").cast("double").alias(name) for name in churn.FEATURES]
    account = F.concat(F.lit("ACC-"), F.col("id")).alias("account_id")
    return spark.range(40).select(account, *values, label.cast("int").alias(churn.LABEL))


def test_further_columns_do_not_change_the_split(spark):
    rows = _features(spark, F.col("id") % 3 == 0)
    plain = churn.stratified_split(rows)
    wide = churn.stratified_split(rows.withColumn("note", F.rand()))
    assert set(plain.where("is_test").select("account_id").collect()) == set(wide.where("is_test").select("account_id").collect())


@pytest.mark.parametrize("label", [0, 1])
def test_forest_of_one_label_predicts_it(spark, label):
    rows = _features(spark, F.lit(label)).withColumn("weight", F.lit(1.0))
    found = churn.predict_probability(churn.fit_forest(rows, trees=3), rows)
    assert {r.probability for r in found.collect()} == {float(label)}
