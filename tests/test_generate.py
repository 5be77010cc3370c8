"""The generator repeats itself on any partitioning, keeps references valid and leaves some accounts without users."""

import pytest
from pyspark.sql import functions as F

from accountpulse.operators import generate
from accountpulse.plans.pipeline import build_health
from accountpulse.sources.raw import RawTables, conform


def test_generator_is_repeatable_and_consistent(spark):
    a = {name: df.persist() for name, df in generate.generate_bronze(spark, 40, "2025-06-01", seed=7, tickets=123).items()}
    b = generate.generate_bronze(spark, 40, "2025-06-01", seed=7, tickets=123)
    for name in ("accounts", "account_users", "support_tickets"):
        assert sorted(a[name].collect(), key=str) == sorted(b[name].coalesce(1).collect(), key=str)
    ids = a["accounts"].select("account_id").distinct()
    assert ids.count() == 40
    for name in ("account_users", "product_events", "subscriptions", "support_tickets"):
        assert a[name].join(ids, "account_id", "left_anti").isEmpty()
    assert a["product_events"].join(a["account_users"], ["account_id", "user_id"], "left_anti").isEmpty()
    assert a["product_events"].groupBy("event_id").count().where("count > 1").isEmpty()
    assert a["support_tickets"].count() == 123
    raw = RawTables(**{n: conform(df, n) for n, df in a.items()})
    health = build_health(raw, "2025-06-01").persist()
    assert health.count() == 40
    unseated = ids.join(a["account_users"], "account_id", "left_anti").count()
    assert 0 < unseated < 40
    assert health.where("active_users_30d = 0 and login_recency_days = 90 and total_sessions_30d = 0").count() >= unseated


def test_small_counts_follow_the_poisson_distribution(spark):
    draws = [generate.uniform(1, tag, F.col("id")) for tag in "ab"]
    counts = spark.range(20_000).select(generate.poisson(F.lit(1.5), *draws).alias("n"))
    row = counts.agg(F.avg("n"), F.variance("n"), F.avg((F.col("n") == 0).cast("int"))).first()
    assert list(row) == pytest.approx([1.5, 1.5, 0.2231], abs=0.06)
