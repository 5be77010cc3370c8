"""The lazy plan from raw tables to account health.

Nothing here materialises a table: each function returns DataFrames whose
plans Catalyst optimises as a whole (column pruning reaches the Parquet scans,
window filters are pushed down, and staging never hits storage).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from accountpulse.config import DEFAULT_CONFIG, ScoringConfig
from accountpulse.operators import scoring, signals
from accountpulse.sources.raw import RawTables


@dataclass(frozen=True)
class Silver:
    """The six silver tables for one as-of date."""

    accounts: DataFrame
    user_activity: DataFrame
    feature_adoption: DataFrame
    support_summary: DataFrame
    subscriptions: DataFrame
    usage_daily: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        return {
            "silver_accounts": self.accounts,
            "silver_user_activity_30d": self.user_activity,
            "silver_feature_adoption_30d": self.feature_adoption,
            "silver_support_summary_30d": self.support_summary,
            "silver_subscription_status": self.subscriptions,
            "silver_account_usage_daily": self.usage_daily,
        }


def build_silver(raw: RawTables, as_of: str | dt.date) -> Silver:
    return Silver(
        accounts=signals.clean_accounts(raw.accounts, as_of),
        user_activity=signals.user_activity(raw.account_users, as_of),
        feature_adoption=signals.feature_adoption(raw.product_events, as_of),
        support_summary=signals.support_summary(raw.support_tickets, as_of),
        subscriptions=signals.clean_subscriptions(raw.subscriptions),
        usage_daily=signals.account_usage_daily(raw.product_events, as_of),
    )


def features_from_silver(silver: Silver) -> DataFrame:
    return scoring.account_features(
        silver.accounts, silver.user_activity, silver.feature_adoption, silver.support_summary, silver.subscriptions
    )


def build_features(raw: RawTables, as_of: str | dt.date) -> DataFrame:
    """One feature row per (account row, subscription row), defaults applied."""
    return features_from_silver(build_silver(raw, as_of))


def build_health(raw: RawTables, as_of: str | dt.date, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The gold account health table, as one lazy plan from the raw scans."""
    return scoring.account_health(build_features(raw, as_of), cfg)
