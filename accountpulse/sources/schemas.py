"""Declared schemas of the five raw exports.

Dates and times arrive as ISO text and ids as text; money is whole dollars.
The first column of every table is its id.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("account_id", _S), ("account_name", _S), ("segment", _S), ("region", _S),
    ("industry", _S), ("arr", _L), ("plan_tier", _S), ("start_date", _S),
    ("renewal_date", _S), ("csm_name", _S),
)
ACCOUNT_USERS = _schema(
    ("user_id", _S), ("account_id", _S), ("user_role", _S), ("created_at", _S),
    ("last_login_at", _S), ("is_admin", _B),
)
PRODUCT_EVENTS = _schema(
    ("event_id", _S), ("event_time", _S), ("account_id", _S), ("user_id", _S),
    ("event_type", _S), ("feature_name", _S), ("session_minutes", _L), ("device_type", _S),
)
SUBSCRIPTIONS = _schema(
    ("subscription_id", _S), ("account_id", _S), ("plan_tier", _S), ("mrr", _L),
    ("contract_status", _S), ("renewal_date", _S), ("payment_status", _S),
)
SUPPORT_TICKETS = _schema(
    ("ticket_id", _S), ("account_id", _S), ("created_at", _S), ("severity", _S),
    ("category", _S), ("resolution_hours", _L), ("csat_score", _D), ("status", _S),
)

SUBSCRIPTION_HISTORY = _schema(
    ("change_id", _L), ("subscription_id", _S), ("account_id", _S), ("contract_status", _S),
    ("started_on", _S), ("ended_on", _S),
)

# The five exports that accounts are scored from.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "account_users": ACCOUNT_USERS,
    "product_events": PRODUCT_EVENTS,
    "subscriptions": SUBSCRIPTIONS,
    "support_tickets": SUPPORT_TICKETS,
}

# All exports; the status history tells what became of accounts, and no score reads it.
EXPORT_SCHEMAS = RAW_SCHEMAS | {"subscription_history": SUBSCRIPTION_HISTORY}

# Columns holding a calendar date (yyyy-MM-dd) or a time (yyyy-MM-ddTHH:mm:ss), per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": ("start_date", "renewal_date"),
    "account_users": (),
    "product_events": (),
    "subscriptions": ("renewal_date",),
    "support_tickets": (),
}
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": (),
    "account_users": ("created_at", "last_login_at"),
    "product_events": ("event_time",),
    "subscriptions": (),
    "support_tickets": ("created_at",),
}
