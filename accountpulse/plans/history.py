"""Account health as of several past dates, from one scan of each raw table.

Every row is assigned to all dates whose trailing window holds it. Its dates are
moved on by as many days as its as-of date lies before the latest one, and the as-of
date becomes part of the account key. The usual plan, run once as of the latest date,
then scores all dates together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountpulse.config import DEFAULT_CONFIG, ScoringConfig
from accountpulse.functions import leading_date, text_at_or_after
from accountpulse.plans.pipeline import build_health
from accountpulse.sources.raw import RawTables

_WINDOW_DAYS = 30


def _text_before(rows: DataFrame, name: str, day: dt.date) -> Column:
    """A filter that Parquet can push down: true for every row dated before ``day``."""
    return F.col(name) < F.lit(day.isoformat() if rows.schema[name].dataType.typeName() == "string" else day)


def _dated(rows: DataFrame, dates: list[dt.date], moved: tuple[str, ...], holds=lambda day: None) -> DataFrame:
    """``rows`` once for each of ``dates`` that ``holds``, keyed by date and account, with the columns ``moved`` shifted."""
    def shifted(day: dt.date, name: str) -> Column:
        return F.date_add(leading_date(rows, name), (dates[-1] - day).days).alias(name)

    options = []
    for day in dates:
        copy = F.struct(F.struct(F.lit(day).alias("as_of"), F.col("account_id").alias("id")).alias("account_id"), *[shifted(day, name) for name in moved])
        condition = holds(day)
        options.append(copy if condition is None else F.when(condition, copy))
    others = [c for c in rows.columns if c not in ("account_id", *moved)]
    copies = F.filter(F.array(*options), lambda x: x.isNotNull())
    # Rows without an account never meet one.
    return rows.where("account_id is not null").select(*others, F.inline(copies)).select(*rows.columns)


def health_at(raw: RawTables, dates: list[str | dt.date], cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The account health table as of each of ``dates`` (``as_of``), by what was known then.

    Events and tickets after a date are ignored, and a later last login counts as none.
    Accounts and subscriptions are used as they are. The order of ``dates`` and repeated
    ones don't matter.
    """
    days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates})

    def in_window(rows: DataFrame, time: str) -> DataFrame:
        first, end = days[0] - dt.timedelta(days=_WINDOW_DAYS), days[-1] + dt.timedelta(days=1)
        near = rows.where(text_at_or_after(rows, time, first.isoformat()) & _text_before(rows, time, end))
        date = leading_date(rows, time)
        return _dated(near, days, (time,), lambda day: date.between(day - dt.timedelta(days=_WINDOW_DAYS), day))

    users, login = raw.account_users, "last_login_at"
    per_user = users.select("account_id", "user_id", login).withColumn(login, leading_date(users, login))
    known = _dated(per_user, days, (login,))
    known = known.withColumn(login, F.when(F.col(login) <= F.lit(days[-1]), F.col(login)))
    moved = RawTables(
        accounts=_dated(raw.accounts, days, ("start_date", "renewal_date")),
        account_users=known,
        product_events=in_window(raw.product_events, "event_time"),
        subscriptions=_dated(raw.subscriptions, days, ("renewal_date",)),
        support_tickets=in_window(raw.support_tickets, "created_at"),
    )
    health = build_health(moved, days[-1], cfg)
    return health.select("account_id.as_of", F.col("account_id.id").alias("account_id"), *[c for c in health.columns if c != "account_id"])
