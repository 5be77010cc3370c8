"""Synthetic raw tables of any size for load tests and demos, with the links between tables that real ones have.

Every draw is a hash of the seed, a tag and the row's own numbers, so any cluster
generates the same rows, and an account's properties can be computed wherever its
number is known, without a join. Each account has a hidden strain between 0 and 1,
the second smallest of six uniform draws. It puts the account into a phase
(steady, drifting or leaving), and the phase sets how its people and contract
behave. A sixth of the accounts have no users and therefore no events.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Values of the raw exports.
SEGMENTS = ("Enterprise", "Mid-Market", "SMB", "Startup")
REGIONS = ("AMER", "EMEA", "APAC", "LATAM")
INDUSTRIES = ("Fintech", "Healthcare", "E-Commerce", "Logistics", "Media", "EdTech", "HR Tech")
PLANS = ("Starter", "Growth", "Professional", "Enterprise")
ROLES = ("Admin", "Power User", "Standard User", "Viewer")
EVENT_TYPES = ("login", "report_view", "export", "api_call", "dashboard_view", "integration_setup",
               "alert_config", "user_invite", "data_upload", "search")
FEATURES = ("Analytics", "Reporting", "Integrations", "Alerts", "Data Import", "API Access",
            "Admin Console", "Collaboration")
DEVICES = ("Desktop", "Mobile", "Tablet")
SEVERITIES = ("P1", "P2", "P3", "P4")
CATEGORIES = ("Billing", "Feature Request", "Bug", "Onboarding", "Performance", "Access")
TICKET_STATUSES = ("Open", "In Progress", "Resolved", "Closed")
CONTRACTS = ("Active", "At Risk", "Churned")
PAYMENTS = ("Current", "Overdue", "Failed")

SEAT_PRICE = 2400  # mean dollars a year
SEATS = (3, 12, 45, 160)  # median by plan
UNSEATED = 1 / 6
EVENTS_PER_SEAT = 0.6  # on a day with events


@dataclass(frozen=True)
class Phase:
    """How accounts of one phase behave; weights follow the order of the value lists."""

    below: float  # strain
    busy_days: float
    login_gap: float  # mean days since the last login
    features: int
    contracts: tuple[float, ...]
    payments: tuple[float, ...]
    severities: tuple[float, ...]
    ratings: tuple[float, ...]  # satisfaction 1 to 5
    answered: float


PHASES = (
    Phase(0.35, 0.85, 3, 8, (97, 3, 0), (96, 4, 0), (2, 10, 45, 43), (1, 3, 11, 40, 45), 0.6),
    Phase(0.60, 0.55, 14, 5, (70, 28, 2), (80, 17, 3), (6, 19, 45, 30), (6, 14, 30, 32, 18), 0.5),
    Phase(1.01, 0.20, 45, 2, (25, 50, 25), (50, 32, 18), (16, 29, 37, 18), (26, 31, 25, 13, 5), 0.35),
)


class Account:
    """Properties of the account with a given number, as columns."""

    def __init__(self, number: Column, seed: int):
        self.number, self.seed = number, seed
        self.id = F.format_string("ACC-%07d", number)
        self.strain = F.sort_array(F.array(*[self.draw(f"strain {i}") for i in range(6)]))[1]
        self.plan = pick(self.draw("plan"), range(len(PLANS)), (30, 35, 22, 13))
        spread = F.exp(0.5 * normal(self.draw("size"), self.draw("size angle")))
        seats = F.ceil(F.element_at(F.array(*map(F.lit, SEATS)), self.plan + 1) * spread)
        self.size = F.least(F.lit(999), seats).cast("int")
        self.seats = F.when(self.draw("seated") < UNSEATED, 0).otherwise(self.size)
        self.arr = F.round(self.size * SEAT_PRICE * (0.7 + 0.6 * self.draw("discount"))).cast("long")

    def draw(self, tag: str, *keys: Column) -> Column:
        return uniform(self.seed, tag, self.number, *keys)


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A draw between 0 and 1, both excluded."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *keys), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)


def normal(radius: Column, angle: Column) -> Column:
    return F.sqrt(-2 * F.log(radius)) * F.cos(2 * math.pi * angle)


def poisson(mean: Column, draw: Column, angle: Column) -> Column:
    """Exact by inversion up to a mean of 16, a rounded normal draw beyond."""

    def step(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        return F.struct(
            chance.alias("chance"), (state["total"] + chance).alias("total"),
            (state["count"] + (draw > state["total"]).cast("int")).alias("count"),
        )

    none = F.exp(-mean)
    start = F.struct(none.alias("chance"), none.alias("total"), F.lit(0).alias("count"))
    exact = F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, step, lambda state: state["count"])
    return F.when(mean <= 16, exact).otherwise(F.round(mean + F.sqrt(mean) * normal(draw, angle)).cast("int"))


def pick(draw: Column, values, weights=None) -> Column:
    """One of ``values``, with the given weights or all alike."""
    weights = weights or [1] * len(values)
    chosen, passed = F.lit(values[-1]), sum(weights)
    for value, weight in zip(reversed(values[:-1]), reversed(weights[1:]), strict=True):
        passed -= weight
        chosen = F.when(draw * sum(weights) < passed, F.lit(value)).otherwise(chosen)
    return chosen


def by_phase(strain: Column, value) -> Column:
    """``value(phase)`` for the phase that the strain belongs to."""
    chosen = F.lit(None)
    for phase in reversed(PHASES):
        result = value(phase)
        chosen = F.when(strain < phase.below, result if isinstance(result, Column) else F.lit(result)).otherwise(chosen)
    return chosen


def _time(day: Column, second: Column) -> Column:
    parts = (F.floor(second / 3600), F.floor(second / 60) % 60, F.floor(second) % 60)
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.format_string("T%02d:%02d:%02d", *parts))


def generate_accounts(spark: SparkSession, n: int, as_of: dt.date, seed: int = 42) -> DataFrame:
    """``n`` accounts; small companies buy small plans."""
    a = Account(F.col("id"), seed)
    segments = [pick(a.draw("segment"), SEGMENTS, w) for w in ((1, 4, 35, 60), (3, 25, 52, 20), (25, 55, 18, 2), (80, 18, 1, 1))]
    return spark.range(1, n + 1).select(
        a.id.alias("account_id"),
        F.concat_ws(" ", pick(a.draw("name"), INDUSTRIES), F.lit("Customer"), "id").alias("account_name"),
        F.element_at(F.array(*segments), a.plan + 1).alias("segment"),
        pick(a.draw("region"), REGIONS, (45, 30, 17, 8)).alias("region"),
        pick(a.draw("industry"), INDUSTRIES).alias("industry"),
        a.arr.alias("arr"),
        F.element_at(F.array(*map(F.lit, PLANS)), a.plan + 1).alias("plan_tier"),
        F.date_sub(F.lit(as_of), (30 + a.draw("start") * 1500).cast("int")).cast("string").alias("start_date"),
        _renewal(a, as_of).alias("renewal_date"),
        F.format_string("Manager %02d", F.ceil(a.draw("manager") * 12)).alias("csm_name"),
    )


def _renewal(a: Account, as_of: dt.date) -> Column:
    return F.date_add(F.lit(as_of), (a.draw("renewal") * 365).cast("int")).cast("string")


def generate_users(spark: SparkSession, n: int, as_of: dt.date, seed: int = 42, total: int | None = None) -> DataFrame:
    """The seats of all accounts, or of a random part of the accounts that holds about ``total`` seats."""
    a = Account(F.col("id"), seed)
    seated = spark.range(1, n + 1).withColumn("seats", a.seats).where("seats > 0")
    if total is not None:
        every = seated.agg(F.sum("seats")).first()[0] or 1
        seated = seated.where(a.draw("has users") * every < total)
    users = seated.withColumn("seat", F.explode(F.sequence(F.lit(1), "seats")))
    draw = lambda tag: a.draw(tag, F.col("seat"))
    gap = -F.log(draw("login")) * by_phase(a.strain, lambda phase: phase.login_gap)
    last_login = _time(F.date_sub(F.lit(as_of), gap.cast("int")), draw("login second") * 86400)
    role = pick(draw("role"), ROLES, (8, 17, 50, 25))
    return users.select(
        _user_id(F.col("id"), F.col("seat")).alias("user_id"),
        a.id.alias("account_id"),
        role.alias("user_role"),
        _time(F.date_sub(F.lit(as_of), (draw("created") * 900).cast("int") + 1), draw("created second") * 86400).alias("created_at"),
        F.when(draw("never") > 0.03, last_login).alias("last_login_at"),
        (draw("admin") < F.when(role == "Admin", 0.9).otherwise(0.02)).alias("is_admin"),
    )


def _user_id(number: Column, seat: Column) -> Column:
    return F.format_string("USR-%09d", number * 1000 + seat)


def generate_events(spark: SparkSession, n: int, as_of: dt.date, days: int = 90, seed: int = 42) -> DataFrame:
    """Events of the last ``days`` days; the phase sets on how many days an account is busy and what it uses."""
    a = Account(F.col("id"), seed)
    accounts = spark.range(1, n + 1).select("id", a.seats.alias("seats"), a.strain.alias("strain")).where("seats > 0")
    dated = accounts.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    busy = dated.where(a.draw("busy", F.col("back")) < by_phase(F.col("strain"), lambda phase: phase.busy_days))
    count = poisson(F.col("seats") * EVENTS_PER_SEAT, a.draw("events", F.col("back")), a.draw("events angle", F.col("back")))
    events = busy.withColumn("count", count).where("count > 0").withColumn("nth", F.explode(F.sequence(F.lit(1), "count")))
    draw = lambda tag: a.draw(tag, F.col("back"), F.col("nth"))
    used = by_phase(F.col("strain"), lambda phase: pick(draw("feature"), FEATURES[: phase.features]))
    key = F.md5(F.concat_ws(" ", F.lit(seed), "id", "back", "nth"))
    return events.select(
        F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-").alias("event_id"),
        _time(F.date_sub(F.lit(as_of), F.col("back")), draw("second") * 86400).alias("event_time"),
        a.id.alias("account_id"),
        _user_id(F.col("id"), F.ceil(draw("user") * F.col("seats"))).alias("user_id"),
        pick(draw("type"), EVENT_TYPES).alias("event_type"),
        used.alias("feature_name"),
        F.ceil(F.exp(1.5 + 0.8 * normal(draw("minutes"), draw("minutes angle")))).cast("long").alias("session_minutes"),
        pick(draw("device"), DEVICES, (70, 22, 8)).alias("device_type"),
    )


def generate_subscriptions(spark: SparkSession, n: int, as_of: dt.date, seed: int = 42) -> DataFrame:
    """One contract for each account."""
    a = Account(F.col("id"), seed)
    return spark.range(1, n + 1).select(
        F.concat(F.lit("SUB-"), a.id).alias("subscription_id"),
        a.id.alias("account_id"),
        F.element_at(F.array(*map(F.lit, PLANS)), a.plan + 1).alias("plan_tier"),
        F.round(a.arr / 12).cast("long").alias("mrr"),
        by_phase(a.strain, lambda phase: pick(a.draw("contract"), CONTRACTS, phase.contracts)).alias("contract_status"),
        _renewal(a, as_of).alias("renewal_date"),
        by_phase(a.strain, lambda phase: pick(a.draw("payment"), PAYMENTS, phase.payments)).alias("payment_status"),
    )


def generate_tickets(spark: SparkSession, n: int, as_of: dt.date, seed: int = 42, total: int | None = None) -> DataFrame:
    """``total`` tickets (8 an account by default), each filed by the more strained of two random accounts."""
    ticket = F.col("ticket")
    draw = lambda tag: uniform(seed, tag, ticket)
    drawn = spark.range(1, (8 * n if total is None else total) + 1).withColumnRenamed("id", "ticket")
    pair = [F.ceil(draw(f"account {i}") * n) for i in range(2)]
    rivals = [F.struct(Account(number, seed).strain.alias("strain"), number.alias("id")) for number in pair]
    tickets = drawn.select("ticket", F.greatest(*rivals).alias("by")).select("ticket", "by.*")
    severity = by_phase(F.col("strain"), lambda phase: pick(draw("severity"), SEVERITIES, phase.severities))
    rating = by_phase(F.col("strain"), lambda phase: F.when(
        draw("answered") < phase.answered, pick(draw("rating"), (1.0, 2.0, 3.0, 4.0, 5.0), phase.ratings)))
    target = F.element_at(F.create_map(*[F.lit(x) for pair in zip(SEVERITIES, (6, 20, 60, 150), strict=True) for x in pair]), "severity")
    return tickets.withColumn("severity", severity).select(
        F.format_string("TKT-%09d", ticket).alias("ticket_id"),
        F.format_string("ACC-%07d", "id").alias("account_id"),
        _time(F.date_sub(F.lit(as_of), F.ceil(draw("day") * 89).cast("int")), draw("second") * 86400).alias("created_at"),
        "severity",
        pick(draw("category"), CATEGORIES).alias("category"),
        F.ceil(-F.log(draw("hours")) * target).cast("long").alias("resolution_hours"),
        rating.alias("csat_score"),
        pick(draw("status"), TICKET_STATUSES, (9, 11, 45, 35)).alias("status"),
    )


def generate_bronze(
    spark: SparkSession, n_accounts: int, as_of: str | dt.date, seed: int = 42, users: int | None = None, tickets: int | None = None
) -> dict[str, DataFrame]:
    """All five raw tables for ``n_accounts`` accounts, with about ``users`` users and exactly ``tickets`` tickets if given."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return {
        "accounts": generate_accounts(spark, n_accounts, as_of, seed),
        "account_users": generate_users(spark, n_accounts, as_of, seed, users),
        "product_events": generate_events(spark, n_accounts, as_of, seed=seed),
        "subscriptions": generate_subscriptions(spark, n_accounts, as_of, seed),
        "support_tickets": generate_tickets(spark, n_accounts if n_accounts else 0, as_of, seed, tickets if n_accounts else 0),
    }
