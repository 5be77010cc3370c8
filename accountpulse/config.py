"""Scoring configuration: weights, thresholds and rule texts, in one frozen object.

Teams retune these; the defaults are the published scoring rules. Weights are
exact fractions so the composite score can be computed in exact integer
arithmetic (see :mod:`accountpulse.operators.scoring`).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

# Risk reasons, in rule order (first match wins); the last entry is the default.
RISK_REASONS = (
    "Payment issue detected",
    "No product activity in 30 days",
    "Users not logging in recently",
    "Low feature adoption",
    "High-severity support burden",
    "Low customer satisfaction",
    "Renewal at risk — low health",
    "Contract flagged as at risk",
    "Healthy — no primary risk signal",
)

# Next best actions, in rule order (first match wins); the last entry is the default.
NEXT_ACTIONS = (
    "Engage billing contact; escalate to account manager",
    "Schedule re-engagement call with champion",
    "Send personalised outreach with quick-win use cases",
    "Book feature enablement session",
    "Coordinate support escalation review",
    "Conduct executive business review",
    "Initiate renewal conversation with expansion offer",
    "Continue regular cadence; share new feature updates",
)

BANDS = ("High", "Medium", "Low")
PLAN_ORDER = ("Starter", "Growth", "Professional", "Enterprise")
PAYMENT_ISSUES = ("Overdue", "Failed")
AT_RISK_BANDS = ("High", "Medium")


@dataclass(frozen=True)
class ScoringConfig:
    """Weights of the four sub-scores and the thresholds of the band and reason rules."""

    usage_weight: Fraction = Fraction(40, 100)
    support_weight: Fraction = Fraction(30, 100)
    growth_weight: Fraction = Fraction(15, 100)
    relationship_weight: Fraction = Fraction(15, 100)
    high_below: int = 40
    medium_below: int = 65
    high_renewal_days: int = 30
    medium_renewal_days: int = 60
    renewal_reason_days: int = 30
    renewal_reason_below: int = 60
    action_renewal_days: int = 60
    inactive_login_days: int = 30
    low_adoption_features: int = 1
    critical_ticket_burden: int = 3
    low_csat: float = 3.0
    contract_points: dict = field(default_factory=lambda: {"Active": 70, "At Risk": 40, "Churned": 0})
    contract_points_other: int = 50
    payment_points: dict = field(default_factory=lambda: {"Current": 30, "Overdue": 10, "Failed": 0})
    payment_points_other: int = 20
    relationship_contract_points: dict = field(default_factory=lambda: {"Active": 30, "At Risk": 10})
    reasons: tuple = RISK_REASONS
    actions: tuple = NEXT_ACTIONS


DEFAULT_CONFIG = ScoringConfig()
