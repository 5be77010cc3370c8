"""accountpulse: customer-health analytics for subscription businesses on Apache Spark.

Raw account, seat, product-event, subscription and support-ticket tables become
trailing-window signals, an explainable health score with a risk band, reason and
recommended action per account, portfolio rollups, and MLlib churn models. Every
operator is a plain ``DataFrame -> DataFrame`` function, so Catalyst sees one lazy
plan from the raw scans to the published result.
"""

DEFAULT_AS_OF = "2025-06-01"

__all__ = ["DEFAULT_AS_OF"]
