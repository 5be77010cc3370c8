"""DataFrame operators: silver signals, gold scoring and rollups, serving queries, detection and churn models."""
