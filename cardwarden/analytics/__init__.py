"""Operational reports on the detector's baselines, alerts, thresholds, fraud patterns and feed health."""
