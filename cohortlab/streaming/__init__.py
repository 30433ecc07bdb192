"""Structured Streaming jobs: cohort upkeep, intake scoring and per-site monthly rates."""
