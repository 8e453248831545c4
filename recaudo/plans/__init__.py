"""End-to-end jobs: enrichment, propensity model, per-delivery processing,
reporting queries and their command-line entry points."""
