"""Model endpoint governance: allow-list enforcement and rate limit impact analysis."""
