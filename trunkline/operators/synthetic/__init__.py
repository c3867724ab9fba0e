"""Deterministic generation of a synthetic telecom customer dataset of any size."""
