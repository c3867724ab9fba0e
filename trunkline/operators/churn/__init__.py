"""Telecom customer churn analysis: who churns, churn drivers and revenue impact."""
