"""Spark ML models for availability, sell-outs, prices and demand patterns."""
