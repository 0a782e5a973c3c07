"""Spark pipelines that turn scraped hotel pages into room availability tables, plans, reports and models."""
