"""Analytical views at trust-day and region-day grain, enriched with weather and search data."""
