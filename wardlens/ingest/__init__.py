"""Ingestion and cleaning of raw spreadsheets and landed feed responses into long-format tables."""
