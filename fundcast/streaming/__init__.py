"""Streaming ingestion of indicator history and scoring of forecast requests."""
