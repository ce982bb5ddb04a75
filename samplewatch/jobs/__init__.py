"""Restartable jobs that modify stored tables: ingestion, notification and maintenance."""
