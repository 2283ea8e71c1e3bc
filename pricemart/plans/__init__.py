"""Loads that write: the stored tables, the monthly run and backfills."""
