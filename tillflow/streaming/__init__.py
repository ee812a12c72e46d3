"""Structured Streaming jobs: raw landing, silver builds, gold windows, SCD2 upkeep."""
