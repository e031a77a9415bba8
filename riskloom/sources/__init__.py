"""Readers and writers for raw tables, CSV files, scratch tables and tables upserted by key."""
