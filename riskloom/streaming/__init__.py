"""Structured Streaming jobs that incrementally update applicants, features and scores as files arrive."""
