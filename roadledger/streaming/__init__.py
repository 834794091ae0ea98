"""Structured Streaming jobs that keep the reports table and casualty series current."""
