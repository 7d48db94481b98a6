"""Batch jobs that combine operators with sources: load, report, profile, maintain, train."""
