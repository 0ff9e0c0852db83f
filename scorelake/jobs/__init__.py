"""Idempotent batch jobs that keep the warehouse up to date."""
