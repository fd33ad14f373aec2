"""Idempotent batch jobs that maintain the warehouse's tables and models."""
