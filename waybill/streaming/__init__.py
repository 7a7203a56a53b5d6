"""Structured Streaming versions of the daily batch steps, plus live tracking tables."""
