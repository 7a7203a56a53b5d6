"""Audits that report which records the daily run received, dropped and changed."""
