"""Models trained on historical delivery data."""
