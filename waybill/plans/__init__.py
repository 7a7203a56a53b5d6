"""The steps of the daily run: extract, validate, transform, load, model and check."""
