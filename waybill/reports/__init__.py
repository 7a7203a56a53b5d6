"""The standard operational reports over the star schema."""
