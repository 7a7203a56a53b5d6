"""Data sources and sinks: input tables, the raw zone and warehouse tables."""
