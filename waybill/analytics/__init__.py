"""Analyses of delivery lifecycles, the fleet, zones and the route network."""
