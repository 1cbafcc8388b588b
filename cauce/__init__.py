"""Outage analytics on Spark: clean, merge, locate and report water-service outages."""
