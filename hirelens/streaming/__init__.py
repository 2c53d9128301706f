"""Structured Streaming jobs over the page-view beacons."""
