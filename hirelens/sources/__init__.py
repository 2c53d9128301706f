"""Readers for landed exports and API pages."""
