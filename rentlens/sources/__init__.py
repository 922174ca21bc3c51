"""Readers, layer layout and sinks for listing data."""
