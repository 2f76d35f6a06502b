"""Readers of landed inputs, log cleaning and table writers."""
