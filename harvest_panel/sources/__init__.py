"""Readers, writers and the point weather service source."""
