"""Readers for the raw inputs and lookups."""
