"""Retail analyses implemented as DataFrame transformations."""
