"""Readers for raw tables and catalog files, and writers for results."""
