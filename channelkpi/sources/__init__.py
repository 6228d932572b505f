"""Readers for the input tables and reliable writers for results."""
