"""Alerts derived from KPI results, and the dealer visit priority ranking based on them."""
