"""Dealer profiles: one row per dealer, with a block of metrics from each KPI."""
