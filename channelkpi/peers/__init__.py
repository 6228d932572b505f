"""Peer benchmarks: compute them from sales and match externally supplied ones to dealers."""
