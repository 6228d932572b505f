"""Approximations from fixed-size sketches, for when exact counts and ranks are too expensive."""
