"""Transform raw visit form save requests into current records, lookups and follow-up lists."""
