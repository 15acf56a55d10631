"""Reading, validating, loading and exporting event data."""
