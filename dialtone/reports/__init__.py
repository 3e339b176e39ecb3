"""Standard business reports built from the calls table."""
