"""Read-only analytical reports. Each returns a DataFrame and modifies no tables."""
