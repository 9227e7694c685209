"""Table-level jobs: each reads raw inputs from a location and returns a DataFrame."""
