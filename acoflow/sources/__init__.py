"""Reading raw inputs and configuration, and publishing built tables."""
