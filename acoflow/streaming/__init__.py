"""Incremental jobs over report files as they arrive."""
