"""Data profiling and integrity checks. These report findings and never modify source tables."""
