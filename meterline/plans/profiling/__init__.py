"""Data profiling for the raw and historical tables, before any cleaning rules are applied."""
