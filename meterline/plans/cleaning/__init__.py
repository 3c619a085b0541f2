"""Cleaning of raw trips: validation rules, the batch job and data quality reports."""
