"""Data quality reports on the impact of cleaning rules and repairs, and the issues they miss."""
