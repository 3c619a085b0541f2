"""Models trained on trip data. Each is fitted with aggregations and applied with joins."""
