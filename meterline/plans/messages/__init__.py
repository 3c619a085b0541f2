"""Topic message processing: decoding, ingest validation, and key and field audits."""
