"""Detection of license notices and texts in documents by word-level alignment with templates."""
