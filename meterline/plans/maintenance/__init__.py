"""Table maintenance jobs: backfill, compaction and corrections."""
