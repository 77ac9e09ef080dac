"""Table maintenance jobs: merges, refreshes, history tracking, archive retention and compaction."""
