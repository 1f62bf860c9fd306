"""Table sources: wide cumulative-count tables and the revision feed."""
