"""Jobs: staging, gold, refresh, and reports over the landing tables."""
