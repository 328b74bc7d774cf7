"""Multi-step jobs: ingest runs, backfills and the clean-enrich-summarise batch."""
