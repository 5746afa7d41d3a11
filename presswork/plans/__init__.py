"""End-to-end jobs: loads, archive backfill, bulk-import repair, report refresh, classification."""
