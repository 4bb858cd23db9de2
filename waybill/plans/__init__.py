"""End-to-end jobs: loads, compaction, backfills, and jobs over a folder of tables."""
