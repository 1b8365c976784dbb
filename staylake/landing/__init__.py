"""Multi-feed ingestion from a table with one row per delivered CSV file.

Files are parsed in place, with all feeds processed in parallel. Logic that depends on a feed's
delivery order uses only the headers.
"""
