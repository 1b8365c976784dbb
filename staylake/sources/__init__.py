"""Data sources and sinks: CSV deliveries, raw tables, stored tables and scratch storage."""
