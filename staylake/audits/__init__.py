"""Reports on source data quality issues and their impact on the warehouse."""
