"""Jobs for source data quality checks and source-to-warehouse reconciliation."""
