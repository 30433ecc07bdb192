"""Typed readers of the raw tables, table writers and the job's working storage."""
