"""Reference SQL in DuckDB dialect for operators whose result SQL can state."""
