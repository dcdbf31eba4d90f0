"""Data quality checks for loads and stored tables: volume, completeness and anomalies."""
