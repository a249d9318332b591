"""Data quality checks on the feeds and warehouse: rule violations, missing data and anomalies."""
