"""Read-only data quality checks that find bad data and trace it to its source."""
