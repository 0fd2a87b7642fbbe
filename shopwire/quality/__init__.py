"""Read-only data quality reports for the message stream and the stored tables."""
