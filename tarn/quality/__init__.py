"""Data quality reports for ingested rows."""
