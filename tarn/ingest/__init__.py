"""Data lake ingestion: CSV deliveries, uploads, row batches and the scheduled job."""
