"""End-to-end jobs that read and write stored data: extraction, backfill, refresh, upserts, forecasting and export."""
