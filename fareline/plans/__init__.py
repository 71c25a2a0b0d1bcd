"""End-to-end jobs: monthly ingestion and the daily model build."""
