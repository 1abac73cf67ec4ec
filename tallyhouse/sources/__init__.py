"""Data sources and sinks: dataset definitions, reports and exports, file ingestion, upserts and database access."""
