"""ETL for hourly event archives: raw file ingestion, warehouse tables, data marts and monitoring."""

__version__ = "0.1.0"
