"""Sales analytics on Spark: from raw invoice lines to warehouse tables, reports and models."""

__version__ = "0.1.0"
