"""PySpark clickstream lakehouse: bronze, silver and gold layers, streaming jobs and analytics."""

__version__ = "0.1.0"
