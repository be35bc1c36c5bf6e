"""wardlens: Spark jobs for hospital-network finance, patient flow and live alerts.

Every job is a function from DataFrames and explicit parameters to a DataFrame,
built from Spark's DataFrame, SQL and Structured Streaming interfaces. The
``runs`` module binds each job to the parquet tables of a data folder.
"""

__all__ = ["params"]
